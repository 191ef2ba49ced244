"""Tests for running aggregates and salted joins on skewed keys."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from changeflow.operators import timeline
from changeflow.operators.skew import HotKeys, salted_join
from changeflow.operators.timeline import Timeline
from tests.support import (
    assert_rows_equal,
    make_df,
    collect_rows,
    override_min_slice_rows,
)


def max_partition_fraction(df) -> float:
    partition_sizes = Counter(
        partition_id
        for partition_id, *_ in collect_rows(df.select(spark_partition_id(), "*"))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a third of its rows on key 7. AQE and auto-broadcast are disabled to preserve the skew."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    key = when(col("id") % 3 == 0, 7).otherwise(col("id") % 5000)
    with override_min_slice_rows(spark, rows=100):
        yield spark.range(90_000, numPartitions=8).select(
            key.alias("key"), col("id").alias("seq")
        )
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize("slice_rows", [1, 20, 10_000])
def test_running_aggregates_match_reference_for_any_slice_size(spark, slice_rows):
    rng = random.Random(slice_rows)
    seqs = [-(2**63), 2**63 - 1, *rng.sample(range(-1000, 1000), 300)]
    # Use sparse values so most slices are all null and must propagate state from neighboring slices.
    rows = [
        (rng.choice("aaaabbcd"), seq, rng.randrange(50) if rng.random() < 0.1 else None)
        for seq in seqs
    ]
    entries_by_key = defaultdict(list)
    for key, seq, value in sorted(rows):
        entries_by_key[key].append((seq, value))
    expected = []
    for key, entries in entries_by_key.items():
        for i, (seq, value) in enumerate(entries):
            preceding, cumulative, following = (
                [v for _, v in frame if v is not None]
                for frame in (entries[:i], entries[: i + 1], entries[i + 1 :])
            )
            nearest = (
                preceding[-1] if preceding else None,
                following[0] if following else None,
            )
            extremes = (
                max(cumulative, default=None),
                max(following, default=None),
                min(following, default=None),
            )
            expected.append(
                (key, seq, value, *nearest, *extremes, i + 1, len(cumulative))
            )

    value = col("value")
    with override_min_slice_rows(spark, slice_rows):
        scanned = Timeline.of(
            make_df(spark, rows, "key string, seq bigint, value int"), ["key"]
        ).scan(
            previous=timeline.last_before(value),
            following=timeline.first_after(value),
            greatest=timeline.running_max(value),
            greatest_later=timeline.max_after(value),
            least_later=timeline.min_after(value),
            place=timeline.running_count(),
            values=timeline.running_count(value.isNotNull()),
        )
    assert_rows_equal(scanned.rows, expected)


def test_only_hot_key_is_split_into_ordered_disjoint_slices(skewed):
    hot_keys = HotKeys.measure(skewed, ["key"], ["seq"])
    slices = skewed.where(hot_keys.is_hot()).groupBy(
        "key", hot_keys.slice_of(["seq"]).alias("slice")
    )
    slice_stats = sorted(
        collect_rows(slices.agg(F.min("seq"), F.max("seq"), F.count("*")))
    )
    assert {key for key, *_ in slice_stats} == {7}
    assert all(
        earlier[3] < later[2] for earlier, later in zip(slice_stats, slice_stats[1:])
    )
    assert max(count for *_, count in slice_stats) < 30_000 / 8


def test_scan_distributes_hot_key_across_partitions(skewed):
    assert max_partition_fraction(skewed.repartition("key")) > 1 / 3
    assert (
        max_partition_fraction(
            Timeline.of(skewed, ["key"]).scan(place=timeline.running_count()).rows
        )
        < 1 / 4
    )


def test_salted_join_matches_left_join_and_balances_partitions(spark, skewed):
    lookup_df = spark.range(1, 5000, 2).select(
        col("id").cast("int").alias("key"), (col("id") * 2).alias("double")
    )
    joined_df = salted_join(
        skewed, lookup_df, HotKeys.measure(skewed, ["key"]), ["seq"]
    )
    assert_rows_equal(joined_df, skewed.join(lookup_df, "key", "left"))
    assert max_partition_fraction(joined_df) < 1 / 4

"""Tests for sketch accuracy on inputs large enough to force approximation."""

from datetime import date, timedelta

from pyspark.sql.functions import col, lit, timestamp_millis, timestamp_seconds, when

from changeflow.functions.times import floor_div, utc_date, utc_hour
from changeflow.operators import traffic
from tests.support import assert_rows_equal, make_df, timestamp_at_minute, collect_rows

ROW_COUNT = 400_000


def test_lag_quantiles_are_within_rank_error_tolerance(spark):
    # Multiplying by a prime permutes the lags 1 to ROW_COUNT, so each lag equals its rank.
    lag = col("id") * 7919 % ROW_COUNT + 1
    time_cols = {
        "committed_at": timestamp_millis(lit(0)),
        "arrived_at": timestamp_millis(lag),
    }
    ((_, count, *quantiles, max_lag),) = collect_rows(
        traffic.compute_lag_quantiles(
            spark.range(0, ROW_COUNT, 1, 50).withColumns(time_cols)
        )
    )
    assert (count, max_lag) == (ROW_COUNT, ROW_COUNT)
    for probability, rank in zip((0.5, 0.95, 0.99), quantiles, strict=True):
        assert abs(rank - probability * ROW_COUNT) <= 0.001 * ROW_COUNT


def test_distinct_estimate_counts_recurring_keys_once_per_window(spark):
    # Every third day has 40,000 keys, half of which overlap with the previous active day.
    day_index = floor_div(col("id"), 40_000)
    key_offset = col("id") % 40_000
    changes_df = spark.range(ROW_COUNT).select(
        timestamp_seconds(day_index * 3 * 86_400).alias("arrived_at"),
        (day_index * 20_000 + key_offset).alias("key"),
    )
    estimates_df = traffic.estimate_distinct_keys(
        traffic.build_daily_key_sketches(changes_df, "key"), day=1, week=7, ever=None
    )
    for i, (_, count, *window_estimates) in enumerate(
        sorted(collect_rows(estimates_df))
    ):
        assert count == 40_000
        for estimate, earlier_days in zip(
            window_estimates, (0, min(i, 2), i), strict=True
        ):
            assert abs(estimate / (40_000 + 20_000 * earlier_days) - 1) < 0.03


def test_finds_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    key = (
        when(bucket < 333, -1)
        .when(bucket < 338, -2)
        .when(col("id") % 10_000 >= 9961, -3)
        .otherwise(col("id"))
    )
    frequent_df = traffic.find_frequent_keys(
        spark.range(0, ROW_COUNT, 1, 20).select(key.alias("key")),
        "key",
        min_share=0.0045,
    )
    estimates = dict(collect_rows(frequent_df.select("key", "estimated_rows")))
    assert set(estimates) == {-1, -2}
    assert abs(estimates[-1] - 0.333 * ROW_COUNT) <= 0.0005 * ROW_COUNT
    assert abs(estimates[-2] - 0.005 * ROW_COUNT) <= 0.0005 * ROW_COUNT


def test_floor_div_and_time_truncation_round_toward_negative_infinity(spark):
    numbers = [-(2**63), -1001, -1000, -1, 0, 999, 2**63 - 1]
    quotients_df = make_df(spark, [(n,) for n in numbers], "n bigint").select(
        floor_div(col("n"), 1000)
    )
    assert_rows_equal(quotients_df, [(n // 1000,) for n in numbers])

    epoch = timestamp_at_minute(0).replace(year=1970, month=1)
    pre_epoch_df = make_df(
        spark, [(epoch - timedelta(microseconds=1),)], "at timestamp"
    )
    assert_rows_equal(
        pre_epoch_df.select(utc_date("at"), utc_hour("at")),
        [(date(1969, 12, 31), epoch - timedelta(hours=1))],
    )

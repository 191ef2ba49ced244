"""Tests for the helpers shared by the corpus operators."""

import operator
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, greatest, spark_partition_id, when

from changeflow.llm.support.arrays import rebatch_by_key
from changeflow.llm.support.buckets import (
    iter_tiles,
    get_tile_pairs,
    filter_candidate_buckets,
    assign_tiles,
)
from changeflow.llm.support.components import connected_components, find_component_roots
from changeflow.llm.support.expressions import prefix_scan
from changeflow.llm.support.frames import join_skewed_groups
from changeflow.storage import materialize
from tests.llm.corpus import find_connected_components
from tests.support import assert_rows_equal, make_df, collect_rows

MEMBERS_SCHEMA = "bucket bigint, id bigint, group bigint, cost bigint"


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_local_components_match_brute_force(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert dict(
        enumerate(find_component_roots(20, left, right))
    ) == find_connected_components(range(20), edges)


@settings(deadline=None)
@given(st.lists(st.integers(0, 6)), st.integers(1, 5), st.integers(1, 8))
def test_rebatch_preserves_rows_without_splitting_groups(keys, batch_rows, min_rows):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", min_rows)
    ]
    assert sum(rebatched, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))


def test_connected_components_of_shuffled_chain_and_star_graph(spark, as_if_huge):
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        (7000, 7000),
        (999, 200),
    ]
    random.Random(2).shuffle(edges)
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(make_df(spark, edges, "id bigint, root bigint"))
    assert_rows_equal(
        result_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_skew_join_spreads_hot_key_across_partitions_and_preserves_rows(
    spark, as_if_huge
):
    df = spark.range(300).withColumn(
        "key", when(col("id") < 290, 0).otherwise(col("id"))
    )
    groups_df = materialize(df.groupBy("key").agg(count("*").alias("size")))
    joined = collect_rows(
        join_skewed_groups(df, groups_df, ["key"], "id").select(
            "id", "size", spark_partition_id()
        )
    )
    assert sorted(row[:2] for row in joined) == [
        (i, 290 if i < 290 else 1) for i in range(300)
    ]
    assert max(Counter(partition_id for *_, partition_id in joined).values()) < 200


def _collect_tiles(spark, members, block):
    df = make_df(spark, members, MEMBERS_SCHEMA)
    return list(
        iter_tiles(
            assign_tiles(
                filter_candidate_buckets(df), df.select("id").distinct(), block
            )
            .toArrow()
            .to_batches()
        )
    )


def test_tiles_cover_each_cross_group_candidate_pair_exactly_once(spark, as_if_huge):
    rng = random.Random(3)
    group_by_id = {member: rng.choice([0, 0, 1, 100 + member]) for member in range(60)}
    members = [
        (bucket, member, group_by_id[member], 1)
        for member in group_by_id
        for bucket in rng.sample(range(12), 3)
    ]
    members += [
        (bucket, member, group_by_id[member], 1)
        for bucket in (20, 21)
        for member in range(5)
    ]
    buckets = defaultdict(list)
    for bucket, member, *_ in members:
        buckets[bucket].append(member)
    expected = {
        pair
        for ids in buckets.values()
        for pair in combinations(ids, 2)
        if group_by_id[pair[0]] != group_by_id[pair[1]]
    }

    covered_pairs = []
    for tile in _collect_tiles(spark, members, block=4):
        rows, columns, pair_mask = get_tile_pairs(tile)
        ids = tile["id"].to_pylist()
        covered_pairs += [
            tuple(sorted((ids[rows[row]], ids[columns[column]])))
            for row, column in zip(*np.nonzero(pair_mask))
        ]
    assert sorted(covered_pairs) == sorted(expected)


def test_tiling_is_linear_for_large_group_plus_singleton(spark):
    tiles = _collect_tiles(
        spark, [(1, member, min(member, 1), 1) for member in range(2000)], block=50
    )
    assert sum(map(len, tiles)) < 2100
    assert max(map(len, tiles)) < 100


@pytest.mark.parametrize(
    "combine, local", [(operator.add, operator.add), (greatest, max)]
)
def test_prefix_scan_accumulates_across_chunk_boundaries(spark, combine, local):
    arrays = [
        random.Random(size).choices(range(1000), k=size)
        for size in (0, 1, 255, 256, 257, 700)
    ]
    df = make_df(spark, [(values,) for values in arrays], "values array<int>")
    assert_rows_equal(
        df.select(prefix_scan(col("values"), combine)),
        [(list(accumulate(values, local)),) for values in arrays],
    )

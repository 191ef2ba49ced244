"""Tests for exact top-k search, checked against brute-force scoring with Python integers."""

import math
import random

import pytest

from changeflow.llm.search import top_k_search
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, make_df

SCHEMA = "vec_id bigint, embedding array<double>"


def _brute_force_top_k(queries, corpus, k, scale, exclude_self=True):
    def score(left, right):
        return sum(
            math.floor(scale * x) * math.floor(scale * y) for x, y in zip(left, right)
        )

    for query_id, query in queries:
        scored = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in corpus
            if vec_id != query_id or not exclude_self
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize("scale", [2, 2**14, 2**28])
def test_tiled_search_is_exact_across_quantization_scales(spark, as_if_huge, scale):
    rng = random.Random(scale)
    corpus = [
        (vec_id, [rng.uniform(-1, 1) for _ in range(6)]) for vec_id in range(-20, 130)
    ]
    queries = corpus[::7]
    result_df = top_k_search(
        make_df(spark, queries, SCHEMA),
        make_df(spark, corpus, SCHEMA),
        9,
        scale=scale,
        block_rows=16,
    )
    assert_rows_equal(result_df, list(_brute_force_top_k(queries, corpus, 9, scale)))


def test_breaks_ties_by_smallest_id(spark):
    corpus = [
        (vec_id, [1.0, 1.0] if vec_id % 3 else [vec_id / 100, 0.5])
        for vec_id in range(300)
    ]
    df = make_df(spark, corpus, SCHEMA)
    result_df = top_k_search(
        df.where("vec_id < 10"), df, 60, scale=64, block_rows=128, exclude_self=False
    )
    assert_rows_equal(
        result_df,
        list(_brute_force_top_k(corpus[:10], corpus, 60, 64, exclude_self=False)),
    )


def test_ignores_invalid_and_duplicate_rows_and_handles_corpus_smaller_than_k(spark):
    valid = [
        (1, [1.0, 2.0]),
        (2, [0.0, 0.0]),
        (3, [-1.5]),
        (4, []),
        (5, [1.0, 1.0, 9.0]),
    ]
    ignored = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan, 1.0]),
        (9, [-math.inf]),
        (None, [1.0]),
        (10, [1e30]),
        valid[0],
    ]
    df = with_conflicting_columns(make_df(spark, valid + ignored, SCHEMA))
    assert_rows_equal(
        top_k_search(df, df, 20, scale=4), list(_brute_force_top_k(valid, valid, 20, 4))
    )


def test_empty_queries_or_corpus_returns_no_rows(spark):
    df = make_df(spark, [(1, [1.0])], SCHEMA)
    empty_df = make_df(spark, [], SCHEMA)
    assert (
        top_k_search(df, empty_df, 3, scale=1).count()
        == top_k_search(empty_df, df, 3, scale=1).count()
        == 0
    )

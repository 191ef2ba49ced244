"""Tests for cross-polytope LSH and near-duplicate vector clustering."""

import math

import numpy as np
import pytest

from changeflow.llm.cross_polytope import (
    CrossPolytopeHash,
    hadamard_transform,
    normalize_rows,
)
from changeflow.llm.embedding_dedup import VectorSimilarity, find_near_duplicate_vectors
from tests.llm.corpus import find_connected_components, with_conflicting_columns
from tests.support import assert_rows_equal, make_df

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def _rotate_vectors(unit_vectors, cosine, rng):
    directions = rng.normal(size=unit_vectors.shape)
    directions = normalize_rows(
        directions
        - unit_vectors * (directions * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * directions


def _shares_bucket(lsh, left, right):
    return (lsh.buckets(left)[:, :, None] == lsh.buckets(right)[:, None, :]).any(
        axis=(1, 2)
    )


def test_fast_transform_matches_hadamard_matrix():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    assert hadamard_transform(np.eye(16)) == pytest.approx(matrix)


@pytest.mark.parametrize(
    "vectors, dimensions", [(500, 64), (10**9, 64), (10**6, 5), (10**6, 100)]
)
def test_tuned_lsh_finds_pairs_at_threshold_across_corpus_sizes(vectors, dimensions):
    rng = np.random.default_rng(1)
    unit_vectors = normalize_rows(rng.normal(size=(1500, dimensions)))
    lsh = CrossPolytopeHash.tuned(
        vectors, dimensions, cosine=0.93, recall=0.999, probes=4, seed=0
    )
    assert (
        _shares_bucket(
            lsh, unit_vectors, _rotate_vectors(unit_vectors, 0.93, rng)
        ).mean()
        >= 0.99
    )
    assert (
        _shares_bucket(
            lsh, unit_vectors, _rotate_vectors(unit_vectors, 0.0, rng)
        ).mean()
        <= 0.01
    )


def test_multi_probe_lsh_needs_fewer_tables():
    single_probe, multi_probe = (
        CrossPolytopeHash.tuned(10**5, 64, 0.93, 0.999, probes, 0) for probes in (1, 4)
    )
    assert multi_probe.tables < single_probe.tables / 2


@pytest.mark.parametrize("sample_rows", [2048, 0])
def test_neighbor_counts_and_components_match_brute_force_with_or_without_cliques(
    spark, as_if_huge, sample_rows
):
    rng = np.random.default_rng(2)
    base = normalize_rows(rng.normal(size=(60, 32)))
    cluster = _rotate_vectors(
        np.repeat(base[:1], 150, axis=0), rng.uniform(0.93, 1, (150, 1)), rng
    )
    chain = [base[1:2]]
    for _ in range(20):
        chain.append(_rotate_vectors(chain[-1], 0.95, rng))
    vectors = np.vstack(
        [
            base,
            cluster,
            *chain,
            cluster[:20],
            _rotate_vectors(base, 0.9301, rng),
            _rotate_vectors(base, 0.9299, rng),
        ]
    )
    vectors, labels = rng.permutation(vectors), rng.choice([1, 1, 1, 2], len(vectors))
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    roots = find_connected_components(range(len(vectors)), zip(*np.nonzero(adjacency)))
    expected = [
        (vec_id, int(adjacency[vec_id].sum()) - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]

    df = make_df(
        spark,
        list(zip(range(len(vectors)), (3 * vectors).tolist(), labels.tolist())),
        SCHEMA,
    )
    similarity = VectorSimilarity(
        recall=0.999999, sample_rows=sample_rows, block_rows=32
    )
    assert_rows_equal(
        find_near_duplicate_vectors(df, similarity, within="label"), expected
    )


def test_invalid_or_incomparable_vectors_have_no_duplicates(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]] * 2
    singletons = [
        *((vector, 1) for vector in invalid),
        ([1.0, 2.0], None),
        ([1.0, 2.0], None),
        ([1.0, 2.0, 0.0], 1),
    ]
    duplicates = [
        (101, [1.0, 2.0], 1),
        (101, [1.0, 2.0], 1),
        (102, [1e300, 2e300], 1),
        (103, [1e-310, 2e-310], 1),
    ]
    rows = [
        *((i, *row) for i, row in enumerate(singletons)),
        *duplicates,
        (None, [1.0, 2.0], 1),
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(make_df(spark, rows, SCHEMA)), within="label"
    )
    expected = [(i, 0, i, True) for i in range(len(singletons))] + [
        (i, 2, 101, i == 101) for i in (101, 102, 103)
    ]
    assert_rows_equal(result_df, expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_df(spark, [], SCHEMA)).count() == 0

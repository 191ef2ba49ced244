"""Tests for temperature-based source mixing."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from changeflow.llm.mixing import MixTarget, mix_sources, solve_exponent
from tests.llm.corpus import records, with_conflicting_columns
from tests.support import assert_rows_equal, make_df

SCHEMA = "doc_id bigint, text string, source string"
SOURCE_COUNTS_BY_SIZE = {9000: 1, 400: 2, 200: 1}


def _weights(exponent):
    powers = [
        size**exponent
        for size, count in SOURCE_COUNTS_BY_SIZE.items()
        for _ in range(count)
    ]
    return [power / sum(powers) for power in powers]


def _entropy(exponent):
    return -sum(weight * math.log2(weight) for weight in _weights(exponent))


def _make_skewed_corpus(spark):
    sources = ["web"] * 900 + ["books"] * 80 + [None] * 20
    return make_df(
        spark,
        [(i, "word " * (5 + i % 11), source) for i, source in enumerate(sources)],
        SCHEMA,
    )


def test_exponent_meets_target_entropy():
    assert _entropy(
        solve_exponent(
            SOURCE_COUNTS_BY_SIZE, MixTarget(entropy_bits=1.5, max_epochs=99)
        )
    ) == pytest.approx(1.5)
    midpoint_entropy = _entropy(
        solve_exponent(SOURCE_COUNTS_BY_SIZE, MixTarget(flatten=0.5, max_epochs=99))
    )
    assert midpoint_entropy == pytest.approx((_entropy(1) + 2) / 2)


def test_max_epochs_takes_precedence_over_target_entropy():
    exponent = solve_exponent(
        SOURCE_COUNTS_BY_SIZE, MixTarget(flatten=1.0, max_epochs=3)
    )
    assert _weights(exponent)[-1] * 10_000 / 200 == pytest.approx(3)


def test_clamps_unreachable_targets_and_rejects_infeasible_budget():
    assert solve_exponent(SOURCE_COUNTS_BY_SIZE, MixTarget(entropy_bits=0.01)) == 1
    assert solve_exponent(
        SOURCE_COUNTS_BY_SIZE, MixTarget(entropy_bits=9, max_epochs=99)
    ) == pytest.approx(0)
    with pytest.raises(ValueError, match="max_epochs"):
        solve_exponent(SOURCE_COUNTS_BY_SIZE, MixTarget(budget_tokens=50_000))


def test_each_source_meets_quota_with_at_most_one_partial_epoch(spark, as_if_huge):
    corpus_df = _make_skewed_corpus(spark)
    docs_per_source = Counter(row["source"] for row in records(corpus_df))
    mixed_rows = records(
        mix_sources(
            corpus_df, MixTarget(flatten=0.7, max_epochs=20, budget_tokens=8000)
        )
    )
    rows_by_source = defaultdict(list)
    for row in mixed_rows:
        rows_by_source[row["source"]].append(row)

    assert sum(
        rows[0]["source_weight"] for rows in rows_by_source.values()
    ) == pytest.approx(1)
    for source, rows in rows_by_source.items():
        assert sum(len(row["text"].split()) for row in rows) == pytest.approx(
            8000 * rows[0]["source_weight"], abs=8
        )
        assert len({(row["doc_id"], row["epoch"]) for row in rows}) == len(rows)
        docs_per_epoch = Counter(row["epoch"] for row in rows)
        assert all(
            docs_per_epoch[epoch] == docs_per_source[source]
            for epoch in range(max(docs_per_epoch))
        )
        first_half_tokens = sum(
            len(row["text"].split()) for row in rows if row["mix_position"] < 0.5
        )
        assert first_half_tokens == pytest.approx(
            4000 * rows[0]["source_weight"], rel=0.1
        )
    assert len(rows_by_source["web"]) < 900 and len(rows_by_source[None]) > 40


def test_mix_depends_on_seed_but_not_partitioning(spark):
    corpus_df = _make_skewed_corpus(spark)
    mixed_df = mix_sources(corpus_df)
    assert_rows_equal(mix_sources(corpus_df.repartition(3)), mixed_df)
    assert (
        mix_sources(corpus_df, seed=1)
        .select("doc_id")
        .exceptAll(mixed_df.select("doc_id"))
        .count()
        > 0
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, None, "x"),
        (3, "", "x"),
        (None, "c " * 200_000, None),
    ]
    corpus_df = with_conflicting_columns(
        make_df(spark, [*rows, (9, " ", "without tokens")], SCHEMA)
    )
    mixed_df = mix_sources(corpus_df, MixTarget(flatten=0))
    assert mixed_df.columns == [*corpus_df.columns, "source_weight", "mix_position"]
    expected = [(*row, 0, "extra", "extra") for row in rows]
    assert_rows_equal(
        mixed_df.select("doc_id", "text", "source", "epoch", "`a.b`", "draw"), expected
    )


def test_supports_custom_token_count_column_and_empty_corpus(spark):
    corpus_df = make_df(spark, [(doc_id, None, "x") for doc_id in range(100)], SCHEMA)
    assert (
        mix_sources(corpus_df, MixTarget(budget_tokens=2500), tokens=lit(10)).count()
        == 250
    )
    assert mix_sources(make_df(spark, [], SCHEMA)).count() == 0

"""Tests for DartMinHash and near-duplicate text clustering."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from changeflow.llm import queries
from changeflow.llm.dart_minhash import (
    WeightedSet,
    compute_signatures,
    weighted_jaccard,
)
from changeflow.llm.text_dedup import (
    TextSimilarity,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    find_connected_components,
    load_fixture_rows,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_rows_equal, data_dir


def _brute_force_dedup(texts):
    """Compute the expected rows from the exact weighted Jaccard similarity of all pairs that share a shingle."""
    weighted_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        tokens = text.lower().split()
        counts = Counter(
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))
        )
        weighted_sets[doc_id] = {
            shingle: 1 + math.log(count) for shingle, count in counts.items()
        }
        for shingle in counts:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    totals = {
        doc_id: sum(weights.values()) for doc_id, weights in weighted_sets.items()
    }
    for shingle, doc_ids in inverted_index.items():
        for a, b in combinations(doc_ids, 2):
            overlaps[a, b] += min(weighted_sets[a][shingle], weighted_sets[b][shingle])
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if overlap / (totals[a] + totals[b] - overlap) >= 0.8
    ]
    return [
        (doc_id, root, doc_id == root)
        for doc_id, root in find_connected_components(texts, edges).items()
    ]


def _apply_random_edits(tokens, edit_count, seed):
    rng, edited = random.Random(seed), list(tokens)
    for i in rng.sample(range(len(tokens)), edit_count):
        edited[i] = f"edit{rng.random()}"
    return edited


@pytest.mark.parametrize("size, scale", [(1, 3.0), (12, 0.4), (300, 5.0), (5000, 1.0)])
def test_signature_collision_rate_approximates_weighted_jaccard(size, scale):
    rng = np.random.default_rng(size)
    elements = np.arange(size, dtype=np.uint64)
    left, right = (
        WeightedSet(elements, rng.uniform(0.1, scale, size)) for _ in range(2)
    )
    signatures = np.hstack(
        [compute_signatures([left, right], 256, seed) for seed in range(16)]
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        weighted_jaccard(left, [right])[0], abs=0.03
    )


def test_signatures_are_independent_of_batching():
    sets = [
        WeightedSet(np.arange(size, dtype=np.uint64), np.ones(size))
        for size in (1, 40, 3000)
    ]
    assert (
        compute_signatures(sets, 192, 0)
        == np.vstack(
            [compute_signatures([weighted_set], 192, 0) for weighted_set in sets]
        )
    ).all()


def test_groups_match_brute_force_near_threshold(spark, as_if_huge):
    base, prefix, chain_tokens = (
        generate_words(150, 1),
        generate_words(100, 2),
        generate_words(150, 3),
    )
    texts = [_apply_random_edits(base, 1 + seed % 5, seed) for seed in range(90)]
    texts += [prefix + generate_words(5 + seed, 100 + seed) for seed in range(50)]
    texts += [
        chain_tokens := _apply_random_edits(chain_tokens, 2, 200 + step)
        for step in range(25)
    ]
    texts += [generate_words(60, 300 + seed) for seed in range(20)] + [
        generate_words(30, 4)
    ] * 60
    random.Random(5).shuffle(texts)
    texts = {doc_id: " ".join(tokens) for doc_id, tokens in enumerate(texts)}
    result_df = find_near_duplicate_groups(
        make_texts_df(spark, texts.items()), TextSimilarity(block_rows=8)
    )
    assert_rows_equal(result_df, _brute_force_dedup(texts))


def test_finds_duplicate_pair_when_neither_matches_first_bucket_member(spark):
    prefix = generate_words(200, 6)
    texts = [prefix] + [
        prefix + generate_words(70, 400 + i // 2) + [str(i)] for i in range(40)
    ]
    texts = {doc_id: " ".join(tokens) for doc_id, tokens in enumerate(texts)}
    # With so few, narrow bands, many pairs collide only in buckets whose first member is the prefix-only document.
    result_df = find_near_duplicate_groups(
        make_texts_df(spark, texts.items()), TextSimilarity(bands=2, band_width=1)
    )
    assert_rows_equal(result_df, _brute_force_dedup(texts))


def test_fixture_document_groups_match_brute_force(spark):
    texts = {row["doc_id"]: row["text"] for row in load_fixture_rows("documents")}
    assert_rows_equal(
        queries.duplicate_documents(spark, data_dir("sf0.01")),
        _brute_force_dedup(texts),
    )


def test_keeps_one_row_per_group_with_edge_case_rows(spark):
    long_tokens = generate_words(120_000, 7)
    threshold_tokens = generate_words(14, 8)
    expected = [
        (1, None),
        (2, None),
        (3, ""),
        (5, "Two words"),
        (7, "other words"),
        (8, " ".join(long_tokens)),
    ]
    expected += [
        (10, generate_text(40, 9)),
        (11, " ".join(threshold_tokens)),
        (None, "no id"),
        (None, "no id"),
    ]
    duplicates = [
        (4, " \n"),
        (6, "two\u00a0 WORDS"),
        (9, " ".join(_apply_random_edits(long_tokens, 500, 1))),
        (12, " ".join(threshold_tokens[:12])),
    ]
    documents_df = with_conflicting_columns(
        make_texts_df(
            spark, [*expected, *duplicates, expected[6], duplicates[1], expected[0]]
        )
    )
    result_df = drop_near_duplicates(documents_df)
    assert result_df.columns == documents_df.columns
    assert_rows_equal(result_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_texts_df(spark, [])).count() == 0

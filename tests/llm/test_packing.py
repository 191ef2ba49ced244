"""Tests for sequence packing, checked against a linear-scan best fit and direct tokenizer output."""

import os
import struct
import zlib
from collections import defaultdict
from itertools import accumulate

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from changeflow.llm import queries
from changeflow.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split_documents,
    pack_pieces,
)
from tests.llm.corpus import (
    load_fixture_rows,
    generate_text,
    records,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir, make_df

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint"


def _path(tokenizer_name):
    return os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_name)


def _expected_pieces(rows, tokenizer_name, window_size):
    tokenizer = Tokenizer.from_file(_path(tokenizer_name))
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for start in range(0, len(token_ids), window_size):
            piece = token_ids[start : start + window_size]
            yield doc_id, start, len(piece), len(token_ids), struct.pack(
                f"<{len(piece)}I", *piece
            )


def _sequence_lengths(packed_df, window_size):
    """Yield each sequence's length, asserting that its pieces are contiguous and fit in the window."""
    sequences = defaultdict(list)
    for row in records(packed_df):
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for offsets, lengths in (zip(*sorted(pieces)) for pieces in sequences.values()):
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1]
            and sum(lengths) <= window_size
        )
        yield sum(lengths)


@settings(deadline=None)
@for_all(
    st.integers(1, 33).flatmap(
        lambda size: st.tuples(st.just(size), st.lists(st.integers(1, size)))
    )
)
def test_best_fit_selects_tightest_bin(case):
    window_size, lengths = case
    remaining_capacities = []
    for length, bin_index, offset in zip(lengths, *pack_best_fit(lengths, window_size)):
        candidates = [
            capacity for capacity in remaining_capacities if capacity >= length
        ]
        if not candidates:
            remaining_capacities.append(window_size)
        assert (
            remaining_capacities[bin_index]
            == min(candidates, default=window_size)
            == window_size - offset
        )
        remaining_capacities[bin_index] -= length


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_tokenizer_output(spark, name):
    texts = [
        None,
        "",
        " \n",
        "It's ΟΔΟΣ İ e\u0301 \u0301x a\u00a0b\x1cc\x0bd 12,5 😀 <|endoftext|>!",
        "z" * 5000,
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (9, generate_text(20_000, 1)),
        (3, texts[3]),
    ]
    pieces_df = tokenize_and_split_documents(
        with_conflicting_columns(make_texts_df(spark, rows)), _path(name), 64, 2
    )
    assert_rows_equal(pieces_df, list(_expected_pieces(rows, name, 64)))


def test_sharded_packing_is_efficient_with_mostly_duplicate_rows(spark, as_if_huge):
    rows = [(doc_id, 0, 1 + doc_id * 37 % 100) for doc_id in range(900)] + [
        (None, 0, 25)
    ] * 1100
    pieces_df = with_conflicting_columns(make_df(spark, rows, PIECES_SCHEMA))
    packed_df = pack_pieces(pieces_df, 100, shard_pieces=500)
    assert packed_df.columns == pieces_df.columns
    assert_rows_equal(packed_df.select("doc_id", "start", "length"), rows)
    lengths = list(_sequence_lengths(packed_df, 100))
    assert sum(lengths) / (100 * len(lengths)) > 0.97


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [
        (i, 0, length, struct.pack(f"<{length}I", *[i] * length))
        for i, length in enumerate([5, 4, 2], 1)
    ]
    packed_df = pack_pieces(make_df(spark, rows, f"{PIECES_SCHEMA}, ids binary"), 8)
    expected = [([1] * 5 + [3] * 2 + [0], [1, 3], [5, 2]), ([2] * 4, [2], [4])]
    assert_rows_equal(
        assemble_sequences(packed_df, 8, pad_id=0).drop("sequence_id"), expected
    )


def test_empty_input_returns_no_sequences(spark):
    pieces_df = tokenize_and_split_documents(
        make_texts_df(spark, []), _path("word_bpe_49k.json"), 8, 2
    )
    assert assemble_sequences(pack_pieces(pieces_df, 8), 8, pad_id=0).count() == 0


def test_packs_fixture_documents_losslessly_with_little_padding(spark):
    rows = [(row["doc_id"], row["text"]) for row in load_fixture_rows("documents")]
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in _expected_pieces(rows, "word_bpe_49k.json", 4096)
    ]
    packed_df = queries.packed_pieces(spark, data_dir("sf0.01"))
    assert_rows_equal(
        packed_df.select("doc_id", "start", "length", "doc_tokens", "ids_crc32"),
        expected,
    )
    lengths = list(_sequence_lengths(packed_df, 4096))
    assert sum(lengths) / (4096 * len(lengths)) > 0.99

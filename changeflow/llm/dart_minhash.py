"""Weighted word shingles and their DartMinHash signatures (Christiani, 2020), computed for a batch of texts.

Each possible element has a unit-rate Poisson process over the (weight, time) plane, whose points are
called darts. A dart hits a weighted set if it lies below that element's weight in the set. Each dart is
also assigned to a signature slot, and the signature keeps the earliest hit per slot. The probability
that two sets match in a slot equals their weighted Jaccard similarity.

Darts are generated from hashes, one unit cell at a time, and only until every slot is filled.
A signature of length k therefore takes about k ln k steps plus one per element, whereas standard
MinHash takes k per element.
"""

import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from changeflow.llm.support.arrays import expand_counts

# The increment and multipliers of the SplitMix64 generator.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Lookup table from the top 16 bits of a cell's hash to its dart count, which is Poisson-distributed with mean 1.
_DARTS_IN_CELL = np.searchsorted(
    list(accumulate(math.exp(-1) / math.factorial(count) for count in range(12))),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)
_NO_DART = np.iinfo(np.uint64).max


class WeightedSet(NamedTuple):
    """Sorted, distinct 64-bit `elements` with positive `weights`."""

    elements: np.ndarray
    weights: np.ndarray


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Lowercase each text, split it on whitespace and hash each word."""
    return [
        np.fromiter(
            map(
                xxhash.xxh3_64_intdigest,
                " ".join(text.lower().split()).encode().split(),
            ),
            np.uint64,
        )
        for text in texts.fill_null("").to_pylist()
    ]


def build_shingle_set(word_hashes: np.ndarray, shingle_size: int) -> WeightedSet:
    """Build word shingles weighted by 1 + ln(count). Empty input or fewer than `shingle_size` words gives one shingle."""
    shingles = np.zeros(max(len(word_hashes) - shingle_size + 1, 1), np.uint64)
    for offset in range(min(shingle_size, len(word_hashes))):
        shingles = (
            shingles * _SPLITMIX_INCREMENT
            + word_hashes[offset : offset + len(shingles)]
        )
    elements, counts = np.unique(shingles, return_counts=True)
    return WeightedSet(elements, 1 + np.log(counts))


def weighted_jaccard(
    query: WeightedSet, candidates: Sequence[WeightedSet]
) -> np.ndarray:
    """Compute the exact similarity of `query` to each candidate: sum(min weights) / sum(max weights)."""
    set_idx, elements, weights = _flatten_sets(candidates)
    query_idx = np.searchsorted(query.elements, elements).clip(
        max=len(query.elements) - 1
    )
    intersection = np.bincount(
        set_idx,
        np.minimum(query.weights[query_idx], weights)
        * (query.elements[query_idx] == elements),
    )
    return intersection / (
        query.weights.sum() + np.bincount(set_idx, weights) - intersection
    )


def compute_signatures(
    sets: Sequence[WeightedSet], num_hashes: int, seed: int
) -> np.ndarray:
    """Return a matrix with a one-byte fingerprint of the earliest dart for each set and signature slot."""
    set_idx, elements, weights = _flatten_sets(sets)
    # Split each element's weight range into unit-height strips. Only the top strip can be partially filled.
    element_idx, level = expand_counts(np.ceil(weights))
    strip_hashes = _derive_hashes(
        _derive_hashes(elements, np.array([seed]))[element_idx], level
    )
    strip_set_idx = set_idx[element_idx]
    thresholds = (weights[element_idx] - level) * 2**16

    min_times = np.full((len(sets), num_hashes), _NO_DART)
    total_weights = np.bincount(set_idx, weights)
    elapsed = np.zeros(len(sets), np.int64)
    target_darts = num_hashes * (math.log(num_hashes) + 1)
    while len(strip_hashes):
        duration = np.ceil(target_darts / total_weights).astype(np.int64)
        strip_idx, time_step = expand_counts(duration[strip_set_idx])
        time_step += elapsed[strip_set_idx[strip_idx]]
        cell_hashes = _derive_hashes(strip_hashes[strip_idx], time_step)
        cell_idx, dart_idx = expand_counts(_DARTS_IN_CELL[cell_hashes >> 48])
        dart_hashes = _derive_hashes(cell_hashes[cell_idx], dart_idx)
        strip_idx = strip_idx[cell_idx]

        # A dart's hash encodes its height within the strip, its signature slot and its offset within the time step.
        is_hit = (dart_hashes & 0xFFFF) < thresholds[strip_idx]
        slot_idx = ((dart_hashes >> 16 & 0xFFFF) * np.uint64(num_hashes) >> 16).astype(
            np.int64
        )
        times = np.where(
            is_hit,
            time_step[cell_idx].astype(np.uint64) << 32 | dart_hashes >> 32,
            _NO_DART,
        )
        np.minimum.at(
            min_times.reshape(-1),
            strip_set_idx[strip_idx] * num_hashes + slot_idx,
            times,
        )

        elapsed = elapsed + duration
        target_darts = 2 * num_hashes
        is_incomplete = (min_times == _NO_DART).any(axis=1)[strip_set_idx]
        strip_hashes = strip_hashes[is_incomplete]
        strip_set_idx = strip_set_idx[is_incomplete]
        thresholds = thresholds[is_incomplete]
    return _derive_hashes(min_times, np.array([0])).astype(np.uint8)


def _flatten_sets(
    sets: Sequence[WeightedSet],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    elements, weights = zip(*sets)
    set_idx = np.repeat(
        np.arange(len(sets)), [len(set_elements) for set_elements in elements]
    )
    return set_idx, np.concatenate(elements), np.concatenate(weights)


def _derive_hashes(seeds: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Derive an independent hash per (seed, index) pair: the SplitMix64 output at that index for that seed."""
    state = seeds + (indices + 1).astype(np.uint64) * _SPLITMIX_INCREMENT
    state = (state ^ state >> 30) * _SPLITMIX_MULTIPLIERS[0]
    state = (state ^ state >> 27) * _SPLITMIX_MULTIPLIERS[1]
    return state ^ state >> 31

"""Cross-polytope LSH for cosine similarity (Andoni et al., 2015), applied to a batch of vectors.

Each vector is randomly rotated and hashed to the nearest vertex of the cross-polytope: the signed axis
of its largest-magnitude component. The rotation is approximated by three rounds of sign flips and fast
Hadamard transforms. Each table's bucket key combines several such hashes, and multi-probing also checks
the next closest buckets.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

_MIN_WIDTH = 64
_ROTATION_ROUNDS = 3
_NUM_PROBE_VERTICES = 3
_KEY_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)
_CALIBRATION_PAIRS = 2_000


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Multi-probe LSH with `tables` hash tables, each combining `depth` hashes and probing `probes` buckets."""

    tables: int
    depth: int
    probes: int
    seed: int

    @classmethod
    def tuned(
        cls,
        num_vectors: int,
        dimensions: int,
        cosine: float,
        recall: float,
        probes: int,
        seed: int,
    ) -> "CrossPolytopeHash":
        """Build a hash deep enough that unrelated vectors rarely collide, with enough tables for `recall` at `cosine`.

        The per-table collision probability is estimated from random pairs with exactly that cosine similarity.
        """
        width = _get_padded_width(dimensions)
        depth = max(math.ceil(math.log(max(num_vectors, 1) * probes**2, 2 * width)), 2)
        single_table = cls(1, depth, probes, seed)

        left, orthogonal = np.random.default_rng(seed).normal(
            size=(2, _CALIBRATION_PAIRS, width)
        )
        left = normalize_rows(left)
        orthogonal = normalize_rows(
            orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        collisions = (
            single_table.buckets(left)[:, :, None]
            == single_table.buckets(right)[:, None, :]
        ).any(axis=(1, 2))
        collision_prob = (collisions.sum() + 1) / (len(collisions) + 2)
        return replace(
            single_table,
            tables=math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)),
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the 64-bit keys of all buckets probed for each row."""
        columns = np.zeros(
            (_get_padded_width(unit_vectors.shape[1]), len(unit_vectors)), np.float32
        )
        columns[: unit_vectors.shape[1]] = unit_vectors.T
        rng = np.random.default_rng(self.seed)
        signs = rng.choice(
            np.float32([-1, 1]),
            (self.tables, self.depth, _ROTATION_ROUNDS, len(columns), 1),
        )
        return np.hstack(
            [
                self._probe(table_idx, columns, signs[table_idx])
                for table_idx in range(self.tables)
            ]
        )

    def _probe(
        self, table_idx: int, columns: np.ndarray, signs: np.ndarray
    ) -> np.ndarray:
        """Find the lowest-cost vertex combinations by beam search. A vertex's cost is its gap to the best score."""
        num_vectors = columns.shape[1]
        keys = np.full((num_vectors, 1), table_idx + 1, np.int64)
        costs = np.zeros((num_vectors, 1), np.float32)
        for rotation_signs in signs:
            rotated = columns
            for round_signs in rotation_signs:
                rotated = hadamard_transform(rotated * round_signs)
            vertices, scores = _find_nearest_vertices(np.ascontiguousarray(rotated.T))
            keys = (keys[:, :, None] * _KEY_MULTIPLIER + vertices[:, None, :]).reshape(
                num_vectors, -1
            )
            costs = (costs[:, :, None] + (scores[:, :1] - scores)[:, None, :]).reshape(
                num_vectors, -1
            )
            best_idx = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys = np.take_along_axis(keys, best_idx, axis=1)
            costs = np.take_along_axis(costs, best_idx, axis=1)
        return keys


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(d log d). Modifies the input in place."""
    width = len(columns)
    for stage in range(width.bit_length() - 1):
        halves = columns.reshape(width >> (stage + 1), 2, -1)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
    columns *= width**-0.5
    return columns


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling first to avoid overflow and underflow."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _find_nearest_vertices(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest vertices, closest first, and its projection onto each."""
    row_idx = np.arange(len(rotated))
    magnitudes = np.abs(rotated)
    axes = []
    for _ in range(_NUM_PROBE_VERTICES):
        axes.append(magnitudes.argmax(axis=1))
        magnitudes[row_idx, axes[-1]] = -1
    axes = np.stack(axes, axis=1)
    components = np.take_along_axis(rotated, axes, axis=1)
    return 2 * axes + (components < 0), np.abs(components)


def _get_padded_width(dimensions: int) -> int:
    return max(_MIN_WIDTH, 1 << (dimensions - 1).bit_length())

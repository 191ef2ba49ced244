"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Give item i `counts[i]` slots; return each slot's item and its number within that item."""
    counts = counts.astype(np.int64, copy=False)
    items = np.repeat(np.arange(len(counts)), counts)
    return items, np.arange(len(items)) - (np.cumsum(counts) - counts)[items]


def to_list_array(counts: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Consecutive runs of `values` as lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), values
    )


def to_padded_matrix(vectors: pa.ListArray, width: int, dtype: type) -> np.ndarray:
    """Lists of at most `width` numbers as the rows of a matrix, filled up with zeros."""
    matrix = np.zeros((len(vectors), width), dtype)
    filled = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[filled] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Cut rows into runs of about `max_bytes` of text, to bound working memory. No text is divided."""
    row_overhead = 512
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + row_overhead
    )
    return iter_key_runs(np.cumsum(sizes) // max_bytes)


def iter_key_runs(keys: np.ndarray) -> Iterator[slice]:
    """The runs of equal neighbours in `keys`."""
    edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return (slice(start, stop) for start, stop in pairwise(edges) if stop > start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Cut a stream of batches anew, into at least `min_rows` rows each and never inside a run of one `key`."""
    held, held_rows = [], 0
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        previous = held[-1][key][-1].as_py() if held else keys[0]
        run_starts = np.flatnonzero(keys != np.append(previous, keys[:-1]))
        if len(run_starts) and held_rows + run_starts[-1] >= min_rows:
            yield pa.concat_batches([*held, batch[: run_starts[-1]]])
            held = []
            held_rows = 0
            batch = batch[run_starts[-1] :]
        held.append(batch)
        held_rows += len(batch)
    if held:
        yield pa.concat_batches(held)

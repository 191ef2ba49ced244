"""Sequence packing of tokenized documents into fixed context windows using best-fit decreasing.

Only documents longer than a window are split. `tokenize_and_split_documents` produces the pieces,
`pack_pieces` assigns each a sequence and offset, and `assemble_sequences` concatenates them into
training sequences.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from changeflow.llm.encoding import ID_TYPE, BatchEncoder
from changeflow.llm.support.arrays import (
    to_list_array,
    iter_key_runs,
    iter_text_slices,
    rebatch_by_key,
)
from changeflow.llm.support.frames import (
    broadcast_if_small,
    find_hot_keys,
    unpack_rows,
    repartition_if_small,
)
from changeflow.llm.support.memory import BATCH_BYTES, map_texts
from changeflow.storage import materialize

_PIECE_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")),
        ("ids", pa.binary()),
    ]
)


def tokenize_and_split_documents(
    documents: DataFrame,
    tokenizer_path: str,
    window_size: int,
    eos_id: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split it into full windows and a remainder.

    Each piece has `doc_id`, `start` and `length` within the document, `doc_tokens`, and its `ids` as
    little-endian 32-bit integers. A null text is treated as empty and yields only the EOS token. Every
    row is processed, including those with null or duplicate ids. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = BatchEncoder(tokenizer_json)
        eos_bytes = np.array(eos_id, ID_TYPE).tobytes()
        bytes_per_id = ID_TYPE.itemsize
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"], 2 * BATCH_BYTES)
        ):
            pieces = []
            for doc_id, ids in zip(chunk["id"].to_pylist(), encode(chunk["text"])):
                ids = ids.as_py() + eos_bytes
                for byte_offset in range(0, len(ids), window_size * bytes_per_id):
                    piece = ids[byte_offset : byte_offset + window_size * bytes_per_id]
                    pieces.append(
                        (
                            doc_id,
                            byte_offset // bytes_per_id,
                            len(piece) // bytes_per_id,
                            len(ids) // bytes_per_id,
                            piece,
                        )
                    )
            yield pa.record_batch(list(zip(*pieces)), _PIECE_SCHEMA)

    texts = documents.select(
        col(id_col).cast("bigint").alias("id"),
        col(text_col).cast("string").alias("text"),
    )
    return map_texts(
        repartition_if_small(texts),
        tokenize_and_split,
        from_arrow_schema(_PIECE_SCHEMA),
    )


def pack_pieces(
    pieces: DataFrame, window_size: int, *, shard_pieces: int = 16_384
) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with a `doc_id`, a `start` and a `length` from 1 to `window_size`.

    Pieces are hashed into shards of about `shard_pieces` rows. Each shard is packed independently using
    only the lengths, at a cost of about one partially filled window per shard. Offsets are contiguous
    from 0; sequence ids are unique but not necessarily consecutive. Ties in length are broken by
    `doc_id` and `start`, and duplicate rows are packed separately. All input columns are preserved,
    except that the two new columns overwrite any of the same name. Empty input returns no rows.
    """
    key = xxhash64("doc_id", "start").alias("key")
    # Materialize the generated ids before use so that a task retry cannot change them.
    piece_id = monotonically_increasing_id().alias("piece")
    indexed_pieces = materialize(pieces.select(struct("*").alias("row"), key, piece_id))
    num_shards = max(math.ceil(indexed_pieces.count() / shard_pieces), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        tie_breakers = [(name, "ascending") for name in ("doc_id", "start", "piece")]
        shard = shard.sort_by([("length", "descending"), *tie_breakers])
        window_ids, offsets = pack_best_fit(shard["length"].to_pylist(), window_size)
        sequence_ids = np.array(window_ids) * num_shards + shard["shard"].to_numpy()
        return pa.table(
            {"piece": shard["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    hot_keys = find_hot_keys(
        indexed_pieces.groupBy("key").agg(count("*").alias("size")), ["key"]
    )
    salt = pmod(xxhash64("piece"), coalesce("_salts", lit(1)))
    shard_id = pmod(xxhash64("key", salt), lit(num_shards)).alias("shard")
    lengths = indexed_pieces.join(hot_keys, "key", "left").select(
        shard_id, "piece", "row.doc_id", "row.start", "row.length"
    )
    assignments = lengths.groupBy("shard").applyInArrow(
        pack_shard, "piece bigint, sequence_id bigint, offset bigint"
    )
    packed = indexed_pieces.join(broadcast_if_small(materialize(assignments)), "piece")
    return unpack_rows(packed, sequence_id=col("sequence_id"), offset=col("offset"))


def assemble_sequences(packed: DataFrame, window_size: int, pad_id: int) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: `sequence_id`, `input_ids`, `doc_ids` and `piece_lengths`.

    A sequence is padded to `window_size` unless its length is a power of two, in which case it can be
    batched at that length.
    """

    def assemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in rebatch_by_key(batches, "sequence_id"):
            runs, sequences = list(iter_key_runs(pieces["sequence_id"].to_numpy())), []
            for run in runs:
                ids = np.frombuffer(b"".join(pieces["ids"][run].to_pylist()), "<i4")
                padding = 0 if len(ids).bit_count() == 1 else window_size - len(ids)
                sequences.append(np.pad(ids, (0, padding), constant_values=pad_id))
            piece_counts = [run.stop - run.start for run in runs]
            yield pa.record_batch(
                {
                    "sequence_id": pieces["sequence_id"].take(
                        [run.start for run in runs]
                    ),
                    "input_ids": to_list_array(
                        [len(ids) for ids in sequences], np.concatenate(sequences)
                    ),
                    "doc_ids": to_list_array(piece_counts, pieces["doc_id"]),
                    "piece_lengths": to_list_array(piece_counts, pieces["length"]),
                }
            )

    partitioned = packed.select(
        "sequence_id", "offset", "doc_id", "length", "ids"
    ).repartition("sequence_id")
    schema = "sequence_id bigint, input_ids array<int>, doc_ids array<bigint>, piece_lengths array<bigint>"
    return partitioned.sortWithinPartitions("sequence_id", "offset").mapInArrow(
        assemble, schema
    )


def pack_best_fit(
    lengths: Sequence[int], window_size: int
) -> tuple[list[int], list[int]]:
    """Assign each length, in order, to the fullest open window that fits it; return window ids and offsets."""
    tree = _CapacitySegmentTree(window_size)
    num_windows = 0
    window_ids = []
    offsets = []
    for length in lengths:
        if not length or not 0 < length <= window_size:
            raise ValueError(
                f"a piece of length {length} does not fit windows of {window_size}"
            )
        if best_fit := tree.take_tightest(length):
            window_id, capacity = best_fit
        else:
            window_id = num_windows
            capacity = window_size
            num_windows = num_windows + 1
        window_ids.append(window_id)
        offsets.append(window_size - capacity)
        if capacity > length:
            tree.put(window_id, capacity - length)
    return window_ids, offsets


class _CapacitySegmentTree:
    """A segment tree over remaining capacities. Each node counts the open windows in its range."""

    def __init__(self, window_size: int):
        self._leaves = 1 << window_size.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = {}

    def put(self, window_id: int, capacity: int) -> None:
        """Insert a window, indexed by its remaining capacity."""
        self._by_room.setdefault(capacity, []).append(window_id)
        self._count(capacity, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the fullest window that fits `length`; return its id and remaining capacity, or None if none fits."""
        node = self._leaves + length
        while not self._counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        capacity = node - self._leaves
        self._count(capacity, -1)
        return self._by_room[capacity].pop(), capacity

    def _count(self, capacity: int, delta: int) -> None:
        node = self._leaves + capacity
        while node:
            self._counts[node] += delta
            node >>= 1

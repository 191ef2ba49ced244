"""A stored table with one row per key, kept up to date by merging changes into it."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from changeflow.operators.state import get_latest_changes, get_active_rows
from changeflow.storage import VersionedTable

_MAX_BROADCAST_KEYS = 2_000_000
_MAX_POINT_LOOKUPS = 256
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "512"}


class KeyedTable:
    """A merge-on-read table that stores the latest change per key, as determined by `order`.

    Tombstones are retained so that a late change cannot restore a deleted key.

    Each merge appends its changes as a new part, and readers deduplicate across parts. The latest
    change wins regardless of its part, so merges are idempotent and order-independent. Once there
    are `max_parts` parts, a merge also compacts the newer ones, so the number of times a row is
    rewritten is logarithmic in the table size.

    Parts are sorted by `looked_up_by` (default: `keys`) and written with small Parquet pages, so a
    point lookup reads one page per key and part regardless of table size. For tables that are only
    read in full, set `for_lookups=False` to skip the sort and its shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[Column | str] = ("seq",),
        max_parts: int = 16,
        looked_up_by: Sequence[str] = (),
        for_lookups: bool = True,
    ):
        self.keys = list(keys)
        self._order = order
        self._max_parts = max_parts
        self._looked_up_by = list(looked_up_by or keys)
        self._layout = list(dict.fromkeys([*self._looked_up_by, *keys]))
        self._for_lookups = for_lookups
        options = _SMALL_PAGE_OPTIONS if for_lookups else None
        self._table = VersionedTable(
            spark, path, hide_replaced=False, write_options=options
        )

    def exists(self, before: str | None = None) -> bool:
        """Return whether any merge has been committed, ignoring the latest one if it is tagged `before`."""
        return self._table.exists(before)

    def start_from(self, changes: DataFrame) -> None:
        """Initialize the table with one change per key, such as a snapshot. No-op if the table exists."""
        if not self.exists():
            self.replace(changes)

    def replace(self, changes: DataFrame, tag: str | None = None) -> None:
        """Overwrite the table with `changes` (one per key), unless batch `tag` has already been applied."""
        self._table.replace(self._laid_out(changes), tag)

    def merge(
        self, changes: DataFrame, tag: str | None = None, fold_first: bool = True
    ) -> None:
        """Apply changes atomically, unless batch `tag` has already been applied.

        If duplicate keys are rare, set `fold_first=False` to skip pre-write deduplication and its
        shuffle. Readers deduplicate anyway.
        """
        parts = self._table.live_parts()
        if len(parts) < self._max_parts:
            append_df = self.fold(changes) if fold_first or not parts else changes
            self._table.append(
                (
                    append_df.sortWithinPartitions(self._layout)
                    if self._for_lookups
                    else append_df
                ),
                tag,
            )
            return
        # Exclude the oldest parts from compaction as long as each is larger than all newer parts combined.
        sizes = [self._table.size_of(part) for part in parts]
        num_retained = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 1,
        )
        recent_df = self._table.read_parts(parts[num_retained:])
        self._table.replace(
            self._laid_out(self.fold(recent_df.unionByName(changes))),
            tag,
            keep_parts=num_retained,
        )

    def fold(self, changes: DataFrame) -> DataFrame:
        """Return the latest change for each key."""
        return get_latest_changes(changes, self.keys, self._order)

    def stored_changes(
        self, of: DataFrame | None = None, before: str | None = None
    ) -> DataFrame:
        """Read changes without deduplicating, optionally only those that match `of` on `looked_up_by`.

        `of` is scanned for statistics first, so it should be cheap to read. The table scan is pruned by
        its keys, or by their range if there are many. With up to two million rows, `of` is broadcast to
        avoid shuffling the table. Above that, a size-bounded Bloom filter drops most non-matching keys
        before the shuffle.
        """
        changes = self._table.read(before)
        if of is None:
            return changes
        leading_key = self._looked_up_by[0]
        keys_df = of.select(
            [
                col(name).try_cast(changes.schema[name].dataType)
                for name in self._looked_up_by
            ]
        )
        agg_exprs = (
            count("*"),
            approx_count_distinct(leading_key),
            F.min(leading_key),
            F.max(leading_key),
        )
        row_count, distinct_count, min_key, max_key = keys_df.agg(*agg_exprs).first()
        if isinstance(changes.schema[leading_key].dataType, IntegralType | StringType):
            if distinct_count <= _MAX_POINT_LOOKUPS:
                values = [
                    value
                    for (value,) in keys_df.select(leading_key).distinct().collect()
                ]
                changes = changes.where(_equals_any(col(leading_key), values))
            else:
                changes = changes.where(col(leading_key).between(min_key, max_key))
        if row_count <= _MAX_BROADCAST_KEYS:
            keys_df = broadcast(keys_df)
        else:
            changes, keys_df = _apply_bloom_filter(changes, keys_df), keys_df.distinct()
        return changes.join(keys_df, self._looked_up_by, "left_semi").select(
            changes.columns
        )

    def read(self) -> DataFrame:
        """Read the latest change for each key, including tombstones.

        The base (oldest) part has one change per key. If the later delta parts are small, only their
        keys are deduplicated, and the rest of the table is read without a shuffle.
        """
        parts = self._table.live_parts()
        changes = self._table.read_parts(parts)
        if len(parts) == 1:
            return changes
        base_size, *delta_sizes = map(self._table.size_of, parts)
        delta_df = self._table.read_parts(parts[1:])
        if sum(delta_sizes) > base_size / 4 or delta_df.count() > _MAX_BROADCAST_KEYS:
            # Each part has few changes per key, so map-side deduplication would sort and spill for no benefit.
            return self.fold(changes.repartition(*self.keys))
        changed_keys = broadcast(delta_df.select(self.keys))
        latest_df = self.fold(changes.join(changed_keys, self.keys, "left_semi"))
        return (
            changes.join(changed_keys, self.keys, "left_anti")
            .unionByName(latest_df)
            .select(changes.columns)
        )

    def rows(self) -> DataFrame:
        """Return the active rows, with the log position of each row's latest change as `last_seq`."""
        return get_active_rows(self.read(), self.keys)

    def _laid_out(self, changes: DataFrame) -> DataFrame:
        return changes.orderBy(self._layout) if self._for_lookups else changes


def _apply_bloom_filter(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Filter `rows` with a Bloom filter built from the keys in `wanted`.

    All matching rows are kept. The false positive rate is about 1% for 10 million keys and 15% for
    30 million. Each key sets four bits in one 64-bit word, using at most `_MAX_BROADCAST_KEYS` words.
    """
    key_hash = xxhash64(*wanted.columns)
    word_idx = pmod(key_hash, lit(_MAX_BROADCAST_KEYS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (_bit_mask(position) for position in bit_positions),
    )
    bloom_df = wanted.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return rows.join(
        broadcast(bloom_df),
        (word_idx == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask),
        "semi",
    )


def _bit_mask(place: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), place)


def _equals_any(column: Column, values: Sequence) -> Column:
    """Build `isin` as a balanced OR tree, since Parquet prunes a long IN list only by its min/max range."""
    if len(values) < 2:
        return column == values[0] if values else lit(False)
    middle = len(values) // 2
    return _equals_any(column, values[:middle]) | _equals_any(column, values[middle:])

"""Pairwise comparison within hash buckets without materializing the pairs.

Each bucket's comparison matrix is split into tiles of bounded size, which tasks process independently.
Members of the same `group` are already linked, so the bucket's largest group contributes columns but
no rows: a million duplicates plus one other member need only a million comparisons.
A pair that shares several buckets is assigned to the bucket with the smallest key.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    map_zip_with,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from changeflow.llm.support.arrays import iter_key_runs, rebatch_by_key
from changeflow.llm.support.frames import join_skewed_groups
from changeflow.storage import materialize


def filter_candidate_buckets(members: DataFrame) -> DataFrame:
    """Keep rows (`bucket`, `id`, ...) in buckets with multiple members, adding the bucket's `size` and `first` id.

    Buckets with identical members are deduplicated to the smallest key, since the others are assigned no pairs.
    """
    bucket_stats = members.groupBy("bucket").agg(
        count("*").alias("size"),
        F.min("id").alias("first"),
        bit_xor(xxhash64("id")).alias("members"),
    )
    distinct_buckets = (
        bucket_stats.where("size > 1")
        .groupBy("size", "first", "members")
        .agg(F.min("bucket").alias("bucket"))
    )
    return materialize(
        join_skewed_groups(
            members, materialize(distinct_buckets.drop("members")), ["bucket"], "id"
        )
    )


def assign_tiles(members: DataFrame, payload: DataFrame, block_cost: int) -> DataFrame:
    """Assign materialized rows (`bucket`, `id`, `group`, `cost`) to tiles, sorted for `iter_tiles`.

    A tile's rows and its columns each have a total cost of about `block_cost`. `payload` is joined on `id`.
    """
    group_stats = members.groupBy("bucket", "group").agg(
        F.sum("cost").alias("cost"), count("*").alias("size")
    )
    layouts = group_stats.groupBy("bucket").agg(
        F.sum("size").alias("size"),
        F.max(struct("cost", "group"))["group"].alias("largest_group"),
        ceil((F.sum("cost") - F.max("cost")) / block_cost).alias("row_blocks"),
        ceil(F.sum("cost") / block_cost).alias("column_blocks"),
    )
    with_layout = join_skewed_groups(
        members.drop("size"),
        materialize(layouts.where("row_blocks > 0")),
        ["bucket"],
        "id",
    )

    def get_block_indices(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    def get_tile_id(row: Column, column: Column) -> Column:
        return xxhash64("bucket", row, column)

    member_hash = xxhash64("bucket", "id")
    outside_largest_group = col("group") != col("largest_group")
    row_tiles = transform(
        get_block_indices("column_blocks"),
        lambda column: get_tile_id(pmod(member_hash, "row_blocks"), column),
    )
    column_tiles = transform(
        get_block_indices("row_blocks"),
        lambda row: get_tile_id(row, pmod(member_hash, "column_blocks")),
    )
    earlier_buckets_window = (
        Window.partitionBy("id")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    roles = map_zip_with(
        _as_set(when(outside_largest_group, row_tiles).otherwise(array())),
        _as_set(column_tiles),
        lambda _, row, column: struct(
            row.isNotNull().alias("is_row"), column.isNotNull().alias("is_column")
        ),
    )
    with_roles = with_layout.select(
        "id",
        "group",
        outside_largest_group.alias("outsider"),
        collect_list("bucket").over(earlier_buckets_window).alias("earlier"),
        roles.alias("roles"),
    )
    exploded = with_roles.join(payload, "id").select(
        "*", explode("roles").alias("tile", "role")
    )
    return (
        exploded.select("*", "role.*")
        .drop("role", "roles")
        .repartition("tile")
        .sortWithinPartitions("tile", "id")
    )


def iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each tile in one partition of the `assign_tiles` output, with its members sorted by id."""
    for batch in rebatch_by_key(batches, "tile"):
        for run in iter_key_runs(batch["tile"].to_numpy()):
            yield batch[run]


def get_tile_pairs(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's row indices, its column indices and a mask of the pairs that no other tile covers."""
    ids, groups, outside_largest_group, is_row, is_column = (
        tile[name].to_numpy(zero_copy_only=False)
        for name in ("id", "group", "outsider", "is_row", "is_column")
    )
    rows = np.flatnonzero(is_row)
    columns = np.flatnonzero(is_column)
    pair_mask = (groups[rows, None] != groups[columns]) & (
        ~outside_largest_group[columns] | (ids[rows, None] < ids[columns])
    )

    member_indices = np.repeat(
        np.arange(len(tile)), tile["earlier"].value_lengths().to_numpy()
    )
    _, buckets, sizes = np.unique(
        tile["earlier"].flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = sizes > 1
    membership = np.zeros((len(tile), is_shared.sum()), np.float32)
    membership[
        member_indices[is_shared[buckets]],
        (np.cumsum(is_shared) - 1)[buckets[is_shared[buckets]]],
    ] = 1
    return rows, columns, pair_mask & (membership[rows] @ membership[columns].T == 0)


def _as_set(keys: Column) -> Column:
    return map_from_entries(transform(keys, lambda key: struct(key, lit(True))))

"""Diff, reconcile and checksum copies of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    crc32,
    isnull,
    struct,
    when,
    xxhash64,
)

from changeflow.functions.messages import to_message
from changeflow.functions.rows import attribute_columns, changed_fields
from changeflow.functions.times import floor_div
from changeflow.operators.state import get_latest_changes, net_op


def diff_snapshots(
    old_snapshot: DataFrame, new_snapshot: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots of a table.

    Values are compared exactly as stored. Updates list their `changed_fields`.
    """
    attributes = attribute_columns(new_snapshot, keys)
    old_df = old_snapshot.select(*keys, struct(*attributes).alias("before_row"))
    new_df = new_snapshot.select(*keys, struct(*attributes).alias("after_row"))
    before = col("before_row")
    after = col("after_row")
    changed_field_names = when(
        before.isNotNull() & after.isNotNull(),
        changed_fields(before, after, attributes),
    )
    return (
        old_df.join(new_df, list(keys), "full")
        .where(~before.eqNullSafe(after))
        .select(
            *keys,
            net_op(before, after).alias("op"),
            before,
            after,
            changed_field_names.otherwise(array()).alias("changed_fields"),
        )
    )


def reconcile(source: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return mismatches between a source snapshot and the replica built from `changes`, with both sides' values.

    `finding` is `never_logged` or `wrongly_removed` if only the source has the key, `extra` if only the
    replica has it, and `different` otherwise.
    """
    attributes = attribute_columns(source, keys)
    source_df = source.select(*keys, struct(*attributes).alias("source"))
    replica_df = get_latest_changes(changes, keys).select(
        *keys,
        "is_delete",
        when(~col("is_delete"), struct(*attributes)).alias("replica"),
    )
    finding = (
        when(col("is_delete").isNull(), "never_logged")
        .when(col("is_delete"), "wrongly_removed")
        .when(col("source").isNull(), "extra")
        .otherwise("different")
    )
    values = [
        col(side)[name].alias(f"{side}_{name}")
        for side in ("source", "replica")
        for name in attributes
    ]
    mismatched_df = source_df.join(replica_df, list(keys), "full").where(
        ~col("source").eqNullSafe(col("replica"))
    )
    return mismatched_df.select(*keys, finding.alias("finding"), *values)


def compute_fingerprint(df: DataFrame) -> tuple:
    """Return the schema, row count and sum of 64-bit row hashes, to compare DataFrames without shuffling rows."""
    row_hash = xxhash64(*df.columns, *(isnull(name) for name in df.columns))
    return (
        df.dtypes,
        *df.agg(count("*"), F.sum(row_hash.cast("decimal(38, 0)"))).first(),
    )


def compute_range_checksums(table: DataFrame, key: str, range_size: int) -> DataFrame:
    """Compute row counts and checksums per range of an integer key, to compare copies without transferring rows.

    A range's checksum is the sum of the CRC-32 of each row serialized as compact JSON, so it is
    independent of row order and reproducible in any system.
    """
    return table.groupBy(floor_div(col(key), range_size).alias("range_no")).agg(
        count("*").alias("row_count"),
        F.min(key).alias(f"min_{key}"),
        F.max(key).alias(f"max_{key}"),
        F.sum(crc32(to_message(table.schema).cast("binary"))).alias("checksum"),
    )

"""Aggregate keyed changes into table state.

Every aggregate here is partially computed before the shuffle, so a hot key shuffles one row per
task. Aggregates that only select rows by `seq` are unaffected by duplicate changes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from changeflow.functions.envelope import CREATE, DELETE, UPDATE
from changeflow.functions.rows import attribute_columns


def get_latest_changes(
    changes: DataFrame, keys: Sequence[str], order: Sequence[Column | str] = ("seq",)
) -> DataFrame:
    """Return the full row of each key's latest change by `order`, including tombstones.

    Spark does not prune columns through this aggregation, so select the columns you need first.
    """
    sort_key = order[0] if len(order) == 1 else struct(*order)
    latest = max_by(
        struct(*(name for name in changes.columns if name not in keys)), sort_key
    )
    return (
        changes.groupBy(*keys)
        .agg(latest.alias("_last"))
        .select(*keys, "_last.*")
        .select(changes.columns)
    )


def get_active_rows(latest: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-deleted rows, with `seq` as `last_seq`. Expects one change per key."""
    columns = [*keys, *attribute_columns(latest, keys), col("seq").alias("last_seq")]
    return latest.where(~col("is_delete")).select(columns)


def get_latest_state(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the current table state using last-write-wins, nulls included. A delete removes its key."""
    return get_active_rows(get_latest_changes(changes, keys), keys)


def get_state_as_of(
    changes: DataFrame, keys: Sequence[str], positions: Sequence[int]
) -> DataFrame:
    """Compute the table state as of each given log position in one pass, labelled by `as_of_seq`."""
    if not positions:
        raise ValueError("name at least one position")
    change = struct("seq", "is_delete", *attribute_columns(changes, keys))
    states = [
        struct(
            lit(position).cast("bigint").alias("as_of_seq"),
            _last_value_as_of(change, position).alias("_change"),
        )
        for position in sorted(set(positions))
    ]
    rows = (
        changes.groupBy(*keys)
        .agg(array(*states).alias("_states"))
        .select(*keys, inline("_states"))
    )
    return get_active_rows(
        rows.select("as_of_seq", *keys, "_change.*"), ["as_of_seq", *keys]
    )


def net_op(before_row: Column, after_row: Column) -> Column:
    """Return the op that turns `before_row` into `after_row`, or null if they are equal."""
    op = (
        when(before_row.isNull(), CREATE)
        .when(after_row.isNull(), DELETE)
        .otherwise(UPDATE)
    )
    return when(~before_row.eqNullSafe(after_row), op)


def get_net_changes(
    changes: DataFrame, keys: Sequence[str], start: int, end: int
) -> DataFrame:
    """Collapse the changes with `start < seq <= end` into at most one net change per key.

    Keys with no net change are omitted. `change_count` counts rows, so deduplicate the input first.
    """
    if start > end:
        raise ValueError(f"position {start} lies after {end}")
    row = when(~col("is_delete"), struct(*attribute_columns(changes, keys)))
    net_changes = (
        changes.where(col("seq") <= end)
        .groupBy(*keys)
        .agg(
            _last_value_as_of(row, start).alias("before_row"),
            max_by(row, "seq").alias("after_row"),
            count_if(col("seq") > start).alias("change_count"),
        )
    )
    op = net_op(col("before_row"), col("after_row")).alias("op")
    return net_changes.select(
        *keys, op, "before_row", "after_row", "change_count"
    ).where(col("op").isNotNull())


def merge_shards(
    changes: DataFrame, keys: Sequence[str], shard_column: str = "db_name"
) -> DataFrame:
    """Merge changes from several shards into one current table, keyed by `shard_column` and `keys`.

    `shards_with_id` is the number of shards that contain the key, so values above 1 are collisions.
    """
    current = get_latest_state(changes, [shard_column, *keys])
    # After aggregation a key has at most one row per shard, so this window cannot be skewed.
    return current.withColumn(
        "shards_with_id", count("*").over(Window.partitionBy(*keys)).cast("int")
    )


def _last_value_as_of(value: Column, position: int) -> Column:
    return max_by(value, when(col("seq") <= position, col("seq")))

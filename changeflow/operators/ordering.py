"""Reconstruct change order and detect out-of-order or missing changes.

Inputs are sampled for hot keys, so they should be cheap to read more than once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit, struct, unix_micros, when

from changeflow.functions.envelope import UPDATE, extract_log_position
from changeflow.functions.rows import attribute_columns
from changeflow.functions.times import millis_between
from changeflow.operators.changelog import INSERT, REMOVE, UPDATE_BEFORE
from changeflow.operators.decode import drop_null_keys
from changeflow.operators.timeline import (
    Timeline,
    running_count,
    first_after,
    last_before,
    running_max,
    min_after,
)
from changeflow.storage import materialize


def order_by_log_coordinates(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number each key's changes by the log coordinates in their envelopes, for captures without a `seq`.

    `records` must be decoded. Records with a null coordinate are dropped. Records with the same key
    and coordinates are deduplicated into one change, which is a delete if any of them is.
    """
    coordinates = extract_log_position(col("envelope"))
    order_by = list(coordinates)
    deduped = (
        records.withColumns(coordinates)
        .groupBy(*keys, *order_by)
        .agg(bool_or("is_delete").alias("is_delete"))
    )
    timeline = Timeline.of(
        drop_null_keys(materialize(deduped), order_by), keys, order_by
    )
    rows = timeline.scan(
        version_no=running_count(), _has_next=first_after(lit(True))
    ).rows
    return rows.select(
        *keys,
        "version_no",
        *order_by,
        "is_delete",
        col("_has_next").isNull().alias("is_latest"),
    )


def find_out_of_order_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return changes that arrived after a newer change for the same key.

    `newest_seq` is the highest `seq` already received, and `late_by_ms` is measured from the earliest
    arrival of a newer change. `arrived_last` flags changes that would leave a last-arrival-wins table
    stale. Uses a running maximum in arrival order and a running minimum in log order to avoid a self-join.
    """
    rows = changes.select(
        "seq",
        *keys,
        "is_delete",
        "arrived_at",
        unix_micros("arrived_at").alias("_arrival"),
    )
    by_arrival = Timeline.of(rows, keys, ["_arrival", "seq"]).scan(
        newest_seq=running_max(col("seq")), _has_next=first_after(lit(True))
    )
    by_seq = Timeline.of(by_arrival.rows, keys, like=rows).scan(
        _overtaken_at=min_after(col("arrived_at"))
    )
    return by_seq.rows.where(col("newest_seq") > col("seq")).select(
        "seq",
        *keys,
        "is_delete",
        "newest_seq",
        millis_between("_overtaken_at", "arrived_at").alias("late_by_ms"),
        col("_has_next").isNull().alias("arrived_last"),
    )


def find_log_gaps(
    changelog: DataFrame, keys: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Return changes that are inconsistent with their key's previous state, indicating a missing change.

    `finding` is `insert_over_live`, `change_after_removal`, or `before_mismatch` for an update whose
    before image differs from the previous row. The changelog must be deduplicated and include `op`.
    """
    row_kind = col("row_kind")
    previous = col("_previous")
    row = struct(*attribute_columns(changelog, keys))
    updates_state = row_kind != UPDATE_BEFORE

    def add_step(df: DataFrame) -> DataFrame:
        return df.withColumn("_step", updates_state.cast("int"))

    state_after = when(
        updates_state,
        struct("seq", (row_kind == REMOVE).alias("is_delete"), row.alias("row")),
    )
    timeline = Timeline.of(
        add_step(changelog),
        keys,
        ["seq", "_step"],
        like=None if like is None else add_step(like),
    )
    is_update = col("op") == UPDATE
    is_before_image = row_kind.isin(UPDATE_BEFORE, REMOVE)
    finding = (
        when(
            (row_kind == INSERT) & ~is_update & ~previous["is_delete"],
            "insert_over_live",
        )
        .when(is_before_image & previous["is_delete"], "change_after_removal")
        .when(is_before_image & is_update & (row != previous["row"]), "before_mismatch")
    )
    rows = timeline.scan(_previous=last_before(state_after)).rows
    checked = rows.select(
        "seq", *keys, finding.alias("finding"), previous["seq"].alias("previous_seq")
    )
    return checked.where(col("finding").isNotNull())

"""History operators for keyed tables: row versions, field-level audit trails, daily snapshots and erasure.

Inputs are deduplicated keyed changes. Inputs that are processed in order are first scanned for hot
keys, so they should be cheap to read more than once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    inline,
    lead,
    lit,
    max_by,
    struct,
    unix_millis,
    when,
)
from pyspark.sql.types import StructField, TimestampType

from changeflow.functions.rows import attribute_columns
from changeflow.functions.times import utc_date
from changeflow.operators.skew import HotKeys, salted_join
from changeflow.operators.state import get_latest_changes, get_active_rows
from changeflow.operators.timeline import (
    Timeline,
    running_count,
    first_after,
    last_before,
)


def build_version_history(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history: one row per version of a key, valid from its `seq` until the next version or delete.

    An upsert identical to the previous row does not create a version. `valid_to_seq` is exclusive.
    """
    row = when(~col("is_delete"), struct(*attribute_columns(changes, keys)))
    is_upsert = col("_row").isNotNull()
    timeline = (
        Timeline.of(changes.select(*keys, "seq", row.alias("_row")), keys)
        .scan(_previous=last_before(struct("_row")))
        .where(~col("_row").eqNullSafe(col("_previous._row")))
        .scan(version_no=running_count(is_upsert), valid_to_seq=first_after(col("seq")))
    )
    return timeline.rows.where(is_upsert).select(
        *keys,
        "version_no",
        col("seq").alias("valid_from_seq"),
        "valid_to_seq",
        col("valid_to_seq").isNull().alias("is_current"),
        "_row.*",
    )


def close_validity_ranges(
    changes: DataFrame, keys: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Add `valid_to_seq` and `ended_by` (`put` or `removal`) to each change, based on the next change to its key."""
    change_type = when(col("is_delete"), "removal").otherwise("put")
    next_change = first_after(
        struct(col("seq").alias("valid_to_seq"), change_type.alias("ended_by"))
    )
    return (
        Timeline.of(changes, keys, like=like)
        .scan(_next=next_change)
        .rows.select(*changes.columns, "_next.*")
    )


def get_field_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per field changed by an upsert, with its `old_value` and `new_value` as strings.

    An upsert is compared with its key's previous change, since before-images are unreliable.
    Inserts and deletes produce no rows. Timestamps are written and compared as epoch milliseconds.
    """
    attributes = attribute_columns(changes, keys)
    stringified_df = changes.select(
        *keys,
        "seq",
        "is_delete",
        *(_cast_to_string(changes.schema[name]) for name in attributes),
    )
    df = (
        Timeline.of(stringified_df, keys)
        .scan(_previous=last_before(struct("seq", "is_delete", *attributes)))
        .rows
    )
    previous = col("_previous")
    fields = [
        struct(
            lit(name).alias("field"),
            previous[name].alias("old_value"),
            col(name).alias("new_value"),
        )
        for name in attributes
    ]
    return (
        df.where(~col("is_delete") & ~previous["is_delete"])
        .select(
            "seq", *keys, previous["seq"].alias("previous_seq"), inline(array(*fields))
        )
        .where(~col("old_value").eqNullSafe(col("new_value")))
        .select("seq", "field", *keys, "previous_seq", "old_value", "new_value")
    )


def build_soft_delete_table(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest upserted row for each key, flagged as `is_deleted` if it was later deleted.

    `deleted_seq` is the first delete after the last upsert, so repeated deletes do not change it.
    """
    df = (
        Timeline.of(changes, keys).scan(_was_deleted=last_before(col("is_delete"))).rows
    )
    upsert_seq = when(~col("is_delete"), col("seq"))
    summary_df = df.groupBy(*keys).agg(
        max_by(struct(*attribute_columns(changes, keys)), upsert_seq).alias("_row"),
        F.min(upsert_seq).alias("first_seq"),
        F.max(upsert_seq).alias("last_seq"),
        F.max(when(col("is_delete") & ~col("_was_deleted"), col("seq"))).alias(
            "_ended_seq"
        ),
    )
    deleted_seq = when(col("_ended_seq") > col("last_seq"), col("_ended_seq"))
    return summary_df.where(col("last_seq").isNotNull()).select(
        *keys,
        "_row.*",
        "first_seq",
        "last_seq",
        deleted_seq.isNotNull().alias("is_deleted"),
        deleted_seq.alias("deleted_seq"),
    )


def erase_deleted_attributes(
    history: DataFrame, keys: Sequence[str], snapshot: DataFrame
) -> DataFrame:
    """Null out all attributes in the history of each currently deleted key, and flag its rows as `erased`.

    `snapshot` holds a snapshot's rows as changes. It overrides deletes at or before its own position,
    because the change that re-created such a key may have been lost.
    """
    key_events = history.select(*keys, "seq", "is_delete").unionByName(
        snapshot.select(*keys, "seq", "is_delete")
    )
    latest_df = get_latest_changes(
        key_events.withColumn("_exists", ~col("is_delete")),
        keys,
        order=["seq", "_exists"],
    )
    deleted_df = latest_df.where("is_delete").select(*keys, lit(True).alias("erased"))
    joined_df = salted_join(
        history, deleted_df, HotKeys.measure(history, keys), ["seq"]
    )
    keep_attributes = col("erased").isNull() & ~col("is_delete")
    return joined_df.select(
        "seq",
        *keys,
        "is_delete",
        col("erased").isNotNull().alias("erased"),
        *(
            when(keep_attributes, col(name)).alias(name)
            for name in attribute_columns(history, keys)
        ),
    )


def build_daily_snapshots(
    changes: DataFrame, keys: Sequence[str], dates: DataFrame
) -> DataFrame:
    """Build an end-of-day snapshot, labelled `snapshot_date`, for each UTC date in the single-column `dates`.

    A snapshot uses each key's highest `seq` among the changes committed by that date. Changes are first
    aggregated to one per key and day, so the number of days bounds both the rows per key and the date list.
    """
    calendar = dates.agg(collect_set(dates.columns[0])).scalar()
    change = struct("seq", "is_delete", *attribute_columns(changes, keys))
    date_window = Window.partitionBy(*keys).orderBy("_from")
    validity_ranges = (
        changes.groupBy(*keys, utc_date("committed_at").alias("_from"))
        .agg(max_by(change, "seq").alias("_change"))
        .withColumns(
            {
                "_change": F.max("_change").over(date_window),
                "_until": lead("_from").over(date_window),
            }
        )
        .withColumn("_calendar", calendar)
    )
    valid_from = col("_from")
    valid_to = col("_until")
    snapshot_dates = F.filter(
        "_calendar",
        lambda day: (day >= valid_from) & (valid_to.isNull() | (day < valid_to)),
    )
    df = validity_ranges.select(
        explode(snapshot_dates).alias("snapshot_date"), *keys, "_change.*"
    )
    return get_active_rows(df, ["snapshot_date", *keys])


def _cast_to_string(field: StructField) -> Column:
    value = (
        unix_millis(field.name)
        if isinstance(field.dataType, TimestampType)
        else col(field.name)
    )
    return value.cast("string").alias(field.name)

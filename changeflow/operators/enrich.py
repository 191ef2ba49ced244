"""Enrich facts with dimension rows.

Every enrichment is a many-to-one left lookup that adds three columns to the facts:

- the link's `into` column: the full dimension row on a hit, and only its key on a miss;
- `dim_hit`: whether a row was found;
- `dim_seq`: the `seq` of the matched dimension change, which may be a delete on a miss.

Facts must have non-null foreign keys. Both inputs are scanned for hot keys, so they should be cheap
to read more than once.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    least,
    lit,
    size,
    struct,
    timestamp_micros,
    when,
    xxhash64,
)

from changeflow.functions.rows import (
    attribute_columns,
    changed_fields,
    get_order_position,
    row_columns,
)
from changeflow.functions.times import to_micros
from changeflow.operators.skew import HotKeys, salted_join
from changeflow.operators.state import get_latest_changes
from changeflow.operators.timeline import Timeline, first_after, max_after, running_max
from changeflow.spec import Link

_MIN_POSITION = -(2**63)


def select_foreign_keys(facts: DataFrame, link: Link) -> DataFrame:
    """Select the facts' foreign keys, renamed to the dimension's key columns."""
    return facts.select(*link.foreign_keys).toDF(*link.on)


def enrich_current(
    facts: DataFrame, dimension: DataFrame, link: Link, *, like: DataFrame | None = None
) -> DataFrame:
    """Join each fact to the current dimension row for its key.

    `dimension` holds one change per key, such as a snapshot or the result of `get_latest_changes`.
    `like` is a cheaper DataFrame to use instead of `facts` for hot key detection.
    """
    lookup_df = dimension.select(
        *_cast_to_foreign_keys(facts, link),
        _change_struct(dimension, link).alias("_found"),
    )
    hot_keys = HotKeys.measure(facts if like is None else like, link.foreign_keys)
    return _add_lookup_columns(
        salted_join(facts, lookup_df, hot_keys, link.spread_by), facts, dimension, link
    )


def enrich_as_of(
    facts: DataFrame,
    dim_changes: DataFrame,
    link: Link,
    *,
    by: str = "seq",
    known: DataFrame | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join each fact to the dimension row that was current as of that fact (a point-in-time join).

    The candidates are the key's changes up to the fact's position in `by` order, plus those in `known`
    regardless of position. The one with the highest `seq` is used, and a tombstone counts as a miss. Facts
    and changes are sorted together, so the cost is linear no matter how many of each a key has.
    `like` is a cheaper DataFrame to use instead of `facts` for hot key detection.
    """
    timeline = _build_timeline(facts, dim_changes, link, by, known, like)
    return _add_lookup_columns(
        _get_fact_rows(timeline.scan(_found=running_max(col("_change")))),
        facts,
        dim_changes,
        link,
    )


def enrich_with_wait(
    facts: DataFrame,
    dim_changes: DataFrame,
    link: Link,
    patience: timedelta,
    known: DataFrame | None = None,
) -> DataFrame:
    """Enrich in arrival order, letting unmatched facts wait up to `patience` for a late-arriving dimension row.

    Adds `released_at`: the earliest time at or after the fact's arrival when its key has a row, or the
    deadline if the wait times out.
    """
    timeline = _build_timeline(facts, dim_changes, link, "arrived_at", known).scan(
        _state=running_max(col("_change"))
    )
    position = col("_position")
    state = col("_state")
    active_version = when(
        ~state["is_delete"], struct(position.alias("since"), state.alias("change"))
    )
    df = _get_fact_rows(
        timeline.scan(
            _next=first_after(when(col("_change").isNotNull(), active_version))
        )
    )
    first_match = coalesce(active_version, col("_next"))
    deadline = position + to_micros(patience)
    df = df.withColumn(
        "_found", when(first_match["since"] <= deadline, first_match["change"])
    )
    released_at = timestamp_micros(least(first_match["since"], deadline)).alias(
        "released_at"
    )
    return _add_lookup_columns(df, facts, dim_changes, link, released_at)


def diagnose_lookup_misses(
    facts: DataFrame, dim_changes: DataFrame, link: Link
) -> DataFrame:
    """Return the facts that `enrich_as_of` leaves unmatched, with a `reason` and, where applicable, a later row.

    The reason is `deleted` if the key had been deleted, `created_later` if its first row came after
    the fact, and `unknown` otherwise. Only `created_later` facts are enriched, using that first row.
    """
    change = col("_change")
    as_of_change = col("_then")
    timeline = _build_timeline(facts, dim_changes, link)
    df = _get_fact_rows(
        timeline.scan(
            _then=running_max(change),
            _next=first_after(when(~change["is_delete"], change)),
        )
    )
    unmatched_df = df.where(
        as_of_change.isNull() | as_of_change["is_delete"]
    ).withColumn("_found", when(as_of_change.isNull(), col("_next")))
    reason = (
        when(as_of_change.isNotNull(), "deleted")
        .when(col("_next").isNotNull(), "created_later")
        .otherwise("unknown")
    )
    return _add_lookup_columns(
        unmatched_df, facts, dim_changes, link, reason.alias("reason")
    )


def find_dimension_drift(
    facts: DataFrame, dim_changes: DataFrame, link: Link, fields: list[str]
) -> DataFrame:
    """Return the facts whose as-of dimension row differs from the current row for their key.

    `drift` is `removed`, `appeared`, or `changed` if any of `fields` differ; those are listed in
    `changed_fields`.
    """
    change = col("_change")
    as_of_change = col("_then")
    latest_change = col("_now")
    df = _get_fact_rows(
        _build_timeline(facts, dim_changes, link).scan(
            _then=running_max(change), _now=max_after(change)
        )
    )
    had_row = _is_match(as_of_change)
    has_row = _is_match(latest_change)
    changed_field_names = when(
        had_row & has_row, changed_fields(as_of_change, latest_change, fields)
    ).otherwise(array())
    drift = (
        when(had_row & ~has_row, "removed")
        .when(has_row & ~had_row, "appeared")
        .when(size("changed_fields") > 0, "changed")
    )
    df = (
        df.where(latest_change.isNotNull())
        .withColumn("changed_fields", changed_field_names)
        .withColumn("drift", drift)
    )
    return df.where(col("drift").isNotNull()).select(
        *facts.columns, "drift", "changed_fields"
    )


def find_orphaned_keys(
    facts: DataFrame, dim_changes: DataFrame, link: Link, *measures: Column
) -> DataFrame:
    """Return the foreign keys missing from the current dimension, with `measures` aggregated over their facts.

    `reason` is `deleted`, with the delete's position as `deleted_seq`, or `unknown`. Facts are
    aggregated before the join, so both sides have one row per key.
    """
    latest_df = get_latest_changes(
        dim_changes.select("seq", "is_delete", *link.on), link.on
    )
    lookup_df = latest_df.select(
        *_cast_to_foreign_keys(facts, link),
        "is_delete",
        col("seq").alias("deleted_seq"),
    )
    aggregated_df = facts.groupBy(*link.foreign_keys).agg(*measures)
    orphaned_df = aggregated_df.join(lookup_df, list(link.foreign_keys), "left").where(
        ~col("is_delete").eqNullSafe(False)
    )
    reason = when(col("is_delete"), "deleted").otherwise("unknown").alias("reason")
    return orphaned_df.select(
        *link.foreign_keys,
        reason,
        "deleted_seq",
        *aggregated_df.drop(*link.foreign_keys).columns,
    )


def _build_timeline(
    facts: DataFrame,
    dim_changes: DataFrame,
    link: Link,
    by: str = "seq",
    known: DataFrame | None = None,
    like: DataFrame | None = None,
) -> Timeline:
    """Union facts and dimension changes into one timeline. `_change` is null for facts.

    At equal positions, changes sort before facts, newest first, so that a state overwritten at the
    same position is never visible. A snapshot's facts all share one position, so facts use a hash
    as a tie-breaker, which lets a hot key's facts be split into slices too.
    """

    def build_sort_columns(
        position: Column, side: int, tie_break: Column
    ) -> list[Column]:
        return [
            position.alias("_position"),
            lit(side).alias("_side"),
            tie_break.alias("_tie_break"),
        ]

    def prepare_facts(df: DataFrame) -> DataFrame:
        return df.select(
            "*",
            *build_sort_columns(
                get_order_position(by), 1, xxhash64(*(link.spread_by or facts.columns))
            ),
        )

    def prepare_changes(df: DataFrame, position: Column) -> DataFrame:
        change = _change_struct(dim_changes, link).alias("_change")
        return df.select(
            *_cast_to_foreign_keys(facts, link),
            change,
            *build_sort_columns(position, 0, bitwise_not("seq")),
        )

    changes = prepare_changes(dim_changes, get_order_position(by))
    combined_df = prepare_facts(facts).unionByName(changes, allowMissingColumns=True)
    skew_reference_df = (
        combined_df
        if like is None
        else prepare_facts(like).unionByName(changes, allowMissingColumns=True)
    )
    if known is not None:
        combined_df = combined_df.unionByName(
            prepare_changes(known, lit(_MIN_POSITION)), allowMissingColumns=True
        )
    return Timeline.of(
        combined_df,
        link.foreign_keys,
        ["_position", "_side", "_tie_break"],
        like=skew_reference_df,
    )


def _get_fact_rows(timeline: Timeline) -> DataFrame:
    return timeline.rows.where(col("_change").isNull())


def _cast_to_foreign_keys(facts: DataFrame, link: Link) -> list[Column]:
    key_pairs = zip(link.on, link.foreign_keys)
    return [
        col(key).try_cast(facts.schema[foreign_key].dataType).alias(foreign_key)
        for key, foreign_key in key_pairs
    ]


def _change_struct(dim_changes: DataFrame, link: Link) -> Column:
    # `seq` comes first so that the maximum struct is the latest change.
    return struct("seq", "is_delete", *attribute_columns(dim_changes, link.on))


def _is_match(change: Column) -> Column:
    return change["is_delete"].eqNullSafe(False)


def _add_lookup_columns(
    df: DataFrame,
    facts: DataFrame,
    dimension: DataFrame,
    link: Link,
    *extra_columns: Column,
) -> DataFrame:
    """Derive the standard lookup output columns from the matched change in `_found`."""
    matched_change = col("_found")
    fk_by_key = dict(zip(link.on, link.foreign_keys))
    is_hit = _is_match(matched_change)
    fields = [
        (
            col(fk_by_key[name])
            if name in fk_by_key
            else when(is_hit, matched_change[name])
        ).alias(name)
        for name in row_columns(dimension)
    ]
    return df.select(
        *(name for name in facts.columns if name != link.into),
        matched_change["seq"].alias("dim_seq"),
        is_hit.alias("dim_hit"),
        struct(*fields).alias(link.into),
        *extra_columns,
    )

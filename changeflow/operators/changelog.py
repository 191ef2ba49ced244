"""Convert CDC logs to keyed changelogs whose rows are marked as inserts, updates or deletes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, min_by, struct, when

from changeflow.functions.envelope import (
    CREATE,
    DELETE,
    READ,
    UPDATE,
    get_variant_at_path,
)
from changeflow.functions.rows import attribute_columns, computed_once
from changeflow.operators.decode import (
    conform_table,
    has_keys,
    mark_tombstones,
    parse_payloads,
)
from changeflow.operators.timeline import Timeline, last_before
from changeflow.spec import CHANGE_COLUMNS, TableSpec

# Values of the changelog's `row_kind` column.
INSERT = "+I"
UPDATE_BEFORE = "-U"
UPDATE_AFTER = "+U"
REMOVE = "-D"


def to_typed_log(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Replace each payload with its `op` and its typed `before_row` and `after_row`.

    An image is null unless it is an object containing the table's key, so both are null for rows without
    an envelope and for malformed records. Defaults are not applied: a replica must preserve source nulls.
    """
    df = parse_payloads(feed)
    for side in ("before", "after"):
        image_columns = {
            "row_image": get_variant_at_path(col("envelope"), side),
            "image_from": lit(side),
        }
        df = conform_table(df.withColumns(image_columns), spec)
        df = df.withColumn(
            f"{side}_row", when(has_keys(spec.keys), struct(*spec.columns))
        )
        df = computed_once(df.drop(*spec.columns), f"{side}_row")
    return df.select(*feed.drop("payload").columns, "op", "before_row", "after_row")


def image_key(image_column: str, keys: Sequence[str]) -> Column:
    """Return the key of a typed log's `before_row` or `after_row` as a struct, or null if any key field is null."""
    key_fields = [f"{image_column}.{key}" for key in keys]
    return when(has_keys(key_fields), struct(*key_fields))


def is_key_change(keys: Sequence[str]) -> Column:
    """Check whether a typed log row is an update that changes the primary key."""
    return (col("op") == UPDATE) & (
        image_key("before_row", keys) != image_key("after_row", keys)
    )


def to_typed_changelog(
    log: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Explode a typed log into one row per image, marked with its `row_kind`.

    Ops r and c emit +I, d emits -D, and u emits -U and +U, or -D and +I if it changes the key.
    Other ops and images without a key are dropped. `carry` lists additional log columns to pass
    through.
    """
    op, key_changed = col("op"), is_key_change(keys)
    before_kind = when((op == DELETE) | key_changed, REMOVE).when(
        op == UPDATE, UPDATE_BEFORE
    )
    after_kind = when(op.isin(READ, CREATE) | key_changed, INSERT).when(
        op == UPDATE, UPDATE_AFTER
    )
    images = array(
        struct(before_kind.alias("row_kind"), col("before_row").alias("_row")),
        struct(after_kind.alias("row_kind"), col("after_row").alias("_row")),
    )
    passthrough_columns = [
        name for name in log.columns if name in CHANGE_COLUMNS or name in carry
    ]
    df = log.select(*passthrough_columns, inline(images)).select(
        *passthrough_columns, "row_kind", "_row.*"
    )
    return df.where(col("row_kind").isNotNull() & has_keys(keys))


def select_changelog(
    changelog: DataFrame, keys: Sequence[str], *expressions: Column | str
) -> DataFrame:
    """Select columns or SQL expressions from a changelog, always keeping `seq`, `row_kind` and the key.

    `*` expands to the table's columns. The result is also a changelog.
    """
    selected = []
    for expression in expressions:
        if isinstance(expression, Column):
            selected.append(expression)
        elif expression == "*":
            selected.extend(attribute_columns(changelog, keys))
        elif expression not in keys:
            selected.append(expr(expression))
    result = changelog.select("seq", "row_kind", *keys, *selected)
    if len(set(result.columns)) < len(result.columns):
        raise ValueError(
            f"a selection must not repeat a name or redefine the key: {result.columns}"
        )
    return result


def to_changes(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert a changelog to upserts and key-only tombstones, dropping the before-images of updates."""
    filtered_df = changelog.where(col("row_kind") != UPDATE_BEFORE)
    return mark_tombstones(
        filtered_df.withColumn("is_delete", col("row_kind") == REMOVE).drop("row_kind"),
        keys,
    )


def to_keyed_changes(
    log: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Convert a typed log to upserts and key-only tombstones."""
    return to_changes(to_typed_changelog(log, keys, carry), [*carry, *keys])


def filter_changes(
    changes: DataFrame,
    keys: Sequence[str],
    condition: Column,
    columns: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Return the changes to a view that filters on `condition` and selects the key and `columns`.

    A row that leaves the view emits a tombstone, and changes that do not affect the view are dropped.
    `like` is a cheaper DataFrame to use instead of `changes` for hot key detection.
    """
    view_row = when(~col("is_delete") & condition, struct(*columns))
    df = changes.select("seq", *keys, view_row.alias("_shown"))
    df = (
        Timeline.of(df, keys, like=like)
        .scan(_previous=last_before(struct("_shown")))
        .rows
    )
    return df.where(~col("_shown").eqNullSafe(col("_previous._shown"))).select(
        "seq", col("_shown").isNull().alias("is_delete"), *keys, "_shown.*"
    )


def build_rollback_records(
    log: DataFrame, keys: Sequence[str], position: int
) -> DataFrame:
    """Build the records that roll back a typed log's changes after `position`, with one `action` per affected key.

    The key's first such change determines the action: `restore` with that change's before-image, `remove`
    if the change created the key, or `unknown` if it is an update without a before-image.
    """
    op = col("op")
    old_key = image_key("before_row", keys)
    new_key = image_key("after_row", keys)
    old_key_action = when(
        (op == DELETE) | ((op == UPDATE) & new_key.isNotNull()), "restore"
    )
    new_key_action = when(op.isin(READ, CREATE) | is_key_change(keys), "remove").when(
        (op == UPDATE) & old_key.isNull(), "unknown"
    )
    actions = array(
        struct(
            old_key.alias("key"),
            old_key_action.alias("action"),
            col("before_row").alias("row"),
        ),
        struct(
            new_key.alias("key"), new_key_action.alias("action"), lit(None).alias("row")
        ),
    )
    attributes = [
        name for name in log.schema["before_row"].dataType.names if name not in keys
    ]
    return (
        log.where(col("seq") > position)
        .select("seq", inline(actions))
        .where(has_keys(["key", "action"]))
        .groupBy("key")
        .agg(
            min_by(struct("action", "row"), "seq").alias("first"),
            F.min("seq").alias("first_seq"),
        )
        .select(
            "key.*",
            "first.action",
            *(f"first.row.{name}" for name in attributes),
            "first_seq",
        )
    )

"""Build a consistent snapshot from chunks that were read at different log positions and may overlap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    log2,
    stack,
    struct,
    try_subtract,
    when,
)

from changeflow.functions.envelope import UPDATE, get_variant_at_path
from changeflow.operators.decode import read_column, decode_valid_records
from changeflow.operators.state import get_latest_changes
from changeflow.sources.logs import repartition_if_small
from changeflow.spec import TableSpec
from changeflow.storage import VersionedTable, materialize, scratch_scope

_BITS_PER_LEVEL = 3


def catch_up_chunked_snapshot(
    chunks_df: DataFrame,
    chunk_rows_df: DataFrame,
    log_df: DataFrame,
    spec: TableSpec,
    target: VersionedTable,
) -> int | None:
    """Write the table as of the highest `high_seq` and return that position, or None if there are no chunks.

    Args:
        chunks_df: Per `chunk_id`, the inclusive range from `first_key` to `last_key` of the table's single
            integer key, and the log positions `low_seq` and `high_seq` before and after the chunk was read.
        chunk_rows_df: The snapshot rows, each tagged with its `chunk_id`.
        log_df: The table's raw change log.
        spec: The table spec. Defaults are not applied, since a replica must preserve source nulls.
        target: The output table. Each row includes its `chunk_id`, the `last_seq` of the change applied
            to it (if any), and `as_of_seq`, the position after which log consumption must resume.

    Each key starts from the most recently read chunk whose range contains it, then applies its latest change
    after that chunk's `low_seq`. Keys outside every range use their latest change overall.
    """
    (key,) = spec.keys
    high_watermark = chunks_df.agg(F.max("high_seq")).first()[0]
    as_of = lit(high_watermark).cast("bigint")
    with scratch_scope(chunks_df.sparkSession):
        latest_changes_df = materialize(
            get_latest_changes(
                _extract_key_writes(log_df.where(col("seq") <= as_of), spec), [key]
            )
        )
        keys_df = (
            chunk_rows_df.select(key).union(latest_changes_df.select(key)).distinct()
        )
        snapshot_df = chunk_rows_df.select(
            key, "chunk_id", struct(*spec.attributes).alias("_read")
        ).distinct()
        joined_df = (
            _find_latest_chunks(keys_df, chunks_df)
            .join(latest_changes_df, key, "left")
            .join(snapshot_df, [key, "chunk_id"], "left")
        )

        has_newer_change = col("seq").isNotNull() & (
            col("low_seq").isNull() | (col("seq") > col("low_seq"))
        )
        merged_df = joined_df.withColumn(
            "_row", when(has_newer_change, col("_written")).otherwise(col("_read"))
        )
        columns = [
            key,
            "_row.*",
            "chunk_id",
            when(has_newer_change, col("seq")).alias("last_seq"),
            as_of.alias("as_of_seq"),
        ]
        target.replace(merged_df.where(col("_row").isNotNull()).select(columns))
    return high_watermark


def _extract_key_writes(log_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each valid change's key and `_written` row (null for deletes). A key update also deletes the old key."""
    (key,) = spec.keys
    old_key = read_column(
        get_variant_at_path(col("envelope"), "before", key), spec, key
    )
    after_image = when(~col("is_delete"), struct(*spec.attributes))
    deleted_key = when(
        (col("op") == UPDATE) & (col("_old_key") != col(key)), col("_old_key")
    )
    records_df = decode_valid_records(repartition_if_small(log_df), spec).withColumn(
        "_old_key", old_key
    )
    stacked_writes = stack(lit(2), col(key), after_image, deleted_key, lit(None)).alias(
        key, "_written"
    )
    return records_df.select("seq", stacked_writes).where(col(key).isNotNull())


def _find_latest_chunks(keys_df: DataFrame, chunks_df: DataFrame) -> DataFrame:
    """Return each distinct key with the `low_seq` and `chunk_id` of the latest chunk whose range contains it, if any.

    The range join runs as an equi-join on hierarchical bins that grow 8x per level. Each range is assigned
    to the one or two bins it overlaps at the level matching its width, and each key probes one bin per level.
    """
    (key,) = keys_df.columns
    width = (
        coalesce(try_subtract("last_key", "first_key"), lit(2**63 - 1)).cast("double")
        + 1
    )
    level = least(ceil(log2(width) / _BITS_PER_LEVEL) * _BITS_PER_LEVEL, lit(63)).cast(
        "int"
    )
    ranges_df = chunks_df.where(col("first_key") <= col("last_key")).withColumn(
        "_level", level
    )
    levels = [row[0] for row in ranges_df.select("_level").distinct().collect()] or [0]

    def build_bin_expr(name: str) -> str:
        return f"shiftright(CAST({name} AS BIGINT), _level)"

    binned_ranges_df = ranges_df.withColumn(
        "_cell",
        explode(
            expr(
                f"sequence({build_bin_expr('first_key')}, {build_bin_expr('last_key')})"
            )
        ),
    )
    binned_keys_df = keys_df.withColumn("_level", explode(lit(levels))).withColumn(
        "_cell", expr(build_bin_expr(key))
    )
    matching_chunk = when(
        col(key).between(col("first_key"), col("last_key")),
        struct("low_seq", "chunk_id"),
    )
    latest_chunks_df = (
        binned_keys_df.join(binned_ranges_df, ["_level", "_cell"], "left")
        .groupBy(key)
        .agg(F.max(matching_chunk).alias("_chunk"))
    )
    return latest_chunks_df.select(key, "_chunk.*")

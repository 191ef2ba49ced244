"""Queries for the current state and change history of the user table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from changeflow.functions.rows import drop_change_metadata
from changeflow.jobs.chunks import catch_up_chunked_snapshot
from changeflow.jobs.mirror import stream_to_table
from changeflow.jobs.replication import backfill_replication
from changeflow.operators import history, state
from changeflow.operators.compare import diff_snapshots
from changeflow.operators.decode import (
    decode_changes,
    decode_dimension,
    deduplicate_by_seq,
)
from changeflow.operators.ordering import find_out_of_order_changes
from changeflow.plans import shop
from changeflow.plans.shop import USERS
from changeflow.sinks.keyed_table import KeyedTable
from changeflow.sinks.targets import FileSink
from changeflow.sources.logs import repartition_if_small
from changeflow.storage import VersionedTable, materialize, scratch_path, scratch_scope


def user_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current users by applying changes to the snapshot with last-write-wins semantics."""
    return state.get_latest_state(shop.users(data_dir).changes(spark), USERS.keys)


def user_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change stream into a stored user table and return its rows, including tombstones."""
    work_dir = scratch_path(spark, "user_state")
    table = KeyedTable(spark, f"{work_dir}/users", USERS.keys)
    stream_to_table(
        spark, shop.users(data_dir), table, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return table.read().select(
        "user_id", "is_delete", *USERS.attributes, col("seq").alias("last_seq")
    )


def snapshot_chunk_catch_up(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build a consistent user snapshot from chunks that were read at different log positions."""
    row_schema = StructType(list(USERS.schema)).add("chunk_id", "long")
    chunk_rows = spark.read.schema(row_schema).parquet(
        shop.table_path(data_dir, "user_chunk_rows")
    )
    chunks = spark.read.parquet(shop.table_path(data_dir, "user_chunks"))
    chunks = chunks.withColumnsRenamed(
        {"first_user_id": "first_key", "last_user_id": "last_key"}
    )
    table = VersionedTable(spark, target or scratch_path(spark, "caught_up_users"))
    catch_up_chunked_snapshot(
        chunks, chunk_rows, shop.users(data_dir).retained_records(spark), USERS, table
    )
    return table.read()


def user_replication_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill users as keyed upserts and tombstones from the snapshot and the raw JSON feed."""
    sink = FileSink(spark, target or scratch_path(spark, "user_upserts"))
    backfill_replication(spark, shop.users(data_dir), sink)
    return sink.read()


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each user with its validity range in log positions (SCD Type 2)."""
    return history.build_version_history(
        shop.users(data_dir).stored_changes(spark), USERS.keys
    )


def user_state_at_position(
    spark: SparkSession,
    data_dir: str,
    positions: Sequence[int] = (200_000_000_000, 300_000_000_000, 400_000_000_000),
) -> DataFrame:
    """Return the user table as of the given log positions, for audits and reproducible reports."""
    return state.get_state_as_of(
        shop.users(data_dir).changes(spark), USERS.keys, positions
    )


def user_net_changes(
    spark: SparkSession,
    data_dir: str,
    start: int = 200_000_000_000,
    end: int = 400_000_000_000,
) -> DataFrame:
    """Return at most one net change per user between two log positions, for incremental exports."""
    users = shop.users(data_dir)
    changes = users.after_snapshot(
        deduplicate_by_seq(
            decode_changes(repartition_if_small(users.records(spark)), USERS)
        )
    )
    return state.get_net_changes(changes, USERS.keys, start, end)


def user_soft_delete_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's last known row with a soft-delete flag, so historical recharges can still be joined."""
    return history.build_soft_delete_table(
        shop.users(data_dir).stored_changes(spark), USERS.keys
    )


def erase_deleted_users(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rewrite the retained user history to a new table, erasing the non-key attributes of deleted users."""
    users = shop.users(data_dir)
    target = target or scratch_path(spark, "erased_history")
    # Exiting the scope also deletes the materialized history, which still contains the attributes.
    with scratch_scope(spark):
        retained_changes = materialize(
            drop_change_metadata(_read_retained_changes(spark, data_dir))
        )
        redacted_df = history.erase_deleted_attributes(
            retained_changes, USERS.keys, users.snapshot_changes(spark)
        )
        redacted_df.write.parquet(target)
    return spark.read.schema(redacted_df.schema).parquet(target)


def user_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the old backup against the snapshot to recover changes for a period whose log has expired."""
    backup_df = spark.read.schema(USERS.schema).parquet(
        shop.table_path(data_dir, "user_backup")
    )
    return diff_snapshots(
        backup_df, shop.users(data_dir).snapshot_rows(spark), USERS.keys
    )


def user_field_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user audit trail: one row per changed field, with its old and new values."""
    return history.get_field_changes(
        shop.users(data_dir).stored_changes(spark), USERS.keys
    )


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes that arrived after a newer change for the same user, and how late they were."""
    changes = _read_retained_changes(spark, data_dir).select(
        "seq", "user_id", "is_delete", "arrived_at"
    )
    return find_out_of_order_changes(materialize(changes), USERS.keys)


def _read_retained_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid, deduplicated changes from the full retained log, including those already in the snapshot."""
    return deduplicate_by_seq(
        decode_dimension(
            repartition_if_small(shop.users(data_dir).retained_records(spark)), USERS
        )
    )

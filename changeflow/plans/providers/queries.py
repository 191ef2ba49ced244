"""Queries that replicate the provider table from its typed log and validate the replica."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeflow.functions.times import utc_date
from changeflow.jobs.replication import backfill_replication, follow_replication
from changeflow.operators.changelog import (
    filter_changes,
    to_keyed_changes,
    build_rollback_records,
    select_changelog,
    to_typed_changelog,
)
from changeflow.operators.compare import reconcile
from changeflow.operators.decode import deduplicate_by_seq
from changeflow.operators.history import build_daily_snapshots
from changeflow.operators.lineage import resolve_key_lineage
from changeflow.operators.ordering import find_log_gaps
from changeflow.operators.records import compact_records, to_upsert_records
from changeflow.operators.state import merge_shards
from changeflow.plans import shop
from changeflow.plans.shop import PROVIDERS
from changeflow.sinks.targets import FileSink
from changeflow.sources.logs import filter_tables
from changeflow.sources.replay import Replay
from changeflow.storage import VersionedTable, scratch_path
from changeflow.streaming.history import HistoryTable

_KEYS = PROVIDERS.keys
_RECORD_COLUMNS = ("seq", "msg_key", "msg_value")


def provider_replication_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the full retained log as numbered upserts and tombstones, preserving per-key order."""
    sink = FileSink(spark, target or scratch_path(spark, "provider_feed"))
    backfill_replication(spark, shop.providers_table(data_dir), sink, numbered=True)
    return sink.read().select(*_RECORD_COLUMNS, "record_no")


def provider_replication_with_snapshot(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the snapshot, then the log after its cutoff, so providers with no logged changes are included."""
    sink = FileSink(spark, target or scratch_path(spark, "provider_feed"))
    backfill_replication(spark, shop.providers_with_snapshot(data_dir), sink)
    return sink.read().select(*_RECORD_COLUMNS, "from_snapshot")


def provider_replication_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log from the beginning, in log order, into a keyed feed of upserts and tombstones."""
    work_dir = scratch_path(spark, "replication")
    sink = FileSink(spark, f"{work_dir}/feed")
    with Replay(spark, [shop.providers_table(data_dir)], by="seq") as replay:
        (providers,) = replay.tables
        replay.run(
            partial(
                follow_replication,
                spark,
                providers,
                sink,
                f"{work_dir}/checkpoint",
                ordered_input=True,
            )
        )
    return sink.read(["seq", "msg_key"]).select(*_RECORD_COLUMNS)


def provider_replication_resume(
    spark: SparkSession,
    data_dir: str,
    restarts: Sequence[datetime] = (
        datetime(2026, 3, 21, tzinfo=UTC),
        datetime(2026, 4, 10, tzinfo=UTC),
    ),
) -> DataFrame:
    """Replicate changes in arrival order across restarts, never overwriting a newer row with an older one."""
    work_dir = scratch_path(spark, "replication")
    sink = FileSink(spark, f"{work_dir}/feed")
    with Replay(
        spark, [shop.providers_table(data_dir)], by="arrived_at", starts=restarts
    ) as replay:
        start_query = partial(
            follow_replication, spark, replay.tables[0], sink, f"{work_dir}/checkpoint"
        )
        replay.run(start_query)
        start_query().awaitTermination()
    return sink.read().select(*_RECORD_COLUMNS, "run_no")


def provider_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an SCD Type 2 provider history from the stream, splitting closed validity ranges for late changes."""
    work_dir = scratch_path(spark, "provider_history")
    history = HistoryTable(spark, f"{work_dir}/history", _KEYS)
    changes = to_keyed_changes(
        shop.providers_table(data_dir).records(spark, streaming=True), _KEYS
    )
    history.follow(changes, f"{work_dir}/checkpoint").awaitTermination()
    return history.read()


def provider_daily_snapshots(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write an end-of-day snapshot of the provider table for every day of the log, partitioned by date."""
    log = _log(spark, data_dir)
    table = VersionedTable(
        spark,
        target or scratch_path(spark, "provider_days"),
        partition_by=["snapshot_date"],
    )
    table.replace(
        build_daily_snapshots(
            to_keyed_changes(log, _KEYS),
            _KEYS,
            log.select(utc_date("committed_at").alias("day")),
        )
    )
    return table.read()


def project_provider_changelog(
    spark: SparkSession,
    data_dir: str,
    expressions: Sequence[str] = (
        "name",
        "char_length(description) AS description_chars",
    ),
) -> DataFrame:
    """Select SQL expressions from the provider changelog and return the result as a changelog."""
    return select_changelog(
        to_typed_changelog(deduplicate_by_seq(_log(spark, data_dir)), _KEYS),
        _KEYS,
        *expressions,
    )


def filtered_provider_replication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upsert records with only the id and name of providers that have a description."""
    changes = to_keyed_changes(_log(spark, data_dir), _KEYS)
    has_description = col("description").isNotNull()
    filtered = filter_changes(
        deduplicate_by_seq(changes, *_KEYS),
        _KEYS,
        has_description,
        ["name"],
        like=changes,
    )
    return to_upsert_records(filtered, _KEYS)


def compact_upsert_feed(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tombstone_retention: timedelta = timedelta(days=7),
) -> DataFrame:
    """Compact the provider feed to the latest record per key so that new consumers can bootstrap quickly."""
    records = to_upsert_records(
        to_keyed_changes(_log(spark, data_dir), _KEYS),
        _KEYS,
        side_columns=["committed_at"],
    )
    table = VersionedTable(spark, target or scratch_path(spark, "compacted_feed"))
    table.replace(compact_records(records, tombstone_retention))
    return table.read().select("msg_key", "msg_value", "seq")


def merge_provider_shards(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    databases: Sequence[str] = ("catalog", "catalog_east", "catalog_west"),
    keys: Sequence[str] = _KEYS,
) -> DataFrame:
    """Merge the providers from several databases into one current-state table, flagging id collisions."""
    providers = shop.providers_table(data_dir)
    log = filter_tables(
        providers.log.replay_log(spark, providers.log_schema),
        databases,
        [PROVIDERS.name],
    )
    table = VersionedTable(spark, target or scratch_path(spark, "merged_providers"))
    table.replace(merge_shards(to_keyed_changes(log, keys, carry=["db_name"]), keys))
    return table.read()


def provider_rollback_records(
    spark: SparkSession, data_dir: str, position: int = 400_000_000_000
) -> DataFrame:
    """Build the records that roll back all provider changes after a log position, e.g. to undo a bad bulk update."""
    return build_rollback_records(_log(spark, data_dir), _KEYS, position)


def provider_key_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each provider id change to the provider's final id."""
    return resolve_key_lineage(_log(spark, data_dir), "id")


def reconcile_provider_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the providers that differ between the snapshot and the replica as of the snapshot's log position."""
    log = _log(spark, data_dir).where(col("seq") <= shop.PROVIDER_DUMP_CUTOFF)
    return reconcile(
        shop.providers_with_snapshot(data_dir).snapshot_rows(spark),
        to_keyed_changes(log, _KEYS),
        _KEYS,
    )


def provider_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find provider changes that are inconsistent with the previous row state, which indicates a missing change."""
    log = _log(spark, data_dir)
    return find_log_gaps(
        to_typed_changelog(deduplicate_by_seq(log), _KEYS),
        _KEYS,
        like=to_typed_changelog(log, _KEYS),
    )


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop.providers_table(data_dir).records(spark)

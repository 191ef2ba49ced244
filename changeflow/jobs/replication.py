"""Replication job: publish a table's changes as keyed JSON upserts and tombstones.

The table can be rebuilt from the latest record per key. The feed is not compacted, and an update that
changes the key becomes a tombstone and an upsert. A source without a snapshot is replayed from the start
of its retained log, so rows with no changes in that log are not published.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from changeflow.operators.changelog import (
    INSERT,
    select_changelog,
    to_changes,
    to_typed_changelog,
)
from changeflow.operators.decode import deduplicate_by_seq
from changeflow.operators.records import add_record_numbers, to_upsert_records
from changeflow.sinks.targets import Sink
from changeflow.sources.captured import CapturedTable
from changeflow.storage import materialize, scratch_scope
from changeflow.storage.files import Folder
from changeflow.streaming.batches import register_run
from changeflow.streaming.publish import write_newer_upserts, write_upsert

_SNAPSHOT_PUBLISHED_MARKER = "snapshot.published"


def backfill_replication(
    spark: SparkSession,
    source: CapturedTable,
    target: Sink,
    select: Sequence[str] = ("*",),
    numbered: bool = False,
) -> None:
    """Rebuild the whole feed in one batch run.

    The source's spec defines the database, table and key columns. `select` lists the SQL expressions that
    follow the key columns in each value, and `numbered` adds a per-key row number as `record_no`.
    """
    log_records = _build_log_records(
        deduplicate_by_seq(source.typed_records(spark)), source, select
    )
    records = _build_snapshot_records(spark, source, select).unionByName(log_records)
    with scratch_scope(spark):
        target.rebuild(
            add_record_numbers(materialize(records)) if numbered else records
        )


def follow_replication(
    spark: SparkSession,
    source: CapturedTable,
    target: Sink,
    checkpoint: str,
    interval: str | None = None,
    select: Sequence[str] = ("*",),
    ordered_input: bool = False,
) -> StreamingQuery:
    """Publish the snapshot, if there is one, then stream the log. Each record is published at least once.

    A late change is dropped if a newer one has already been published for its key. This requires storing
    one position per key; set `ordered_input` to avoid that state when the source delivers in log order.
    Records include the `run_no` of the run that published them.
    """
    run_no = lit(register_run(spark, checkpoint))
    checkpoint_dir = Folder(spark, checkpoint)
    if source.snapshot and not checkpoint_dir.has(_SNAPSHOT_PUBLISHED_MARKER):
        target.publish(
            _build_snapshot_records(spark, source, select).withColumn("run_no", run_no),
            checkpoint_dir / _SNAPSHOT_PUBLISHED_MARKER,
        )
        checkpoint_dir.write_text(_SNAPSHOT_PUBLISHED_MARKER, "")
    records = _build_log_records(
        source.typed_records(spark, streaming=True), source, select
    ).withColumn("run_no", run_no)
    return (write_upsert if ordered_input else write_newer_upserts)(
        records, target, checkpoint, interval
    )


def _build_snapshot_records(
    spark: SparkSession, source: CapturedTable, select: Sequence[str]
) -> DataFrame:
    changelog = source.snapshot_changes(spark, with_defaults=False).withColumn(
        "row_kind", lit(INSERT)
    )
    return _changelog_to_records(
        changelog, source.spec.keys, select, from_snapshot=True
    )


def _build_log_records(
    log: DataFrame, source: CapturedTable, select: Sequence[str]
) -> DataFrame:
    return _changelog_to_records(
        to_typed_changelog(log, source.spec.keys),
        source.spec.keys,
        select,
        from_snapshot=False,
    )


def _changelog_to_records(
    changelog: DataFrame,
    keys: Sequence[str],
    select: Sequence[str],
    from_snapshot: bool,
) -> DataFrame:
    changes = to_changes(select_changelog(changelog, keys, *select), keys)
    return to_upsert_records(
        changes, keys, side_columns=[lit(from_snapshot).alias("from_snapshot")]
    )

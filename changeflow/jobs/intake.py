"""Ingestion jobs for raw feeds: combine snapshots with logs and quarantine invalid records."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeflow.concurrency import run_in_parallel
from changeflow.functions.rows import union_with_label
from changeflow.operators.rejects import validate_records, repair_rejects
from changeflow.sources.captured import CapturedTable, combine_snapshot_and_log
from changeflow.sources.logs import FEED_SCHEMA, repartition_if_small
from changeflow.spec import TableSpec
from changeflow.storage import VersionedTable, materialize, scratch_scope


def write_full_feed(
    spark: SparkSession, tables: Sequence[CapturedTable], target: VersionedTable
) -> None:
    """Write the tables' snapshots and the log records after their cutoffs as a single raw feed.

    The write is atomic. In file name order, the snapshots come first, followed by the logs sorted by `seq`.
    """
    feeds = {
        table.spec.name: combine_snapshot_and_log(
            table.snapshot_rows(spark), table.records(spark), table.snapshot.cut
        )
        for table in tables
    }
    feed = union_with_label(feeds, "table_name")
    target.replace(
        feed.where("from_snapshot").union(
            feed.where("NOT from_snapshot").orderBy("seq")
        )
    )


def validate_feeds(
    spark: SparkSession, feeds: Mapping[str, CapturedTable]
) -> DataFrame:
    """Return the feeds' distinct retained records unmodified, adding a reject `reason` that is null if valid."""

    def validate(table: CapturedTable) -> DataFrame:
        validated = validate_records(
            repartition_if_small(table.retained_records(spark)), table.spec
        )
        # Unlike `deduplicate_by_seq`, `distinct` lets a later filter on `reason` be pushed below the shuffle.
        return validated.select(
            *FEED_SCHEMA.names, col("reject_reason").alias("reason")
        ).distinct()

    return union_with_label(
        {name: validate(table) for name, table in feeds.items()}, "feed"
    )


def quarantine_feeds(
    spark: SparkSession,
    feeds: Mapping[str, CapturedTable],
    accepted: VersionedTable,
    quarantine: VersionedTable,
) -> None:
    """Deduplicate the feeds, then write valid records to `accepted` and rejects with their reason to `quarantine`."""
    is_valid = col("reason").isNull()
    with scratch_scope(spark):
        records = materialize(validate_feeds(spark, feeds))
        run_in_parallel(
            spark,
            partial(accepted.replace, records.where(is_valid).drop("reason")),
            partial(quarantine.replace, records.where(~is_valid)),
        )


def replay_quarantine(
    specs: Mapping[str, TableSpec],
    quarantine: VersionedTable,
    recovered: VersionedTable,
) -> None:
    """Move repairable rejects of the given feeds to `recovered`, preserving their original `seq`.

    New records are appended before any are removed from the quarantine, so a rerun cannot duplicate or lose data.
    """
    rejects = quarantine.read()
    repair_results = {
        name: repair_rejects(rejects.where(col("feed") == name).drop("feed"), spec)
        for name, spec in specs.items()
    }
    is_repaired = col("repair").isNotNull()
    with scratch_scope(rejects.sparkSession):
        records = materialize(union_with_label(repair_results, "feed"))
        repaired = records.where(is_repaired).withColumn(
            "payload", col("repaired_payload")
        )
        if recovered.exists():
            repaired = repaired.join(recovered.read(), ["feed", "seq"], "left_anti")
        recovered.append(repaired.select("feed", *FEED_SCHEMA.names, "repair"))
        other_feed_rejects = rejects.where(~col("feed").isin(list(specs)))
        quarantine.replace(
            other_feed_rejects.unionByName(
                records.where(~is_repaired).select(rejects.columns)
            )
        )

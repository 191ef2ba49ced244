"""Queries that ingest, decode and clean the raw user and recharge feeds."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeflow.functions.json_values import is_object
from changeflow.functions.rows import union_with_label
from changeflow.jobs.intake import (
    quarantine_feeds,
    replay_quarantine,
    validate_feeds,
    write_full_feed,
)
from changeflow.operators import decode
from changeflow.operators.changelog import to_typed_changelog, to_typed_log
from changeflow.operators.decode import deduplicate_by_seq
from changeflow.operators.ordering import order_by_log_coordinates
from changeflow.operators.rejects import validate_changes
from changeflow.plans import shop
from changeflow.plans.shop import PAYER_JOIN, RECHARGES, USERS
from changeflow.sources.captured import CapturedTable
from changeflow.sources.logs import repartition_if_small
from changeflow.storage import VersionedTable, scratch_path
from changeflow.streaming.landing import land_feeds, read_landed

# Time zone of the source database: Shanghai time, treated as a fixed UTC offset.
SOURCE_TIME_ZONE = "+08:00"


def snapshot_then_log(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Combine both snapshots and the log records after their cutoff into one raw feed, with no gap or overlap."""
    feed = VersionedTable(spark, target or scratch_path(spark, "whole_feed"))
    write_full_feed(spark, list(shop.feeds(data_dir).values()), feed)
    return feed.read()


def land_feeds_by_table_stream(
    spark: SparkSession,
    data_dir: str,
    database: str = USERS.database,
    tables: tuple[str, ...] = (USERS.name, RECHARGES.name),
) -> DataFrame:
    """Stream both raw logs and land the deduplicated records of `tables`, partitioned by table and arrival date."""
    feeds = shop.feeds(data_dir)
    work_dir = scratch_path(spark, "landing")
    streams = {
        name: table.log.replay_log(spark, streaming=True)
        for name, table in feeds.items()
    }
    land_feeds(
        streams, database, tables, f"{work_dir}/landed", f"{work_dir}/checkpoint"
    ).awaitTermination()
    return read_landed(spark, f"{work_dir}/landed")


def order_by_log_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each user's changes by the log coordinates in their envelopes instead of by `seq`."""
    records = decode.decode_valid_records(
        shop.users(data_dir).retained_records(spark).select("payload"), USERS
    )
    return order_by_log_coordinates(records, USERS.keys)


def unwrap_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the op and row image of each change in both feeds, without requiring the table schemas."""
    images = {
        name: deduplicate_by_seq(
            decode.describe_images(
                decode.unwrap_changes(_read_retained_records(spark, table))
            )
        )
        for name, table in shop.feeds(data_dir).items()
    }
    return union_with_label(images, "feed")


def decode_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw user feed into typed full-row upserts and key-only tombstones."""
    changes = decode.decode_dimension(
        _read_retained_records(spark, shop.users(data_dir)), USERS
    )
    return deduplicate_by_seq(changes).select(
        "seq", "user_id", "op", "is_delete", *USERS.attributes
    )


def decode_recharge_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every raw recharge change, regardless of op, into a typed fact with a key-only user struct."""
    facts = decode.decode_facts(
        _read_retained_records(spark, shop.recharges(data_dir)),
        RECHARGES,
        USERS,
        PAYER_JOIN,
    )
    return deduplicate_by_seq(facts).select("seq", "op", *shop.MESSAGE_FIELDS)


def conform_recharge_rows(
    spark: SparkSession, data_dir: str, zone: str = SOURCE_TIME_ZONE
) -> DataFrame:
    """Conform loosely typed recharge rows to the table schema and report the fields lost in conversion."""
    images = decode.unwrap_changes(
        _read_retained_records(spark, shop.recharges(data_dir)), exact_numbers=False
    )
    renames = {"id": "recharge_id"}
    conformed = decode.conform_table(
        images.where(is_object(col("row_image"))),
        replace(RECHARGES, zone=zone),
        renames=renames,
        report_losses=True,
    )
    return deduplicate_by_seq(
        conformed.select(
            "seq",
            *(renames.get(name, name) for name in RECHARGES.columns),
            "lost_fields",
        )
    )


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split both feeds into valid and quarantined records, and return the latter with their rejection reasons."""
    work_dir = target or scratch_path(spark, "screening")
    quarantine = VersionedTable(spark, f"{work_dir}/quarantine")
    quarantine_feeds(
        spark,
        shop.feeds(data_dir),
        VersionedTable(spark, f"{work_dir}/accepted"),
        quarantine,
    )
    return quarantine.read().select("feed", "seq", "reason", "payload")


def replay_quarantined_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Reprocess records quarantined only for being double-encoded or wrapped, and return the recovered changes."""
    feeds = shop.feeds(data_dir)
    work_dir = target or scratch_path(spark, "recovery")
    quarantine = VersionedTable(spark, f"{work_dir}/quarantine")
    recovered = VersionedTable(spark, f"{work_dir}/recovered")
    quarantine.replace(validate_feeds(spark, feeds).where(col("reason").isNotNull()))
    replay_quarantine(
        {name: table.spec for name, table in feeds.items()}, quarantine, recovered
    )
    records = recovered.read()
    changes = {
        name: decode.decode_valid_records(
            records.where(col("feed") == name), feeds[name].spec
        )
        for name in feeds
    }
    return union_with_label(
        {
            name: df.select("seq", "repair", "op", "user_id")
            for name, df in changes.items()
        },
        "feed",
    )


def unreadable_value_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report every value in the two full feeds that the enrichment silently coerces to null, zero or empty."""
    job = shop.enrichment(data_dir)
    notices_table = VersionedTable(spark, target or scratch_path(spark, "notices"))
    tables = job.facts, job.dimension
    notices = job.notices(
        *(
            validate_changes(
                _read_retained_records(spark, table), table.spec, report_losses=True
            )
            for table in tables
        )
    )
    # Notices are rare, so deduplicate them rather than the full log.
    notices_table.replace(notices.distinct())
    feed_by_table = {
        table.spec.name: name for name, table in shop.feeds(data_dir).items()
    }
    return (
        notices_table.read()
        .replace(feed_by_table, subset="table_name")
        .withColumnRenamed("table_name", "feed")
    )


def user_typed_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw user feed to a typed changelog of insert, update-before, update-after and delete rows."""
    log = deduplicate_by_seq(
        to_typed_log(_read_retained_records(spark, shop.users(data_dir)), USERS)
    )
    return to_typed_changelog(log, USERS.keys).select("seq", "row_kind", *USERS.columns)


def _read_retained_records(spark: SparkSession, table: CapturedTable) -> DataFrame:
    return repartition_if_small(table.retained_records(spark))

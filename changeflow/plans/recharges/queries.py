"""Queries that maintain, validate and aggregate the recharge table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from changeflow.functions.rows import drop_change_metadata
from changeflow.functions.times import utc_date
from changeflow.operators.compare import compute_range_checksums
from changeflow.operators.decode import decode_changes, decode_dimension, drop_null_keys
from changeflow.operators.enrich import enrich_as_of, find_orphaned_keys
from changeflow.operators.state import get_latest_state
from changeflow.operators.totals import compute_overcount, sum_or_zero
from changeflow.plans import shop
from changeflow.plans.shop import PAYER_JOIN, RECHARGES
from changeflow.sinks.keyed_table import KeyedTable
from changeflow.storage import materialize, scratch_path
from changeflow.streaming.totals import RunningTotals


def recharge_table_merge(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    second_from: datetime = datetime(2026, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Initialize a table from the recharge snapshot, merge the feed in two increments, and return its rows."""
    recharges = shop.recharges(data_dir)
    table = KeyedTable(
        spark, target or scratch_path(spark, "recharges"), RECHARGES.keys
    )
    table.start_from(drop_change_metadata(recharges.snapshot_changes(spark)))
    changes = decode_dimension(recharges.records(spark), RECHARGES)
    in_first_increment = col("arrived_at") < second_from
    for increment in (
        changes.where(in_first_increment),
        changes.where(~in_first_increment),
    ):
        table.merge(drop_change_metadata(increment))
    return table.rows()


def recharge_range_checksums(
    spark: SparkSession, data_dir: str, range_size: int = 1000
) -> DataFrame:
    """Compute row counts and checksums per id range of the current recharges, for comparing remote replicas."""
    current = _get_current_recharges(
        shop.recharges(data_dir).changes(spark), *RECHARGES.attributes
    )
    return compute_range_checksums(current.select(RECHARGES.columns), "id", range_size)


def orphan_recharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the user ids that current recharges reference but that are missing from the user table."""
    return find_orphaned_keys(
        _get_current_recharges(
            shop.recharges(data_dir).changes(spark), "user_id", "price"
        ),
        shop.users(data_dir).changes(spark),
        PAYER_JOIN,
        count("*").alias("recharge_count"),
        sum_or_zero("price").alias("total_price"),
        F.min("id").alias("first_recharge_id"),
    )


def recharge_overcount_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much summing the append-only messages overcounts each user's actual payments."""
    return compute_overcount(
        shop.recharges(data_dir).stored_changes(spark),
        RECHARGES.keys,
        ["user_id"],
        "price",
    )


def recharge_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-user payment totals from the stream, retracting old values on updates and deletes."""
    work_dir = scratch_path(spark, "recharge_totals")
    totals = RunningTotals(
        spark,
        f"{work_dir}/totals",
        RECHARGES.keys,
        group="user_id",
        amount="price",
        time="action_time",
    )
    recharges = shop.recharges(data_dir)
    totals.start_from(recharges.snapshot_changes(spark))
    changes = decode_changes(recharges.records(spark, streaming=True), RECHARGES)
    totals.follow(changes, f"{work_dir}/checkpoint").awaitTermination()
    renames = {
        "row_count": "recharge_count",
        "total": "total_price",
        "last_time": "last_action_time",
    }
    return totals.read().withColumnsRenamed(renames)


def daily_recharge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate net payments by day, payment method and the payer's status as of the recharge's latest change."""
    recharges, users = shop.enrichment(data_dir).stored_changes(spark)
    current = _get_current_recharges(
        recharges, "user_id", "price", "action_time", "pay_method"
    ).withColumnRenamed("last_seq", "seq")
    statuses = users.select("seq", "is_delete", "user_id", "status")
    user_status = col("user_info.status").alias("user_status")
    return (
        enrich_as_of(materialize(current), statuses, PAYER_JOIN)
        .groupBy(
            utc_date("action_time").alias("action_date"), "pay_method", user_status
        )
        .agg(
            count("*").alias("recharge_count"),
            count_distinct("user_id").alias("payer_count"),
            sum_or_zero("price").alias("total_price"),
        )
    )


def _get_current_recharges(changes: DataFrame, *columns: str) -> DataFrame:
    keyed_changes = drop_null_keys(changes, RECHARGES.keys).select(
        "seq", "is_delete", *RECHARGES.keys, *columns
    )
    return get_latest_state(keyed_changes, RECHARGES.keys)

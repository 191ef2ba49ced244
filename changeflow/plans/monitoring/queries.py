"""Queries that monitor CDC pipeline health and data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeflow.functions.envelope import CREATE, READ, UPDATE, extract_commit_time
from changeflow.functions.rows import union_with_label
from changeflow.operators import quality, traffic
from changeflow.operators.decode import deduplicate_by_seq, decode_valid_records
from changeflow.plans import shop
from changeflow.plans.shop import PROVIDERS
from changeflow.sources.captured import CapturedTable
from changeflow.sources.logs import repartition_if_small
from changeflow.storage import VersionedTable, scratch_path
from changeflow.streaming.volume import VolumeCounts


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in each feed to detect schema drift, which decoding ignores."""
    feeds = shop.feeds(data_dir).items()
    return union_with_label(
        {
            name: quality.profile_fields(_read_valid_records(spark, table), table.spec)
            for name, table in feeds
        },
        "feed",
    )


def source_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report written values that violate their table's declared constraints, which no job enforces."""
    violations = {
        name: quality.find_constraint_violations(
            _read_valid_records(spark, table).where(~col("is_delete")),
            table.spec.constraints,
        )
        for name, table in shop.feeds(data_dir).items()
    }
    provider_log = shop.providers_table(data_dir).records(spark)
    is_upsert = col("op").isin(READ, CREATE, UPDATE) & col("after_row").isNotNull()
    after_images = provider_log.where(is_upsert).select("seq", "after_row.*")
    violations["provider_log"] = quality.find_constraint_violations(
        after_images, PROVIDERS.constraints
    )
    return union_with_label(violations, "log_name")


def feed_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile delivered row counts per feed and day to verify that no row was dropped without a reason."""
    row_counts = {
        name: quality.reconcile_row_counts(
            repartition_if_small(table.log.replay_log(spark)),
            table.spec,
            table.snapshot.cut,
        )
        for name, table in shop.feeds(data_dir).items()
    }
    return union_with_label(row_counts, "feed")


def change_volume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streaming changes per feed, hour and op to detect bulk updates and mass deletes."""
    feeds = shop.feeds(data_dir)
    work_dir = scratch_path(spark, "volume")
    counts = VolumeCounts(spark, f"{work_dir}/volume")
    streams = {
        name: _read_valid_records(spark, table, streaming=True)
        for name, table in feeds.items()
    }
    counts.follow(streams, f"{work_dir}/checkpoint").awaitTermination()
    return counts.read()


def capture_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of commit-to-arrival lag per log and day."""
    logs = {
        name: _read_valid_records(spark, table)
        for name, table in shop.feeds(data_dir).items()
    }
    logs["provider_log"] = shop.providers_table(data_dir).records(spark)
    changes = _deduplicate_and_union(logs, "log_name", "committed_at", "arrived_at")
    return traffic.compute_lag_quantiles(changes, ["log_name"])


def changed_users_estimate(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate each feed's daily, 7-day and cumulative distinct user counts, for sizing joins."""
    logs = {
        name: _read_valid_records(spark, table)
        for name, table in shop.feeds(data_dir).items()
    }
    changes = _deduplicate_and_union(logs, "feed", "arrived_at", "user_id")
    sketches = VersionedTable(spark, target or scratch_path(spark, "user_sketches"))
    sketches.replace(traffic.build_daily_key_sketches(changes, "user_id", ["feed"]))
    return traffic.estimate_distinct_keys(
        sketches.read(), ["feed"], users_day=1, users_7_days=7, users_to_date=None
    )


def hot_user_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.0045
) -> DataFrame:
    """Find the hot user keys that skew each enrichment input.

    With the default `min_share`, every user with at least 0.5% of an input's rows is reported, and none
    with less than 0.4%.
    """
    logs = {
        name: _read_valid_records(spark, table)
        for name, table in shop.feeds(data_dir).items()
    }
    inputs = {
        name: deduplicate_by_seq(log.select("seq", "user_id")).select("user_id")
        for name, log in logs.items()
    }
    inputs["recharge_info"] = (
        shop.recharges(data_dir).snapshot_rows(spark).select("user_id")
    )
    return traffic.find_frequent_keys(
        union_with_label(inputs, "input_name"), "user_id", min_share, ["input_name"]
    )


def _read_valid_records(
    spark: SparkSession, table: CapturedTable, streaming: bool = False
) -> DataFrame:
    records = decode_valid_records(
        repartition_if_small(table.retained_records(spark, streaming)), table.spec
    )
    return records.withColumn("committed_at", extract_commit_time(col("envelope")))


def _deduplicate_and_union(
    logs: dict[str, DataFrame], label_column: str, *columns: str
) -> DataFrame:
    return union_with_label(
        {
            name: deduplicate_by_seq(log.select("seq", *columns))
            for name, log in logs.items()
        },
        label_column,
    )

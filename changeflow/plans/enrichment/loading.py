"""Consumer for enriched recharge messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeflow.functions.times import utc_date
from changeflow.jobs.consumers import load_messages
from changeflow.jobs.enrichment import enriched_schema
from changeflow.plans.shop import MESSAGE_FIELDS, PAYER_JOIN, RECHARGES, USERS
from changeflow.sources.logs import LogSource
from changeflow.storage import VersionedTable


def load_recharge_messages(
    spark: SparkSession, feed: LogSource, target: str
) -> DataFrame:
    """Parse enriched messages into a flat table partitioned by payment date, and return its rows.

    A matched user always has a status, so `dim_hit` can be derived from the message alone.
    """
    columns = [
        "user_info.user_id",
        col("user_info.status").isNotNull().alias("dim_hit"),
        *(f"user_info.{name}" for name in USERS.attributes),
        *(name for name in MESSAGE_FIELDS if name != PAYER_JOIN.into),
        utc_date("action_time").alias("action_date"),
    ]
    table = VersionedTable(spark, target, partition_by=["action_date"])
    load_messages(
        spark,
        feed,
        enriched_schema(RECHARGES, USERS, PAYER_JOIN, MESSAGE_FIELDS),
        table,
        columns,
    )
    return table.read()

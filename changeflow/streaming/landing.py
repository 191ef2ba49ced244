"""Ingestion of raw logs into a landing zone partitioned by table and date."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from changeflow.functions.rows import union_with_label
from changeflow.functions.times import utc_date
from changeflow.operators.decode import deduplicate_by_seq
from changeflow.sinks.day_folders import DatePartitionedTable
from changeflow.sources.logs import filter_tables
from changeflow.streaming.batches import follow

_LANDED_SCHEMA = (
    "feed string, seq bigint, table_name string, arrival_date date, payload string"
)


def land_feeds(
    feeds: Mapping[str, DataFrame],
    database: str,
    tables: Sequence[str],
    landing_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Write each record of `tables` exactly once with its raw payload, no matter how late duplicates arrive."""
    records = filter_tables(union_with_label(feeds, "feed"), [database], tables)
    landing_table = DatePartitionedTable(
        records.sparkSession,
        landing_path,
        identity=["feed", "seq"],
        divide_by=["table_name"],
    )

    def write_batch(batch: DataFrame, _tag: str) -> None:
        landing_table.insert(
            landing_table.unseen(deduplicate_by_seq(batch, "feed", "arrival_date"))
        )

    arrival_date = utc_date("arrived_at").alias("arrival_date")
    return follow(
        records.select("feed", "seq", "table_name", arrival_date, "payload"),
        write_batch,
        checkpoint,
        interval,
    )


def read_landed(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read the landed records. Filters on `table_name` and `arrival_date` use partition pruning."""
    records = spark.read.schema(_LANDED_SCHEMA).parquet(landing_path)
    return records.select("feed", "seq", "table_name", "arrival_date", "payload")

"""CDC log sources, read from the beginning in batch or streaming mode."""

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from changeflow.functions.envelope import extract_source_table
from changeflow.operators.decode import parse_payloads
from changeflow.spec import TableSpec
from changeflow.storage.files import Folder

_LOG_FIELDS = [
    StructField("seq", LongType()),
    StructField("db_name", StringType()),
    StructField("table_name", StringType()),
    StructField("arrived_at", TimestampType()),
]

PAYLOAD_SCHEMA = StructType([StructField("payload", StringType())])
FEED_SCHEMA = StructType([*_LOG_FIELDS, *PAYLOAD_SCHEMA])

# Number of `seq` values reserved per Kafka offset, one for each possible partition.
_MAX_PARTITIONS = 1 << 16


def typed_log_schema(spec: TableSpec) -> StructType:
    """Return the schema of a CDC log with typed before and after row images."""
    image_fields = [
        StructField(name, spec.schema) for name in ("before_row", "after_row")
    ]
    return StructType(
        [
            *_LOG_FIELDS,
            StructField("op", StringType()),
            *image_fields,
            StructField("committed_at", TimestampType()),
        ]
    )


class LogSource(Protocol):
    """A source of retained CDC log records."""

    def replay_log(
        self,
        spark: SparkSession,
        schema: StructType = FEED_SCHEMA,
        streaming: bool = False,
    ) -> DataFrame:
        """Read all retained records. In streaming mode, also read new records as they arrive."""


@dataclass(frozen=True)
class LogFolder:
    """A file-based log. `options` are passed to the reader; `maxBytesPerTrigger` limits micro-batch size."""

    path: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def replay_log(
        self,
        spark: SparkSession,
        schema: StructType = FEED_SCHEMA,
        streaming: bool = False,
    ) -> DataFrame:
        """Read all log files. In streaming mode, also read new files as they are added to the directory."""
        if not streaming:
            return spark.read.load(self.path, self.file_format, schema, **self.options)
        # The file stream source rejects a single-file path, but accepts a glob that matches only that file.
        parent, name = posixpath.split(self.path)
        path = (
            posixpath.join(parent, f"{{{name}}}")
            if Folder(spark, self.path).is_file()
            else self.path
        )
        return spark.readStream.load(path, self.file_format, schema, **self.options)


@dataclass(frozen=True)
class KafkaLogSource:
    """A raw log in a Kafka topic keyed by primary key. Requires Spark's Kafka connector.

    `seq` is derived from the partition and offset. It orders changes within a key, but is not comparable
    across topics or with database log positions. Topics are therefore joined either by the log coordinates
    in their envelopes, with a `LogPosition` snapshot cutoff, or by arrival order, with a cutoff of -1.
    Records that do not specify a source table default to `database.table`.
    """

    servers: str
    topic: str
    database: str
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def replay_log(
        self,
        spark: SparkSession,
        schema: StructType = FEED_SCHEMA,
        streaming: bool = False,
    ) -> DataFrame:
        """Read the topic from the earliest offsets, skipping log compaction tombstones (null values)."""
        if schema not in (FEED_SCHEMA, PAYLOAD_SCHEMA):
            raise ValueError("a topic holds raw payloads, not a typed log")
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
        }
        reader = spark.readStream if streaming else spark.read
        messages = (
            reader.format(self.connector).options(**{**options, **self.options}).load()
        )
        records = messages.where(col("value").isNotNull()).select(
            (col("offset") * _MAX_PARTITIONS + col("partition")).alias("seq"),
            col("timestamp").alias("arrived_at"),
            col("value").cast("string").alias("payload"),
        )
        extracted = extract_source_table(col("envelope"))
        defaults = {"db_name": self.database, "table_name": self.table}
        source_columns = {
            name: coalesce(extracted[name], lit(defaults[name])) for name in extracted
        }
        return parse_payloads(records).withColumns(source_columns).select(schema.names)


def filter_tables(
    log_df: DataFrame, databases: Sequence[str], tables: Sequence[str]
) -> DataFrame:
    """Filter records by exact database and table name. The predicate is pushed down to the file scan."""
    return log_df.where(
        col("db_name").isin(list(databases)) & col("table_name").isin(list(tables))
    )


def repartition_if_small(records: DataFrame, by: str = "seq") -> DataFrame:
    """Repartition a batch log on `by` if it has fewer partitions than cores; otherwise return it unchanged.

    Parsing costs far more than reading. A subsequent `deduplicate_by_seq` reuses this shuffle, so a small
    log is shuffled before parsing, and a large one after parsing, when its rows are narrower.
    """
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    if records.isStreaming or records.rdd.getNumPartitions() >= parallelism:
        return records
    return records.repartition(parallelism, by)

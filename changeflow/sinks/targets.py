"""Sinks for append records (`message`) and upsert records (`msg_key`, `msg_value`, `seq`)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct
from pyspark.sql.types import StructType

from changeflow.operators.compare import compute_fingerprint
from changeflow.storage import VersionedTable, materialize

# Wait for acks from all in-sync replicas and retry up to five times, preserving per-key ordering.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.enable.idempotence": "true",
}


class Sink(Protocol):
    """A destination for a message feed. Upsert records for each key are published in `seq` order."""

    def publish(self, records: DataFrame, tag: str | None = None) -> None:
        """Append records to the feed with at-least-once delivery. `tag` identifies the batch."""

    def rebuild(self, records: DataFrame) -> None:
        """Republish the entire feed."""


class FileSink:
    """A sink that writes Parquet files whose names sort in publication order.

    Each batch is committed atomically and exactly once. A rebuild replaces all earlier batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._table = VersionedTable(spark, path)

    def publish(self, records: DataFrame, tag: str | None = None) -> None:
        """Append records to the feed, unless batch `tag` has already been committed."""
        self._table.append(_sort_for_write(records), tag)

    def rebuild(self, records: DataFrame) -> None:
        """Overwrite the feed so that each record appears once. Nothing is published if the data is unchanged."""
        self._table.replace(
            _sort_for_write(records),
            unless=lambda df: compute_fingerprint(df)
            == compute_fingerprint(self.read()),
        )

    def read(self, dedup_keys: Sequence[str] = ()) -> DataFrame:
        """Read the feed, deduplicating redelivered records on `dedup_keys` if given."""
        records = self._table.read()
        return records.dropDuplicates(list(dedup_keys)) if dedup_keys else records

    def replay_log(
        self, spark: SparkSession, schema: StructType, streaming: bool = False
    ) -> DataFrame:
        """Read the feed as a log source. As with Kafka, a stream also receives records republished by a rebuild."""
        if streaming:
            return (
                spark.readStream.schema(schema)
                .option("recursiveFileLookup", "true")
                .parquet(self._path)
            )
        return self.read().to(schema)


@dataclass(frozen=True)
class KafkaSink:
    """A sink that writes to a Kafka topic. Requires Spark's Kafka connector.

    A replayed batch is sent again. Columns other than the message key and value are sent as headers,
    so consumers can deduplicate on `seq`.
    """

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def publish(self, records: DataFrame, tag: str | None = None) -> None:
        """Send records and wait for their acknowledgement."""
        if "msg_key" in records.columns:
            # Kafka preserves per-key order only within one producer, so each key must be written by a single task.
            records = records.repartition("msg_key").sortWithinPartitions(
                "msg_key", "seq"
            )
            column_mapping = {"msg_key": "key", "msg_value": "value"}
        else:
            column_mapping = {"message": "value"}
        headers = [
            struct(lit(name), col(name).cast("string").cast("binary"))
            for name in records.columns
            if name not in column_mapping
        ]
        messages = records.select(
            *(
                col(name).alias(kafka_column)
                for name, kafka_column in column_mapping.items()
            ),
            array(*headers)
            .cast("array<struct<key: string, value: binary>>")
            .alias("headers"),
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **PRODUCER_OPTIONS,
            **self.options,
        }
        messages.write.format(self.connector).options(**options).mode("append").save()

    def rebuild(self, records: DataFrame) -> None:
        """Republish the entire feed. Existing messages remain because topics are append-only."""
        self.publish(records)


@dataclass(frozen=True)
class FanOutSink:
    """A sink that writes the same records to multiple sinks, such as a Kafka topic and a file archive."""

    targets: Sequence[Sink]

    def publish(self, records: DataFrame, tag: str | None = None) -> None:
        """Materialize the records once and publish them to every sink."""
        materialized_df = materialize(records)
        for sink in self.targets:
            sink.publish(materialized_df, tag)

    def rebuild(self, records: DataFrame) -> None:
        """Materialize the records once and rebuild every sink."""
        materialized_df = materialize(records)
        for sink in self.targets:
            sink.rebuild(materialized_df)


def _sort_for_write(records: DataFrame) -> DataFrame:
    # Range partitioning splits a hot key across consecutive files; hash partitioning would send it to one task.
    return (
        records.orderBy("msg_key", "seq") if "msg_key" in records.columns else records
    )

"""A CDC source table: its spec, retained change log and optional initial snapshot."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from changeflow.functions.envelope import READ
from changeflow.functions.messages import to_message
from changeflow.operators.changelog import to_typed_log
from changeflow.operators.decode import (
    apply_defaults,
    decode_changes,
    deduplicate_by_seq,
)
from changeflow.sources.logs import (
    FEED_SCHEMA,
    LogSource,
    KafkaLogSource,
    filter_tables,
    repartition_if_small,
    typed_log_schema,
)
from changeflow.spec import TableSpec
from changeflow.storage import materialize


class LogPosition(NamedTuple):
    """Coordinates in the source database's transaction log, as reported in CDC envelopes."""

    file_no: int
    log_pos: int
    row_no: int


@dataclass(frozen=True)
class Snapshot:
    """A Parquet snapshot of a table that reflects every change up to and including the cutoff position `cut`."""

    path: str
    cut: int | LogPosition


@dataclass(frozen=True)
class CapturedTable:
    """The log and snapshot of one source table. If `typed` is set, the log contains row images instead of JSON."""

    spec: TableSpec
    log: LogSource
    snapshot: Snapshot | None = None
    typed: bool = False

    def __post_init__(self):
        if (
            isinstance(self.log, KafkaLogSource)
            and self.snapshot
            and not self.by_coordinates
            and self.snapshot.cut >= 0
        ):
            raise ValueError(
                "a topic's offsets are not the database's: give its snapshot a LogPosition or the cut -1"
            )

    @property
    def by_coordinates(self) -> bool:
        """Whether the snapshot cutoff is a `LogPosition` rather than a `seq`."""
        return self.snapshot is not None and isinstance(self.snapshot.cut, LogPosition)

    @property
    def log_schema(self) -> StructType:
        """The declared schema of the log's records."""
        return typed_log_schema(self.spec) if self.typed else FEED_SCHEMA

    def retained_records(
        self, spark: SparkSession, streaming: bool = False
    ) -> DataFrame:
        """Read this table's records from the full retained log, including duplicates."""
        records = self.log.replay_log(spark, self.log_schema, streaming)
        return filter_tables(records, [self.spec.database], [self.spec.name])

    def records(self, spark: SparkSession, streaming: bool = False) -> DataFrame:
        """Read this table's retained records after the snapshot cutoff, if any."""
        return self.records_in(self.log.replay_log(spark, self.log_schema, streaming))

    def records_in(self, log_df: DataFrame) -> DataFrame:
        """Filter a possibly multi-table log to this table's records after the snapshot cutoff, if any."""
        if self.by_coordinates:
            raise ValueError(
                "only the enrichment from envelopes can apply a cut in log coordinates"
            )
        records = filter_tables(log_df, [self.spec.database], [self.spec.name])
        return (
            records.where(col("seq") > self.snapshot.cut) if self.snapshot else records
        )

    def typed_records(self, spark: SparkSession, streaming: bool = False) -> DataFrame:
        """Return `records()` as a typed log, converting raw payloads if needed."""
        records = self.records(spark, streaming)
        return records if self.typed else to_typed_log(records, self.spec)

    def snapshot_rows(self, spark: SparkSession) -> DataFrame:
        """Read the snapshot rows as stored, or return an empty DataFrame if there is no snapshot."""
        if self.snapshot is None:
            return spark.range(0).select(
                *(lit(None).cast(f.dataType).alias(f.name) for f in self.spec.schema)
            )
        return spark.read.schema(self.spec.schema).parquet(self.snapshot.path)

    def snapshot_changes(
        self, spark: SparkSession, with_defaults: bool = True
    ) -> DataFrame:
        """Return the snapshot rows as upserts with op `r` at the cutoff position."""
        snapshot_df = self.snapshot_rows(spark)
        return (
            apply_defaults(snapshot_df, self.spec) if with_defaults else snapshot_df
        ).select(
            lit(self.snapshot.cut if self.snapshot else 0).cast("bigint").alias("seq"),
            lit(READ).alias("op"),
            lit(False).alias("is_delete"),
            "*",
        )

    def after_snapshot(self, log_changes: DataFrame) -> DataFrame:
        """Union the snapshot changes with changes decoded from the log."""
        snapshot_df = self.snapshot_changes(log_changes.sparkSession)
        return snapshot_df.unionByName(log_changes.select(snapshot_df.columns))

    def changes(self, spark: SparkSession) -> DataFrame:
        """Return the snapshot and the raw log's valid changes, including duplicates. For single-pass jobs."""
        return self.after_snapshot(decode_changes(self.records(spark), self.spec))

    def stored_log(self, spark: SparkSession) -> DataFrame:
        """Decode, deduplicate and materialize valid raw log changes after the cutoff, so rereads are cheap."""
        records = repartition_if_small(self.records(spark)).drop("arrived_at")
        return materialize(deduplicate_by_seq(decode_changes(records, self.spec)))

    def stored_changes(self, spark: SparkSession) -> DataFrame:
        """Return the snapshot and the materialized log. For jobs that read the changes more than once."""
        return self.after_snapshot(self.stored_log(spark))


def snapshot_as_feed(snapshot_df: DataFrame, cutoff: int) -> DataFrame:
    """Convert table rows to snapshot read events with `seq` and `payload` columns."""
    envelopes = snapshot_df.select(
        lit(None).cast("string").alias("before"),
        struct("*").alias("after"),
        lit(READ).alias("op"),
    )
    return envelopes.select(
        lit(cutoff).cast("bigint").alias("seq"),
        to_message(envelopes.schema).alias("payload"),
    )


def combine_snapshot_and_log(
    snapshot_df: DataFrame, records: DataFrame, cutoff: int
) -> DataFrame:
    """Union the snapshot with deduplicated log records after `cutoff` into a raw feed with no gaps or overlap."""
    log_df = deduplicate_by_seq(
        records.where(col("seq") > cutoff).select("seq", "payload")
    )
    snapshot_feed = snapshot_as_feed(snapshot_df, cutoff).withColumn(
        "from_snapshot", lit(True)
    )
    return snapshot_feed.unionByName(
        log_df.withColumn("from_snapshot", lit(False))
    ).select("seq", "from_snapshot", "payload")

"""Enrichment job: join each fact table change to its dimension row and publish it as nested JSON.

Every change produces a message regardless of its op, so a delete republishes the deleted row. The fact's
`seq`, key and `op`, along with `dim_hit`, are published as metadata outside the message body.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from changeflow.concurrency import run_in_parallel
from changeflow.functions.messages import camel_case
from changeflow.functions.rows import drop_change_metadata, union_with_label
from changeflow.operators.decode import (
    decode_changes,
    deduplicate_by_seq,
    drop_null_keys,
)
from changeflow.operators.enrich import (
    enrich_as_of,
    enrich_current,
    select_foreign_keys,
)
from changeflow.operators.records import to_append_records, to_upsert_records
from changeflow.operators.rejects import (
    validate_changes,
    split_rejects,
    find_lossy_conversions,
)
from changeflow.sinks.targets import Sink
from changeflow.sources.captured import CapturedTable
from changeflow.sources.logs import KafkaLogSource, repartition_if_small
from changeflow.spec import Link, TableSpec
from changeflow.storage import VersionedTable, materialize, scratch_scope
from changeflow.streaming.batches import (
    register_run,
    start_multi_stream_query,
    get_latest_run_number,
)
from changeflow.streaming.enrich import EmitCallback, BufferedLookup, StreamingLookup
from changeflow.streaming.publish import write_append


@dataclass(frozen=True)
class EnrichmentJob:
    """Configuration for enriching a fact table with a dimension table.

    Attributes:
        facts: The fact table whose changes are published. Its spec must require the foreign key.
        dimension: The dimension table to look up.
        link: The join between the two tables.
        fields: The message fields in order, chosen from the link's `into` and the fact columns.
    """

    facts: CapturedTable
    dimension: CapturedTable
    link: Link
    fields: Sequence[str]

    def __post_init__(self):
        if self.facts.typed or self.dimension.typed:
            raise ValueError("the enrichment reads raw JSON logs")
        for table, join_keys in (
            (self.facts, self.link.foreign_keys),
            (self.dimension, self.link.on),
        ):
            if not set(join_keys) <= set(table.spec.required):
                raise ValueError(
                    f"{table.spec.name} must require {list(join_keys)}, which the link joins on"
                )
        if (
            len(
                {
                    table.snapshot.cut
                    for table in (self.facts, self.dimension)
                    if table.snapshot
                }
            )
            > 1
        ):
            raise ValueError("both snapshots must be taken at the same log position")

    def stored_changes(self, spark: SparkSession) -> list[DataFrame]:
        """Return all fact and dimension changes, deduplicated and materialized so they are parsed only once."""
        return run_in_parallel(
            spark,
            *(
                partial(table.stored_changes, spark)
                for table in (self.facts, self.dimension)
            ),
        )

    def stored_logs(self, spark: SparkSession) -> list[DataFrame]:
        """Return the same changes as `stored_changes`, excluding the snapshots."""
        return run_in_parallel(
            spark,
            *(
                partial(table.stored_log, spark)
                for table in (self.facts, self.dimension)
            ),
        )

    def enrich_snapshot(self, spark: SparkSession) -> DataFrame:
        """Enrich the fact snapshot. Both snapshots share a log position, so no as-of join is needed."""
        return enrich_current(
            self.facts.snapshot_changes(spark),
            self.dimension.snapshot_changes(spark),
            self.link,
        )

    def enrich_all(self, fact_log: DataFrame, dim_log: DataFrame) -> DataFrame:
        """Enrich each snapshot and log fact with the dimension row as of its log position."""
        spark = fact_log.sparkSession
        enriched_log = enrich_as_of(
            fact_log, self.dimension.after_snapshot(dim_log), self.link
        )
        return self.enrich_snapshot(spark).unionByName(enriched_log)

    def notices(self, facts: DataFrame, dim_changes: DataFrame) -> DataFrame:
        """Find lossy conversions in both validated logs. Dimension deletes are skipped, as only their key is used."""
        foreign_keys = [
            col(fk).alias(key) for fk, key in zip(self.link.foreign_keys, self.link.on)
        ]
        fact_notices = find_lossy_conversions(facts, foreign_keys)
        dim_notices = find_lossy_conversions(
            dim_changes.where(~col("is_delete")), self.link.on
        )
        return union_with_label(
            {self.facts.spec.name: fact_notices, self.dimension.spec.name: dim_notices},
            "table_name",
        )

    def require_one_order(self) -> None:
        """Raise if either log derives `seq` from Kafka offsets, which are not comparable across logs."""
        if isinstance(self.facts.log, KafkaLogSource) or isinstance(
            self.dimension.log, KafkaLogSource
        ):
            raise ValueError(
                "a topic's offsets order nothing outside it: join by arrival or by log coordinates"
            )

    def to_records(self, enriched: DataFrame) -> DataFrame:
        """Convert enriched facts to append records."""
        return to_append_records(
            enriched, self.fields, ["seq", *self.facts.spec.keys, "op", "dim_hit"]
        )


def enriched_schema(
    facts: TableSpec, dimension: TableSpec, link: Link, fields: Sequence[str]
) -> StructType:
    """Return the schema that consumers use to parse an enriched message."""
    dim_field = StructField(link.into, dimension.schema)
    return StructType(
        [dim_field if name == link.into else facts.schema[name] for name in fields]
    )


def backfill_enrichment(
    spark: SparkSession,
    job: EnrichmentJob,
    target: Sink,
    quarantine: str,
    notices: str | None = None,
) -> None:
    """Rebuild the whole feed in one batch run, from the snapshots and the retained logs.

    Each fact is joined to the dimension row as of its log position. Invalid records are written to the
    `quarantine` table with a reject reason, and lossy conversions in valid records to the `notices` table.
    """
    job.require_one_order()

    def validate(table: CapturedTable) -> DataFrame:
        records = repartition_if_small(table.records(spark)).drop("arrived_at")
        return materialize(
            deduplicate_by_seq(
                validate_changes(records, table.spec, report_losses=bool(notices))
            )
        )

    def publish(facts: DataFrame, dim_changes: DataFrame) -> None:
        target.rebuild(job.to_records(job.enrich_all(facts, dim_changes)))

    with scratch_scope(spark):
        validated = run_in_parallel(
            spark, partial(validate, job.facts), partial(validate, job.dimension)
        )
        facts, dim_changes, rejects = _split_valid_and_rejected(job, *validated)
        writes = [
            partial(publish, facts, dim_changes),
            partial(VersionedTable(spark, quarantine).replace, rejects),
        ]
        if notices:
            writes.append(
                partial(VersionedTable(spark, notices).replace, job.notices(*validated))
            )
        run_in_parallel(spark, *writes)


def backfill_keyed_enrichment(
    spark: SparkSession, job: EnrichmentJob, target: Sink
) -> None:
    """Rebuild the feed as upserts and tombstones keyed by the fact table's primary key.

    Consumers see the current state of each fact, whereas consumers of the append feed count every update
    and delete as a new fact. Changes with a null key are dropped.
    """
    keys = job.facts.spec.keys
    with scratch_scope(spark):
        facts, dim_changes = job.stored_logs(spark)
        enriched = job.enrich_all(drop_null_keys(facts, keys), dim_changes)
        target.rebuild(to_upsert_records(enriched, keys, job.fields, naming=camel_case))


def follow_enrichment(
    spark: SparkSession,
    job: EnrichmentJob,
    target: Sink,
    quarantine: str,
    checkpoint: str,
    interval: str | None = None,
    lookup_type: Callable[..., StreamingLookup] = BufferedLookup,
    notices: str | None = None,
) -> StreamingQuery:
    """Publish the snapshots, then stream both logs. Each fact is published at least once.

    The checkpoint stores both source offsets and the dimension state, so a restart does not reread the
    snapshots or earlier changes. Records include the `run_no` of the run that published them. Invalid
    records are appended to the `quarantine` table and never fail the job; lossy conversions in valid
    records are appended to the `notices` table.

    By default a fact is buffered until both logs have advanced past it, so batch sizes and restarts cannot
    affect its message; `finish_enrichment` flushes the buffer. `lookup_type` selects another strategy, such
    as `partial(StreamingLookup, by="arrived_at")` to publish immediately with the dimension state at arrival.
    """
    emit = _make_publisher(job, target, register_run(spark, checkpoint))
    lookup = lookup_type(spark, job.link, emit, checkpoint)
    if lookup.by == "seq":
        job.require_one_order()
    quarantine_table = VersionedTable(spark, quarantine)
    notices_table = VersionedTable(spark, notices) if notices else None

    if not lookup.dimension.exists():
        emit(job.enrich_snapshot(spark), f"{checkpoint}/snapshot")
        lookup.dimension.start_from(
            drop_change_metadata(job.dimension.snapshot_changes(spark))
        )

    def append_rows(table: VersionedTable, df: DataFrame, tag: str) -> None:
        if not (table.exists() and df.isEmpty()):
            table.append(df, tag)

    def process_batch(tag: str, **validated: DataFrame) -> None:
        facts, dim_changes, rejects = _split_valid_and_rejected(job, **validated)
        writes = [
            partial(lookup.process, tag, facts, dim_changes),
            partial(append_rows, quarantine_table, rejects, tag),
        ]
        if notices_table:
            writes.append(
                partial(append_rows, notices_table, job.notices(**validated), tag)
            )
        run_in_parallel(spark, *writes)

    streams = {
        name: validate_changes(
            table.records(spark, streaming=True),
            table.spec,
            report_losses=bool(notices),
        )
        for name, table in (("facts", job.facts), ("dim_changes", job.dimension))
    }
    return start_multi_stream_query(streams, process_batch, checkpoint, interval)


def finish_enrichment(
    spark: SparkSession,
    job: EnrichmentJob,
    target: Sink,
    checkpoint: str,
    lookup_type: Callable[..., StreamingLookup] = BufferedLookup,
) -> None:
    """Flush the facts still buffered by a stopped enrichment job, using its latest run number.

    Call this once the run has caught up and both logs are complete up to the same position. The job can be resumed.
    """
    lookup_type(
        spark,
        job.link,
        _make_publisher(job, target, get_latest_run_number(spark, checkpoint)),
        checkpoint,
    ).release_all()


def stream_with_static_dimension(
    spark: SparkSession,
    job: EnrichmentJob,
    target: Sink,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream the fact log and enrich it with a stateless join against the dimension snapshot."""
    dimension = job.dimension.snapshot_changes(spark)

    def to_records(facts: DataFrame) -> DataFrame:
        # Filter the snapshot to the batch's join keys first to avoid shuffling all of it for a small batch.
        matched_dim = dimension.join(
            select_foreign_keys(facts, job.link).distinct(),
            list(job.link.on),
            "left_semi",
        )
        return job.to_records(
            enrich_current(facts, matched_dim.select(dimension.columns), job.link)
        )

    facts = decode_changes(job.facts.records(spark, streaming=True), job.facts.spec)
    return write_append(facts, to_records, target, checkpoint, interval)


def _make_publisher(job: EnrichmentJob, target: Sink, run_no: int) -> EmitCallback:
    def emit(enriched: DataFrame, tag: str | None) -> None:
        target.publish(job.to_records(enriched).withColumn("run_no", lit(run_no)), tag)

    return emit


def _split_valid_and_rejected(
    job: EnrichmentJob, facts: DataFrame, dim_changes: DataFrame
) -> tuple[DataFrame, ...]:
    """Split both validated inputs into valid facts, valid dimension changes and their combined rejects."""
    facts, fact_rejects = split_rejects(facts)
    dim_changes, dim_rejects = split_rejects(dim_changes)
    rejects = union_with_label(
        {job.facts.spec.name: fact_rejects, job.dimension.spec.name: dim_rejects},
        "table_name",
    )
    return facts, dim_changes, rejects

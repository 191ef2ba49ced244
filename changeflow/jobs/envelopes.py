"""Enrichment for CDC sources that provide only raw JSON envelopes: a text column, JSON Lines or a Kafka topic.

Each record's table and log position are read from its `source` block, so records from different
topics can be ordered relative to each other and to the snapshot cutoff.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    struct,
    try_subtract,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from changeflow.concurrency import run_in_parallel
from changeflow.functions.envelope import extract_log_position, extract_source_table
from changeflow.functions.rows import (
    drop_change_metadata,
    computed_once,
    union_with_label,
)
from changeflow.jobs.enrichment import EnrichmentJob
from changeflow.operators.decode import apply_defaults, change_columns, has_keys
from changeflow.operators.enrich import enrich_as_of
from changeflow.operators.records import to_append_records
from changeflow.operators.rejects import is_rejected, validate_records
from changeflow.operators.state import get_latest_changes
from changeflow.sinks.targets import Sink
from changeflow.sources.captured import CapturedTable, LogPosition
from changeflow.sources.logs import PAYLOAD_SCHEMA, repartition_if_small
from changeflow.storage import VersionedTable, materialize, scratch_scope
from changeflow.streaming.batches import (
    register_run,
    start_multi_stream_query,
    get_latest_run_number,
)
from changeflow.streaming.enrich import EmitCallback, BufferedLookup, StreamingLookup

_POSITION_COLUMNS = list(LogPosition._fields)
_POSITION_BITS = LogPosition(file_no=19, log_pos=32, row_no=12)


def backfill_from_envelopes(
    spark: SparkSession, job: EnrichmentJob, target: Sink, quarantine: str
) -> None:
    """Rebuild the enriched feed from raw envelopes and snapshots whose cutoff is a `LogPosition`.

    Records include their log position instead of a `seq`. Each feed is deduplicated by position, keeping
    the bytewise greatest payload. In addition to the usual reject reasons, records go to the `quarantine`
    table for `missing_coordinates` or `missing_table`. Records from other tables are skipped.
    """
    tables = {"dim_change": job.dimension, "fact": job.facts}
    cutoff = _get_snapshot_cutoff(job)
    seq_job = _reset_snapshot_cutoffs(job)

    def validate(table: CapturedTable) -> DataFrame:
        return materialize(
            _decode_and_validate(
                repartition_if_small(
                    table.log.replay_log(spark, PAYLOAD_SCHEMA), by="payload"
                ),
                table,
            )
        )

    def publish(validated: dict[str, DataFrame]) -> None:
        dim_changes, facts = _deduplicate_and_assign_seq(validated)
        enriched_log = enrich_as_of(
            facts, seq_job.dimension.after_snapshot(dim_changes), job.link
        )
        enriched = (
            seq_job.enrich_snapshot(spark)
            .select("*", *_position_to_literals(cutoff))
            .unionByName(enriched_log)
        )
        target.rebuild(_to_records(job, enriched))

    with scratch_scope(spark):
        validated = dict(
            zip(
                tables,
                run_in_parallel(
                    spark, *(partial(validate, table) for table in tables.values())
                ),
            )
        )
        write_rejects = partial(
            VersionedTable(spark, quarantine).replace,
            _get_rejected_records(job, **validated).distinct(),
        )
        run_in_parallel(spark, partial(publish, validated), write_rejects)


def follow_from_envelopes(
    spark: SparkSession,
    job: EnrichmentJob,
    target: Sink,
    quarantine: str,
    checkpoint: str,
    interval: str | None = None,
    lookup_type: Callable[..., StreamingLookup] = BufferedLookup,
) -> StreamingQuery:
    """Publish the snapshots, then stream two raw envelope feeds, as `follow_enrichment` does for feeds with a `seq`.

    If each feed arrives in log order, the output matches `backfill_from_envelopes` regardless of batch
    sizes and restarts. Payloads at the same position in a feed are treated as duplicates.

    A stream cannot assign `seq` by sorting, so each position is packed into 63 bits: 524,288 files starting
    at the cutoff's file, 4 GiB per file and 4,096 rows per event. Records outside these limits are quarantined
    as `position_out_of_range`; the backfill has no such limits.
    """
    cutoff = _get_snapshot_cutoff(job)
    emit = _make_publisher(job, target, register_run(spark, checkpoint))
    lookup = lookup_type(spark, job.link, emit, checkpoint)
    quarantine_table = VersionedTable(spark, quarantine)
    if lookup.by != "seq":
        raise ValueError(
            "bare envelopes have no time of arrival, so they are joined in log order"
        )

    if not lookup.dimension.exists():
        seq_job = _reset_snapshot_cutoffs(job)
        emit(
            seq_job.enrich_snapshot(spark).select("*", *_position_to_literals(cutoff)),
            f"{checkpoint}/snapshot",
        )
        lookup.dimension.start_from(
            drop_change_metadata(seq_job.dimension.snapshot_changes(spark))
        )

    def write_rejects(rejects: DataFrame, tag: str) -> None:
        if not (quarantine_table.exists() and rejects.isEmpty()):
            quarantine_table.append(rejects, tag)

    def process_batch(tag: str, fact: DataFrame, dim_change: DataFrame) -> None:
        run_lookup = partial(
            lookup.process,
            tag,
            _filter_valid_records(fact),
            _filter_valid_records(dim_change).drop(*_POSITION_COLUMNS),
        )
        run_in_parallel(
            spark,
            run_lookup,
            partial(write_rejects, _get_rejected_records(job, fact, dim_change), tag),
        )

    streams = {
        side: _add_bit_packed_seq(
            _decode_and_validate(
                table.log.replay_log(spark, PAYLOAD_SCHEMA, streaming=True), table
            ),
            cutoff,
        )
        for side, table in (("fact", job.facts), ("dim_change", job.dimension))
    }
    return start_multi_stream_query(streams, process_batch, checkpoint, interval)


def finish_from_envelopes(
    spark: SparkSession,
    job: EnrichmentJob,
    target: Sink,
    checkpoint: str,
    lookup_type: Callable[..., StreamingLookup] = BufferedLookup,
) -> None:
    """Flush the facts still buffered by a stopped `follow_from_envelopes`. Call once both feeds are complete."""
    lookup_type(
        spark,
        job.link,
        _make_publisher(job, target, get_latest_run_number(spark, checkpoint)),
        checkpoint,
    ).release_all()


def _get_snapshot_cutoff(job: EnrichmentJob) -> LogPosition | None:
    cutoff = next(
        (table.snapshot.cut for table in (job.dimension, job.facts) if table.snapshot),
        None,
    )
    if not isinstance(cutoff, LogPosition | None):
        raise ValueError(
            "bare envelopes have no seq, so the snapshots' cut must be a LogPosition"
        )
    return cutoff


def _decode_and_validate(payloads: DataFrame, table: CapturedTable) -> DataFrame:
    """Decode records and add `reject_reason`, dropping any known to be from another table or in the snapshot."""
    spec, envelope = table.spec, col("envelope")
    source_columns = extract_source_table(envelope) | extract_log_position(envelope)
    records = computed_once(
        validate_records(payloads, spec).withColumns(source_columns), *source_columns
    )

    matches_table = (col("db_name") == spec.database) & (col("table_name") == spec.name)
    filtered = records.where(~matches_table.eqNullSafe(False))
    if table.snapshot:
        filtered = filtered.where(
            ~has_keys(_POSITION_COLUMNS)
            | (
                struct(*_POSITION_COLUMNS)
                > struct(*_position_to_literals(table.snapshot.cut))
            )
        )
    metadata_error = when(~has_keys(_POSITION_COLUMNS), "missing_coordinates").when(
        matches_table.isNull(), "missing_table"
    )
    reason = coalesce("reject_reason", metadata_error).alias("reject_reason")
    return apply_defaults(
        filtered.select(
            *_POSITION_COLUMNS, *change_columns(records, spec), reason, "payload"
        ),
        spec,
    )


def _filter_valid_records(validated: DataFrame) -> DataFrame:
    return validated.where(~is_rejected()).drop("reject_reason", "payload")


def _get_rejected_records(
    job: EnrichmentJob, fact: DataFrame, dim_change: DataFrame
) -> DataFrame:
    inputs = {job.dimension.spec.name: dim_change, job.facts.spec.name: fact}
    combined = union_with_label(
        {name: df.select("reject_reason", "payload") for name, df in inputs.items()},
        "table_name",
    )
    return combined.where(is_rejected()).withColumnRenamed("reject_reason", "reason")


def _add_bit_packed_seq(validated: DataFrame, cutoff: LogPosition | None) -> DataFrame:
    """Add a `seq` that increases with position. Only rejects keep their payload, using a negative hash of it as `seq`."""
    coordinates = (
        try_subtract("file_no", lit(cutoff.file_no if cutoff else 0)),
        col("log_pos"),
        col("row_no"),
    )
    seq = lit(0).cast("bigint")
    in_range = lit(True)
    for coordinate, bits in zip(coordinates, _POSITION_BITS):
        seq = shiftleft(seq, bits).bitwiseOR(coordinate)
        in_range = in_range & shiftright(coordinate, bits).eqNullSafe(0)
    range_checked = validated.withColumn(
        "reject_reason",
        coalesce("reject_reason", when(~in_range, "position_out_of_range")),
    )
    reject_seq = xxhash64("payload").bitwiseOR(-(2**63))
    return range_checked.withColumns(
        {
            "seq": when(is_rejected(), reject_seq).otherwise(seq),
            "payload": when(is_rejected(), col("payload")),
        }
    )


def _deduplicate_and_assign_seq(validated: dict[str, DataFrame]) -> list[DataFrame]:
    """Deduplicate each join side's valid changes by position and assign a `seq` ordered by position, then side.

    Three 64-bit coordinates do not fit in a single integer, so the changes are sorted and numbered instead.
    """
    left, right = (
        get_latest_changes(
            df.where(~is_rejected()), _POSITION_COLUMNS, order=["payload"]
        )
        .drop("reject_reason", "payload")
        .select(*_POSITION_COLUMNS, lit(idx).alias("side"), struct("*").alias(side))
        for idx, (side, df) in enumerate(validated.items())
    )
    ordered = left.unionByName(right, allowMissingColumns=True).orderBy(
        *_POSITION_COLUMNS, "side"
    )
    sequenced = materialize(
        ordered.select(monotonically_increasing_id().alias("seq"), "side", *validated)
    )
    return [
        sequenced.where(col("side") == idx).select("seq", f"{side}.*")
        for idx, side in enumerate(validated)
    ]


def _reset_snapshot_cutoffs(job: EnrichmentJob) -> EnrichmentJob:
    facts, dimension = (
        replace(table, snapshot=table.snapshot and replace(table.snapshot, cut=-1))
        for table in (job.facts, job.dimension)
    )
    return replace(job, facts=facts, dimension=dimension)


def _to_records(job: EnrichmentJob, enriched: DataFrame) -> DataFrame:
    return to_append_records(
        enriched,
        job.fields,
        [*_POSITION_COLUMNS, *job.facts.spec.keys, "op", "dim_hit"],
    )


def _make_publisher(job: EnrichmentJob, target: Sink, run_no: int) -> EmitCallback:
    def emit(enriched: DataFrame, tag: str | None) -> None:
        target.publish(
            _to_records(job, enriched).withColumn("run_no", lit(run_no)), tag
        )

    return emit


def _position_to_literals(position: LogPosition | None) -> list[Column]:
    return [
        lit(getattr(position, name, None)).cast("bigint").alias(name)
        for name in _POSITION_COLUMNS
    ]

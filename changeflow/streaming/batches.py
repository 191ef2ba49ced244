"""Helpers for processing streaming micro-batches with `foreachBatch`."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from changeflow.operators.decode import deduplicate_by_seq
from changeflow.storage import materialize, scratch_scope
from changeflow.storage.files import Folder

_NO_OFFSET = "-"


def follow(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls `handler(batch, tag)` for each micro-batch.

    The tag is stable when a batch is replayed after a failure and unique across checkpoints, so
    sinks can use it as an idempotency key.
    """
    spark = stream.sparkSession

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            handler(batch, f"{query_id}/{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", f"{checkpoint}/query"
    )
    return writer.trigger(**trigger).start()


def start_multi_stream_query(
    streams: Mapping[str, DataFrame],
    handler: Callable[..., None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Process change streams under one checkpoint, calling `handler(tag, **batches)` for each micro-batch.

    Each stream's batch is passed as a keyword argument named after the stream. Batches are deduplicated
    and materialized first, so payloads are parsed only once even if `handler` reads them repeatedly.
    """
    labelled_streams = (
        stream.select(lit(name).alias("stream"), "seq", struct("*").alias(name))
        for name, stream in streams.items()
    )

    def dispatch_batch(batch: DataFrame, tag: str) -> None:
        deduplicated_df = materialize(
            deduplicate_by_seq(batch, "stream"), partition_by=["stream"]
        )
        handler(
            tag,
            **{
                name: deduplicated_df.where(col("stream") == name).select(f"{name}.*")
                for name in streams
            },
        )

    combined_stream = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_streams
    )
    return follow(combined_stream, dispatch_batch, checkpoint, interval)


def get_source_idle_flags(spark: SparkSession, checkpoint: str, tag: str) -> list[bool]:
    """Return one flag per source, in order, that is True if it had no unread input when batch `tag` was planned.

    This compares offsets because an empty batch is inconclusive: filters may have dropped all of its rows.
    """
    offsets_dir = Folder(spark, f"{checkpoint}/query/offsets")
    batch_id = int(tag.rpartition("/")[2])

    def read_source_offsets(target_batch_id: int) -> list[str]:
        _version, _metadata, *source_offsets = offsets_dir.read_text(
            str(target_batch_id)
        ).splitlines()
        return source_offsets

    current_offsets = read_source_offsets(batch_id)
    previous_offsets = (
        read_source_offsets(batch_id - 1)
        if batch_id
        else [_NO_OFFSET] * len(current_offsets)
    )
    return [
        current == previous
        for current, previous in zip(current_offsets, previous_offsets)
    ]


def register_run(spark: SparkSession, checkpoint: str) -> int:
    """Record a job run in `checkpoint` and return its 1-based number, so output can be traced to its run."""
    run_number = get_latest_run_number(spark, checkpoint) + 1
    Folder(spark, f"{checkpoint}/runs").write_text(
        f"{run_number:09d}.started", spark.sparkContext.applicationId
    )
    return run_number


def get_latest_run_number(spark: SparkSession, checkpoint: str) -> int:
    """Return the job's latest run number, or 0 if no run has been registered."""
    return int(
        (Folder(spark, f"{checkpoint}/runs").last("*.started") or "0").removesuffix(
            ".started"
        )
    )

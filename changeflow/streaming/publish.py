"""Streaming writers for message feeds and keyed tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from changeflow.concurrency import run_in_parallel
from changeflow.functions.rows import drop_change_metadata
from changeflow.operators.decode import deduplicate_by_seq
from changeflow.operators.skew import HotKeys, salted_join
from changeflow.sinks.keyed_table import KeyedTable
from changeflow.sinks.targets import Sink
from changeflow.storage import materialize
from changeflow.streaming.batches import follow, start_multi_stream_query


def write_append(
    changes: DataFrame,
    to_records: Callable[[DataFrame], DataFrame],
    target: Sink,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Convert each batch of changes to unkeyed records with `to_records` and append them at least once."""

    def publish_batch(tag: str, batch: DataFrame) -> None:
        target.publish(to_records(batch), tag)

    return start_multi_stream_query(
        {"batch": changes}, publish_batch, checkpoint, interval
    )


def write_upsert(
    records: DataFrame, target: Sink, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Publish upsert records that arrive in log order, with at-least-once delivery and per-key ordering."""
    return follow(
        records,
        lambda batch, tag: target.publish(deduplicate_by_seq(batch, "msg_key"), tag),
        checkpoint,
        interval,
    )


def write_newer_upserts(
    records: DataFrame, target: Sink, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Publish upsert records that may arrive out of order, dropping stale records for each key.

    Consumers keep the last record per key, so a late or redelivered record would overwrite a newer row
    with an older one. To prevent this, the checkpoint tracks the highest published `seq` for each key.
    """
    spark = records.sparkSession
    published_seqs = KeyedTable(spark, f"{checkpoint}/published", ["msg_key"])

    def publish_batch(raw_batch: DataFrame, tag: str) -> None:
        newer_records = batch = materialize(deduplicate_by_seq(raw_batch, "msg_key"))
        if published_seqs.exists(before=tag):
            high_water_marks = published_seqs.fold(
                published_seqs.stored_changes(of=batch, before=tag)
            ).withColumnRenamed("seq", "_mark")
            joined_df = salted_join(
                batch, high_water_marks, HotKeys.measure(batch, ["msg_key"]), ["seq"]
            )
            newer_records = joined_df.where(
                col("_mark").isNull() | (col("seq") > col("_mark"))
            ).select(batch.columns)
        run_in_parallel(
            spark,
            partial(target.publish, newer_records, tag),
            partial(published_seqs.merge, batch.select("msg_key", "seq"), tag),
        )

    return follow(records, publish_batch, checkpoint, interval)


def maintain_state(
    changes: DataFrame, table: KeyedTable, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Merge a change stream into a keyed table. Changes may arrive out of order, and state never expires."""
    return follow(drop_change_metadata(changes), table.merge, checkpoint, interval)

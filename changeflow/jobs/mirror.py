"""Mirror job: keep a queryable copy of a captured table up to date."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from changeflow.functions.rows import drop_change_metadata
from changeflow.operators.changelog import to_keyed_changes
from changeflow.operators.decode import decode_dimension
from changeflow.sinks.keyed_table import KeyedTable
from changeflow.sources.captured import CapturedTable
from changeflow.streaming.publish import maintain_state


def stream_to_table(
    spark: SparkSession,
    source: CapturedTable,
    table: KeyedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Initialize `table` from the source snapshot, then merge in log changes, which may arrive out of order.

    A raw feed is decoded like a dimension in the enrichment job, with defaults applied. A typed log is
    read as in the replication job.
    """
    if not table.exists():
        table.start_from(
            drop_change_metadata(
                source.snapshot_changes(spark, with_defaults=not source.typed)
            )
        )
    records = source.records(spark, streaming=True)
    spec = source.spec
    changes = (
        to_keyed_changes(records, spec.keys)
        if source.typed
        else decode_dimension(records, spec)
    )
    return maintain_state(changes, table, checkpoint, interval)

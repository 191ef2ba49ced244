"""Jobs that consume the published feeds."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from changeflow.operators.records import from_append_records, from_upsert_records
from changeflow.sinks.keyed_table import KeyedTable
from changeflow.sources.logs import LogSource
from changeflow.spec import TableSpec
from changeflow.storage import VersionedTable
from changeflow.streaming.publish import maintain_state

_APPEND_SCHEMA = StructType().add("message", "string")
_UPSERT_SCHEMA = (
    StructType().add("seq", "long").add("msg_key", "string").add("msg_value", "string")
)


def load_messages(
    spark: SparkSession,
    feed: LogSource,
    schema: StructType,
    table: VersionedTable,
    columns: list[Column | str],
) -> None:
    """Parse an append feed's messages with `schema` and overwrite `table` with the selected `columns`.

    Identical messages are not deduplicated, since a redelivery is indistinguishable from a separate fact.
    """
    table.replace(
        from_append_records(feed.replay_log(spark, _APPEND_SCHEMA), schema).select(
            columns
        )
    )


def follow_replica(
    spark: SparkSession,
    feed: LogSource,
    spec: TableSpec,
    replica: KeyedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a typed replica of a table from its upsert feed. Records may arrive out of order."""
    records_df = feed.replay_log(spark, _UPSERT_SCHEMA, streaming=True)
    return maintain_state(
        from_upsert_records(records_df, spec), replica, checkpoint, interval
    )

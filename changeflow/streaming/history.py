"""An SCD Type 2 history table that supports late-arriving changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit
from pyspark.sql.streaming import StreamingQuery

from changeflow.functions.rows import drop_change_metadata
from changeflow.operators.history import close_validity_ranges
from changeflow.operators.skew import HotKeys, salted_join
from changeflow.sinks.keyed_table import KeyedTable
from changeflow.storage import materialize
from changeflow.streaming.batches import follow


class HistoryTable:
    """Stores every upsert to a table, valid from its `seq` until the next change to the same key.

    Deletes are also stored because they may close the validity range of a late-arriving upsert.
    Ranges can only shrink, so the shortest stored version of a range takes precedence and batches
    can arrive in any order.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self._keys = list(keys)
        shortest_range_order = [
            col("valid_to_seq").isNotNull(),
            bitwise_not("valid_to_seq"),
        ]
        self._ranges = KeyedTable(
            spark, path, [*keys, "seq"], order=shortest_range_order, looked_up_by=keys
        )

    def follow(
        self, changes: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that merges keyed changes into the history."""
        return follow(drop_change_metadata(changes), self.merge, checkpoint, interval)

    def merge(self, changes: DataFrame, tag: str | None = None) -> None:
        """Merge a batch of changes, recomputing only ranges that extend past each key's earliest new change."""
        changes = materialize(changes)
        candidates = changes.withColumn("_known_end", lit(None).cast("bigint"))
        if self._ranges.exists(before=tag):
            candidates = candidates.unionByName(
                materialize(self._affected_ranges(changes, tag))
            )
        deduplicated_df = candidates.groupBy(changes.columns).agg(
            F.min("_known_end").alias("_known_end")
        )
        needs_upsert = col("_known_end").isNull() | (
            col("valid_to_seq") < col("_known_end")
        )
        updated_ranges = close_validity_ranges(
            deduplicated_df, self._keys, like=candidates
        ).where(needs_upsert)
        self._ranges.merge(updated_ranges.drop("_known_end"), tag)

    def read(self) -> DataFrame:
        """Return the upserts with `valid_from_seq`, `valid_to_seq` (exclusive) and `ended_by`."""
        upserts = self._ranges.read().where(~col("is_delete")).drop("is_delete")
        leading_columns = [*self._keys, "seq", "valid_to_seq", "ended_by"]
        return upserts.select(
            *leading_columns, *upserts.drop(*leading_columns).columns
        ).withColumnRenamed("seq", "valid_from_seq")

    def _affected_ranges(self, changes: DataFrame, tag: str | None) -> DataFrame:
        # Superseded versions need no deduplication: the correct range end takes precedence over any computed for them.
        valid_to = col("valid_to_seq")
        min_seq = changes.agg(F.min("seq")).first()[0]
        stored_ranges = materialize(
            self._ranges.stored_changes(of=changes, before=tag).where(
                valid_to.isNull() | (valid_to > min_seq)
            )
        )
        min_seq_by_key = changes.groupBy(self._keys).agg(
            F.min("seq").alias("_earliest")
        )
        matched_ranges = salted_join(
            stored_ranges,
            min_seq_by_key,
            HotKeys.measure(stored_ranges, self._keys),
            ["seq"],
            "inner",
        )
        affected_ranges = matched_ranges.where(
            valid_to.isNull() | (valid_to > col("_earliest"))
        )
        return affected_ranges.select(*changes.columns, valid_to.alias("_known_end"))

"""Incrementally maintained change counts per feed, hour and operation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow.functions.rows import union_with_label
from changeflow.functions.times import utc_date
from changeflow.operators.decode import deduplicate_by_seq
from changeflow.operators.traffic import OP_COUNT_COLUMNS, compute_hourly_volume
from changeflow.sinks.day_folders import DatePartitionedTable
from changeflow.sinks.keyed_table import KeyedTable
from changeflow.storage import materialize
from changeflow.streaming.batches import follow


class VolumeCounts:
    """Maintains hourly counts, counting each change exactly once no matter how late it or a duplicate arrives."""

    def __init__(self, spark: SparkSession, path: str):
        # Counts increase monotonically, so the row with the highest counts for an hour is the latest.
        self._counts = KeyedTable(
            spark, f"{path}/counts", ["feed", "hour_start"], order=OP_COUNT_COLUMNS
        )
        self._counted = DatePartitionedTable(
            spark, f"{path}/counted", identity=["feed", "seq"]
        )

    def follow(
        self,
        feeds: Mapping[str, DataFrame],
        checkpoint: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query that counts changes per feed. Feeds must have `seq`, `op`, `committed_at` and `arrived_at`."""
        projected_feeds = {
            name: feed.select("seq", "op", "committed_at", "arrived_at")
            for name, feed in feeds.items()
        }
        changes = union_with_label(projected_feeds, "feed").withColumn(
            "arrival_date", utc_date("arrived_at")
        )
        return follow(changes, self._count, checkpoint, interval)

    def read(self) -> DataFrame:
        """Return one row of counts for each feed and hour with at least one change."""
        return self._counts.read()

    def _count(self, batch: DataFrame, tag: str) -> None:
        new_changes = self._counted.unseen(
            materialize(deduplicate_by_seq(batch, "feed"))
        )
        counts = compute_hourly_volume(new_changes, ["feed"])
        if self._counts.exists(before=tag):
            previous_counts = self._counts.fold(
                self._counts.stored_changes(of=counts, before=tag)
            )
            sum_exprs = [F.sum(name).alias(name) for name in OP_COUNT_COLUMNS]
            counts = (
                counts.unionByName(previous_counts)
                .groupBy(self._counts.keys)
                .agg(*sum_exprs)
            )
        # Write the counts first: a replayed batch then skips the merge by its tag and only marks its changes as counted.
        self._counts.merge(counts, tag)
        self._counted.insert(new_changes.select("feed", "seq", "arrival_date"))

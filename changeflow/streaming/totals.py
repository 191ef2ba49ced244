"""Incrementally maintained per-group aggregates over a change stream."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    every,
    explode,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from changeflow.concurrency import run_in_parallel
from changeflow.operators.decode import drop_null_keys
from changeflow.operators.totals import sum_or_zero
from changeflow.sinks.keyed_table import KeyedTable
from changeflow.storage import materialize
from changeflow.streaming.batches import start_multi_stream_query


class RunningTotals:
    """Maintains the row count, the sum of `amount` and the maximum `time` of the current rows per `group`.

    Before-images are not trusted. Instead, the latest accepted change is stored for each key, and a newer
    change retracts its contribution. Counts and sums therefore only need the keys in the batch. A maximum
    cannot be retracted, so a group is rescanned, but only when the row holding its maximum is retracted.
    Row times are also stored by group to support this rescan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        group: str,
        amount: str,
        time: str,
    ):
        self._spark = spark
        self._keys = list(keys)
        self._group = group
        self._measured = [
            col(amount).cast("bigint").alias("_amount"),
            col(time).alias("_time"),
        ]
        self._facts = KeyedTable(spark, f"{path}/facts", keys)
        self._members = list(dict.fromkeys([group, *keys]))
        self._times = KeyedTable(
            spark, f"{path}/times", self._members, looked_up_by=[group]
        )
        self._totals = KeyedTable(spark, f"{path}/totals", [group], order=["revision"])

    def start_from(self, snapshot: DataFrame) -> None:
        """Initialize the totals from a snapshot's change records. Existing totals are left unchanged."""
        facts = self._narrow(snapshot)
        totals = facts.groupBy(self._group).agg(
            count("*").alias("row_count"),
            sum_or_zero("_amount").alias("total"),
            F.max("_time").alias("last_time"),
            lit(0).cast("bigint").alias("revision"),
        )
        run_in_parallel(
            self._spark,
            partial(self._facts.start_from, facts),
            partial(self._times.start_from, facts.drop("_amount")),
            partial(self._totals.start_from, totals),
        )

    def follow(
        self, changes: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that updates initialized totals. Changes may arrive out of order."""
        return start_multi_stream_query(
            {"changes": self._narrow(changes)}, self._merge, checkpoint, interval
        )

    def read(self) -> DataFrame:
        """Return the totals for non-empty groups."""
        return self._totals.read().where(col("row_count") > 0).drop("revision")

    def _narrow(self, changes: DataFrame) -> DataFrame:
        return drop_null_keys(changes, self._members).select(
            "seq", "is_delete", *self._members, *self._measured
        )

    def _merge(self, tag: str, changes: DataFrame) -> None:
        deltas = materialize(self._signed_rows(changes, tag))
        sign = col("_sign")
        # A row that is deleted or moves to another group gets a tombstone in its previous group.
        time_updates = deltas.groupBy("seq", *self._members).agg(
            every(sign < 0).alias("is_delete"),
            F.max(when(sign > 0, col("_time"))).alias("_time"),
        )
        totals = materialize(self._moved_totals(deltas, tag))
        if not (
            stale_groups := totals.where("_lost_latest").select(self._group)
        ).isEmpty():
            last_time = when(col("_lost_latest"), col("_time")).otherwise(
                col("last_time")
            )
            totals = totals.join(
                self._last_times(stale_groups, time_updates, tag), self._group, "left"
            )
            totals = totals.withColumn("last_time", last_time).drop("_time")
        run_in_parallel(
            self._spark,
            partial(self._totals.merge, totals.drop("_lost_latest"), tag),
            partial(self._times.merge, time_updates, tag, fold_first=False),
            partial(self._facts.merge, changes, tag),
        )

    def _signed_rows(self, changes: DataFrame, tag: str) -> DataFrame:
        """Return the additions (`_sign` 1) and retractions (`_sign` -1) for the batch's accepted changes."""
        row = when(~col("is_delete"), struct(*self._members, "_amount", "_time"))
        stored_facts = self._facts.fold(
            self._facts.stored_changes(of=changes, before=tag)
        )
        previous_df = stored_facts.select(
            *self._keys, col("seq").alias("_old_seq"), row.alias("_old")
        )
        joined_df = self._facts.fold(changes).join(previous_df, self._keys, "left")
        accepted_df = joined_df.where(
            col("_old_seq").isNull() | (col("seq") > col("_old_seq"))
        )
        signed_row = explode(create_map(lit(-1), "_old", lit(1), row)).alias(
            "_sign", "_row"
        )
        return (
            accepted_df.select("seq", signed_row)
            .where(col("_row").isNotNull())
            .select("seq", "_sign", "_row.*")
        )

    def _moved_totals(self, deltas: DataFrame, tag: str) -> DataFrame:
        """Return the next revision of the affected totals. `last_time` may be too high where `_lost_latest` is true."""
        sign, time = col("_sign"), col("_time")
        group_deltas = deltas.groupBy(self._group).agg(
            F.sum(sign).alias("count_change"),
            sum_or_zero(sign * col("_amount")).alias("total_change"),
            F.max(when(sign > 0, time)).alias("added_time"),
            F.max(when(sign < 0, time)).alias("removed_time"),
        )
        previous_totals = self._totals.fold(
            self._totals.stored_changes(of=deltas, before=tag)
        )
        removed_time = col("removed_time")
        added_time = col("added_time")
        return group_deltas.join(previous_totals, self._group, "left").select(
            self._group,
            (zeroifnull("row_count") + col("count_change")).alias("row_count"),
            (zeroifnull("total") + col("total_change")).alias("total"),
            greatest("last_time", added_time).alias("last_time"),
            (zeroifnull("revision") + 1).alias("revision"),
            (
                (removed_time >= col("last_time"))
                & (added_time.isNull() | (added_time < removed_time))
            ).alias("_lost_latest"),
        )

    def _last_times(
        self, groups: DataFrame, time_updates: DataFrame, tag: str
    ) -> DataFrame:
        """Recompute the maximum time for each of `groups` after applying the batch."""
        current_times = self._times.fold(
            self._times.stored_changes(of=groups, before=tag).unionByName(time_updates)
        )
        return (
            current_times.where(~col("is_delete"))
            .groupBy(self._group)
            .agg(F.max("_time").alias("_time"))
        )

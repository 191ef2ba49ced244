"""Streaming enrichment of facts with a dimension change stream."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial
from itertools import compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from changeflow.concurrency import run_in_parallel
from changeflow.functions.rows import (
    drop_change_metadata,
    get_order_position,
    union_with_label,
)
from changeflow.operators.decode import deduplicate_by_seq
from changeflow.operators.enrich import (
    enrich_as_of,
    enrich_with_wait,
    select_foreign_keys,
)
from changeflow.sinks.keyed_table import KeyedTable
from changeflow.spec import Link
from changeflow.storage import VersionedTable, materialize, scratch_scope
from changeflow.streaming.batches import start_multi_stream_query, get_source_idle_flags

# Called with the enriched facts and their batch tag.
EmitCallback = Callable[[DataFrame, str | None], None]


class StreamingLookup:
    """Enriches each fact in the micro-batch it arrives in, without updating it later.

    A fact is joined to the dimension state from all previous batches, plus changes in its own batch at
    or before its position when ordered by `by`. If both streams come from a single log in that order,
    the result matches `enrich_as_of` regardless of batch boundaries. Separate logs can race; use
    `BufferedLookup` to align them. Dimension state is stored in the checkpoint and never expires.
    """

    def __init__(
        self,
        spark: SparkSession,
        link: Link,
        emit: EmitCallback,
        checkpoint: str,
        by: str = "seq",
    ):
        self.checkpoint = checkpoint
        self.dimension = KeyedTable(spark, f"{checkpoint}/dimension", link.on)
        self._spark = spark
        self._link = link
        self._emit = emit
        self.by = by

    def process(self, tag: str, facts: DataFrame, dim_changes: DataFrame) -> None:
        """Process one micro-batch."""
        enriched_df = enrich_as_of(
            facts, dim_changes, self._link, by=self.by, known=self._known(facts, tag)
        )
        run_in_parallel(
            self._spark,
            partial(self._emit, enriched_df, tag),
            partial(self.dimension.merge, drop_change_metadata(dim_changes), tag),
        )

    def release_all(self) -> None:
        """Flush all buffered facts. This is a no-op because this lookup does not buffer."""

    def _known(self, facts: DataFrame, tag: str | None) -> DataFrame | None:
        if not self.dimension.exists(before=tag):
            return None
        return self.dimension.stored_changes(
            of=select_foreign_keys(facts, self._link), before=tag
        )


class BufferedLookup(StreamingLookup):
    """Buffers facts until their lookup result is final.

    Each stream must arrive in ascending `by` order, but they can advance at different rates. Only rows
    before the watermark, the position of the slower stream, are emitted or applied. The rest are
    buffered in the checkpoint, so the result does not depend on batch sizes or on which stream is ahead.

    Args:
        patience: How long an unmatched fact waits for its dimension row, as in `enrich_with_wait`.
        max_lead: How far, in `seq` or in microseconds, one stream may run ahead of an idle stream (one
            with no unread input). If unset, an idle stream blocks the other until `release_all`. The
            lookup always waits for a stream that still has a backlog.
    """

    def __init__(
        self,
        spark: SparkSession,
        link: Link,
        emit: EmitCallback,
        checkpoint: str,
        by: str = "seq",
        patience: timedelta | None = None,
        max_lead: int | None = None,
    ):
        if patience is not None and by != "arrived_at":
            raise ValueError(
                "waiting is measured in time, so it needs the order of arrival"
            )
        super().__init__(spark, link, emit, checkpoint, by)
        self._patience = patience
        self._max_lead = max_lead
        self._held_facts = VersionedTable(
            spark, f"{checkpoint}/held_facts", hide_replaced=False
        )
        self._held_changes = VersionedTable(
            spark, f"{checkpoint}/held_changes", hide_replaced=False
        )

    def process(self, tag: str, facts: DataFrame, dim_changes: DataFrame) -> None:
        """Process one micro-batch together with the rows buffered by previous batches."""
        if self._held_facts.exists(before=tag):
            facts = _union_buffered_facts(facts, self._held_facts.read(before=tag))
            dim_changes = dim_changes.unionByName(self._held_changes.read(before=tag))
        watermark = lit(self._frontier(facts, dim_changes, tag)).cast("bigint")
        is_final = (get_order_position(self.by) < watermark).eqNullSafe(True)
        if self._patience is None:
            ready_df = self._enrich(facts.where(is_final), dim_changes, tag)
            pending_df = facts.where(~is_final)
        else:
            enriched_df = materialize(self._enrich(facts, dim_changes, tag))
            is_ready = (unix_micros("released_at") < watermark).eqNullSafe(True)
            ready_df = enriched_df.where(is_ready)
            pending_df = enriched_df.where(~is_ready).select(facts.columns)
        run_in_parallel(
            self._spark,
            partial(self._emit, ready_df, tag),
            partial(self._held_facts.replace, pending_df, tag),
            partial(
                self.dimension.merge,
                drop_change_metadata(dim_changes.where(is_final)),
                tag,
            ),
            partial(self._held_changes.replace, dim_changes.where(~is_final), tag),
        )

    def release_all(self) -> None:
        """Flush all buffered facts with at-least-once delivery. Call after input ends and the stream catches up."""
        if not self._held_facts.exists():
            return
        facts = self._held_facts.read()
        if not facts.isEmpty():
            with scratch_scope(self._spark):
                self._emit(self._enrich(facts, self._held_changes.read(), None), None)
            self._held_facts.replace(facts.limit(0))

    def _enrich(
        self, facts: DataFrame, dim_changes: DataFrame, tag: str | None
    ) -> DataFrame:
        dim_state = self._known(facts, tag)
        if self._patience is None:
            return enrich_as_of(
                facts, dim_changes, self._link, by=self.by, known=dim_state
            )
        return enrich_with_wait(
            facts, dim_changes, self._link, self._patience, dim_state
        )

    def _frontier(
        self, facts: DataFrame, dim_changes: DataFrame, tag: str
    ) -> int | None:
        # A stream's latest row is never before the watermark, so it always remains in the buffer.
        position = get_order_position(self.by).alias("at")
        sides = {
            "facts": facts.select(position),
            "changes": dim_changes.select(position),
        }
        max_positions = dict(
            union_with_label(sides, "side").groupBy("side").agg(F.max("at")).collect()
        )
        if max_positions and self._max_lead is not None:
            lower_bound = max(max_positions.values()) - self._max_lead
            idle_flags = get_source_idle_flags(self._spark, self.checkpoint, tag)
            if len(idle_flags) != len(sides):
                raise ValueError("max_lead needs exactly one source for each stream")
            max_positions |= {
                side: max(max_positions.get(side, lower_bound), lower_bound)
                for side in compress(sides, idle_flags)
            }
        return min(max_positions.values()) if len(max_positions) == len(sides) else None


def enrich_stream(
    facts: DataFrame,
    dim_changes: DataFrame,
    lookup: StreamingLookup,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that runs two decoded change streams through `lookup`, using the lookup's checkpoint."""
    return start_multi_stream_query(
        {"facts": facts, "dim_changes": dim_changes},
        lookup.process,
        lookup.checkpoint,
        interval,
    )


def _union_buffered_facts(facts: DataFrame, buffered_facts: DataFrame) -> DataFrame:
    return (
        facts
        if buffered_facts.isEmpty()
        else materialize(deduplicate_by_seq(buffered_facts.unionByName(facts)))
    )

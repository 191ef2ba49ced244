"""An incrementally maintained materialized view that joins a fact table to a dimension."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from changeflow.concurrency import run_in_parallel
from changeflow.functions.rows import drop_change_metadata
from changeflow.operators.decode import drop_null_keys
from changeflow.operators.enrich import enrich_current, select_foreign_keys
from changeflow.sinks.keyed_table import KeyedTable
from changeflow.spec import Link
from changeflow.storage import materialize
from changeflow.streaming.batches import start_multi_stream_query

# Above this fraction of updated rows, merge-on-read would force every reader to shuffle the whole view.
_MAX_UPDATED_FRACTION = 0.25


class EnrichedView:
    """A materialized join of current facts and dimension rows, updated when either side changes.

    Each batch writes only the affected rows: incoming facts joined to the stored dimension, and stored
    facts joined to incoming dimension changes. A stored row is superseded by a newer fact version or,
    for the same fact version, by a newer dimension row, so changes may arrive out of order.
    Facts are stored by foreign key, so only those that reference changed dimension rows are read.

    A batch that affects more than a quarter of the rows, such as a catch-up batch, triggers a full
    refresh instead. This leaves no superseded rows and avoids shuffling the wide joined rows.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], link: Link):
        self._spark = spark
        self._link = link
        self._facts = KeyedTable(
            spark, f"{path}/facts", keys, looked_up_by=link.foreign_keys
        )
        self._dimension = KeyedTable(spark, f"{path}/dimension", link.on)
        self._joined = KeyedTable(
            spark, f"{path}/joined", keys, order=["seq", "dim_seq"], for_lookups=False
        )
        self._counted_facts = 0

    def start_from(self, facts: DataFrame, dimension: DataFrame) -> None:
        """Initialize the view from the change records of two snapshots. An existing view is left unchanged."""
        if self._joined.exists():
            return
        facts = drop_change_metadata(facts)
        dimension = drop_change_metadata(dimension)
        run_in_parallel(
            self._spark,
            partial(self._facts.start_from, facts),
            partial(self._dimension.start_from, dimension),
        )
        self._joined.start_from(enrich_current(facts, dimension, self._link))

    def follow(
        self,
        facts: DataFrame,
        dim_changes: DataFrame,
        checkpoint: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query that updates an initialized view from both change streams, ignoring facts with null keys."""
        keyed_facts = drop_null_keys(facts, self._facts.keys)
        streams = {
            "facts": drop_change_metadata(keyed_facts),
            "dim_changes": drop_change_metadata(dim_changes),
        }
        return start_multi_stream_query(streams, self._merge, checkpoint, interval)

    def read(self) -> DataFrame:
        """Return the current facts with `dim_hit` and their nested dimension row."""
        return self._joined.rows()

    def _merge(self, tag: str, facts: DataFrame, dim_changes: DataFrame) -> None:
        changed_keys = dim_changes.select(*self._link.on).toDF(*self._link.foreign_keys)
        stored_facts = self._facts.stored_changes(of=changed_keys, before=tag).where(
            ~col("is_delete")
        )
        if self._is_large(facts.unionByName(stored_facts).count(), tag):
            self._rejoin(tag, facts, dim_changes)
        else:
            self._revise(tag, facts, dim_changes, materialize(stored_facts))

    def _is_large(self, affected_count: int, tag: str) -> bool:
        # Counting gets slower as the view grows, so skip it if the batch is small relative to the cached count.
        if affected_count > _MAX_UPDATED_FRACTION * self._counted_facts:
            self._counted_facts = self._facts.stored_changes(before=tag).count()
        return affected_count > _MAX_UPDATED_FRACTION * self._counted_facts

    def _rejoin(self, tag: str, facts: DataFrame, dim_changes: DataFrame) -> None:
        run_in_parallel(
            self._spark,
            partial(self._facts.merge, facts, tag),
            partial(self._dimension.merge, dim_changes, tag),
        )
        fact_versions = self._facts.stored_changes()
        self._joined.replace(
            enrich_current(
                self._facts.read(),
                self._dimension.read(),
                self._link,
                like=fact_versions,
            ),
            tag,
        )

    def _revise(
        self,
        tag: str,
        facts: DataFrame,
        dim_changes: DataFrame,
        stored_facts: DataFrame,
    ) -> None:
        dim_state = self._dimension.stored_changes(
            of=select_foreign_keys(facts, self._link), before=tag
        )
        current_dim = self._dimension.fold(dim_changes.unionByName(dim_state))
        enriched_df = enrich_current(
            self._facts.fold(facts), current_dim, self._link, like=facts
        )
        view_updates = enriched_df.unionByName(
            enrich_current(stored_facts, self._dimension.fold(dim_changes), self._link)
        )
        run_in_parallel(
            self._spark,
            partial(self._joined.merge, view_updates, tag, fold_first=False),
            partial(self._facts.merge, facts, tag),
            partial(self._dimension.merge, dim_changes, tag),
        )

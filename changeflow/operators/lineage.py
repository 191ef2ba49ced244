"""Resolve chains of primary key changes of any length."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, struct, when

from changeflow.functions.envelope import DELETE
from changeflow.operators.changelog import is_key_change
from changeflow.operators.decode import deduplicate_by_seq
from changeflow.operators.skew import HotKeys, salted_join
from changeflow.operators.timeline import Timeline, first_after
from changeflow.storage import materialize


def resolve_key_lineage(log: DataFrame, key: str) -> DataFrame:
    """Resolve every key change in a typed log to the row's final ID.

    A chain continues with the next key change of its new ID, and ends at a delete of that ID or at
    the end of the log. IDs may be reused. Returns `seq`, `old_id`, `new_id`, `final_id`, the number of
    `hops` and whether the row `is_deleted`.

    Chains are resolved by pointer jumping: each iteration doubles the distance covered, so the number
    of iterations is logarithmic in the length of the longest chain. Only unresolved chains are rewritten.
    """
    is_unresolved = col("next_seq").isNotNull()
    chains = materialize(_build_initial_chains(log, key))
    resolved_dfs = []
    while not (unresolved_chains := chains.where(is_unresolved)).isEmpty():
        all_chains = reduce(DataFrame.unionByName, resolved_dfs, chains)
        resolved_dfs.append(chains.where(~is_unresolved))
        chains = materialize(_extend_chains(unresolved_chains, all_chains))
    resolved_chains = reduce(DataFrame.unionByName, resolved_dfs, chains)
    return resolved_chains.select(
        "seq", "old_id", "new_id", "final_id", "hops", "is_deleted"
    )


def _build_initial_chains(log: DataFrame, key: str) -> DataFrame:
    """Build a one-hop chain for each key change, with `next_seq` pointing to the next change in the chain."""
    old_id = col("before_row")[key]
    new_id = col("after_row")[key]
    key_changed = is_key_change([key])
    events = log.where(key_changed | ((col("op") == DELETE) & old_id.isNotNull()))
    events = events.select(
        "seq", old_id.alias("old_id"), when(key_changed, new_id).alias("new_id")
    )

    def explode_ids(df: DataFrame) -> DataFrame:
        return df.withColumn("_id", explode(array("old_id", "new_id"))).where(
            col("_id").isNotNull()
        )

    is_old_id = col("_id") == col("old_id")
    outgoing_event = when(
        is_old_id, struct("seq", col("new_id").isNull().alias("is_delete"))
    )
    timeline = Timeline.of(
        explode_ids(deduplicate_by_seq(events)), ["_id"], like=explode_ids(events)
    )
    return (
        timeline.scan(_next=first_after(outgoing_event))
        .rows.where(~is_old_id)
        .select(
            "seq",
            "old_id",
            "new_id",
            col("new_id").alias("final_id"),
            lit(1).cast("bigint").alias("hops"),
            col("_next.is_delete").eqNullSafe(True).alias("is_deleted"),
            when(~col("_next.is_delete"), col("_next.seq")).alias("next_seq"),
        )
    )


def _extend_chains(unresolved_chains: DataFrame, all_chains: DataFrame) -> DataFrame:
    """Extend each unresolved chain with the chain that its `next_seq` points to."""
    next_chain = struct("final_id", "hops", "is_deleted", "next_seq").alias("rest")
    lookup_df = all_chains.select(col("seq").alias("next_seq"), next_chain)
    return salted_join(
        unresolved_chains,
        lookup_df,
        HotKeys.measure(unresolved_chains, ["next_seq"]),
        ["seq"],
    ).select(
        "seq",
        "old_id",
        "new_id",
        "rest.final_id",
        (col("hops") + col("rest.hops")).alias("hops"),
        "rest.is_deleted",
        "rest.next_seq",
    )

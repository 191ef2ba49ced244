"""Sums over fact rows that can be updated or deleted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from changeflow.functions.rows import union_with_label
from changeflow.operators.decode import drop_null_keys
from changeflow.operators.state import get_latest_state


def sum_or_zero(amount: Column | str) -> Column:
    """Sum `amount` with nulls treated as 0, so an all-null group returns 0 rather than null."""
    return F.sum(coalesce(amount, lit(0)))


def compute_overcount(
    changes: DataFrame, keys: Sequence[str], by: Sequence[str], amount_column: str
) -> DataFrame:
    """Compute how much the sum over all changes exceeds the sum over the current rows, per group.

    An append feed emits updates and deletes as new facts, so its consumers sum over all changes.
    """
    changes = changes.select(
        "seq", "is_delete", *dict.fromkeys([*keys, *by, amount_column])
    )
    current = get_latest_state(drop_null_keys(changes, keys), keys)
    sides = {
        "appended": changes.select(*by, amount_column),
        "current": current.select(*by, amount_column),
    }
    aggregates = []
    for side in sides:
        matches_side = col("_side") == side
        aggregates.append(count_if(matches_side).alias(f"{side}_count"))
        aggregates.append(
            sum_or_zero(when(matches_side, col(amount_column))).alias(f"{side}_total")
        )
    totals = union_with_label(sides, "_side").groupBy(*by).agg(*aggregates)
    return totals.withColumn("overcount", col("appended_total") - col("current_total"))

"""Skew-resistant running aggregates over each key's ordered rows.

A window partitioned by key sends all of a key's rows to one task. A timeline instead splits each hot
key into consecutive slices and runs the window per slice. Each slice needs only one value from the
others, its carry, which comes from a small aggregate over the hot keys' slices. All other keys
have one slice each, so the data is still shuffled only once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from changeflow.functions.rows import any_of
from changeflow.operators.skew import HotKeys


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate over the non-null values preceding or following a row.

    Attributes:
        value: The expression to aggregate. Nulls are skipped.
        fold: The aggregate function to apply over the window.
        combine: Merges the result within a row's slice with the carry from slices earlier in scan order.
        backward: Whether rows are scanned in descending order.
        inclusive: Whether the current row is included.
        positional: Whether the aggregate takes the last value scanned, and so depends on row order.
    """

    value: Column
    fold: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    backward: bool = False
    inclusive: bool = False
    positional: bool = False

    def total(self, position: Column) -> Column:
        """Return an expression that aggregates a whole slice without sorting."""
        if not self.positional:
            return self.fold(self.value)
        return (min_by if self.backward else max_by)(
            self.value, when(self.value.isNotNull(), position)
        )

    def window(
        self, partition_by: Sequence[str], order_by: Sequence[str], inclusive: bool
    ) -> WindowSpec:
        """Build the window spec. The frame always grows, since Spark recomputes a shrinking frame for every row."""
        ordered = Window.partitionBy(*partition_by).orderBy(
            *map(desc if self.backward else asc, order_by)
        )
        return ordered.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def last_before(value: Column) -> RunningAggregate:
    """Return the last non-null value in a key's preceding rows."""
    return RunningAggregate(value, _last_non_null, coalesce, positional=True)


def first_after(value: Column) -> RunningAggregate:
    """Return the first non-null value in a key's following rows."""
    return RunningAggregate(
        value, _last_non_null, coalesce, backward=True, positional=True
    )


def running_max(value: Column) -> RunningAggregate:
    """Return the maximum value up to and including the current row."""
    return RunningAggregate(value, F.max, greatest, inclusive=True)


def max_after(value: Column) -> RunningAggregate:
    """Return the maximum value in a key's following rows."""
    return RunningAggregate(value, F.max, greatest, backward=True)


def min_after(value: Column) -> RunningAggregate:
    """Return the minimum value in a key's following rows."""
    return RunningAggregate(value, F.min, least, backward=True)


def running_count(condition: Column | None = None) -> RunningAggregate:
    """Count rows up to and including the current row, optionally only those matching `condition`."""
    increment = lit(1) if condition is None else when(condition, 1).otherwise(0)
    return RunningAggregate(
        increment, F.sum, lambda count, carry: count + zeroifnull(carry), inclusive=True
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Successive scans of one timeline share a single shuffle."""

    _rows: DataFrame
    _order: Sequence[str]
    _hot_keys: HotKeys

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str] = ("seq",),
        like: DataFrame | None = None,
    ) -> "Timeline":
        """Build a timeline of `df`, partitioned by non-null `keys` and sorted by non-null integer `order_by` columns.

        Hot keys are detected eagerly, in two narrow passes. If `df` is expensive to compute,
        materialize it first, or pass a cheaper DataFrame with a similar key distribution as `like`.
        """
        hot_keys = HotKeys.measure(df if like is None else like, keys, order_by)
        return cls(
            df.withColumn("_slice", hot_keys.slice_of(order_by)) if hot_keys else df,
            order_by,
            hot_keys,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows, including any columns added by scans."""
        return self._rows.drop("_slice")

    def where(self, condition: Column) -> "Timeline":
        """Filter the rows for subsequent scans."""
        return replace(self, _rows=self._rows.where(condition))

    def scan(self, **aggregates: RunningAggregate) -> "Timeline":
        """Add one column for each running aggregate."""
        keys = list(self._hot_keys.keys)
        partition_by = [*keys, "_slice"] if self._hot_keys else keys
        rows = self._rows.withColumns(
            {
                name: agg.fold(agg.value).over(
                    agg.window(partition_by, self._order, agg.inclusive)
                )
                for name, agg in aggregates.items()
            }
        )
        if self._hot_keys:
            carry_aggs = {f"_carry_{name}": agg for name, agg in aggregates.items()}
            combined = {
                name: agg.combine(col(name), col(f"_carry_{name}"))
                for name, agg in aggregates.items()
            }
            # Safe to broadcast: there is one carry per hot key slice, and HotKeys caps the number of slices.
            rows = rows.join(broadcast(self._carries(carry_aggs)), partition_by, "left")
            rows = rows.withColumns(combined).drop(*carry_aggs)
        return replace(self, _rows=rows)

    def _carries(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame:
        keys = self._hot_keys.keys
        position = struct(*self._order)
        has_value = any_of(agg.value.isNotNull() for agg in aggregates.values())
        totals = (
            self._rows.where(self._hot_keys.is_hot() & has_value)
            .groupBy(*keys, "_slice")
            .agg(
                struct(
                    *(
                        agg.total(position).alias(name)
                        for name, agg in aggregates.items()
                    )
                ).alias("_total")
            )
        )
        # Slices with no values still need a carry, so expand each total's row to cover adjacent empty slices.
        slice_window = Window.partitionBy(*keys).orderBy("_slice")
        first_slice = when(lag("_slice").over(slice_window).isNull(), 0).otherwise(
            col("_slice")
        )
        last_slice = (
            coalesce(lead("_slice").over(slice_window), self._hot_keys.slice_count())
            - 1
        )
        spans = totals.withColumn(
            "_span", sequence(first_slice, last_slice)
        ).withColumnRenamed("_slice", "_own")
        total = when(col("_slice") == col("_own"), col("_total"))
        carries = [
            agg.fold(total[name])
            .over(agg.window(keys, ["_slice"], inclusive=False))
            .alias(name)
            for name, agg in aggregates.items()
        ]
        return spans.withColumn("_slice", explode("_span")).select(
            *keys, "_slice", *carries
        )


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)

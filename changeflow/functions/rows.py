"""Helpers for rows and change DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from changeflow.spec import CHANGE_COLUMNS

# The columns by which changes can be ordered.
ORDER_COLUMNS = ("seq", "arrived_at")


def row_columns(changes_df: DataFrame) -> list[str]:
    """Return the data column names of a change DataFrame, excluding CDC metadata."""
    return [name for name in changes_df.columns if name not in CHANGE_COLUMNS]


def attribute_columns(changes_df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the names of the non-key data columns."""
    return [name for name in row_columns(changes_df) if name not in keys]


def drop_change_metadata(changes_df: DataFrame) -> DataFrame:
    """Drop all CDC metadata columns except `seq` and `is_delete`, which are needed to apply changes."""
    return changes_df.select("seq", "is_delete", *row_columns(changes_df))


def get_order_position(by: str) -> Column:
    """Return an integer sort key for changes: `seq` for log order, `arrived_at` for arrival order."""
    if by not in ORDER_COLUMNS:
        raise ValueError(f"changes are ordered by one of {ORDER_COLUMNS}, not by {by}")
    return col("seq") if by == "seq" else unix_micros("arrived_at")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def get_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    names = [when(condition, name) for name, condition in conditions.items()]
    return array_compact(array(*names).cast("array<string>"))


def changed_fields(old: Column, new: Column, names: Iterable[str]) -> Column:
    """Return the sorted names of the fields that differ between two structs, using null-safe equality."""
    return get_matching_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in sorted(names)}
    )


def union_with_label(
    dfs_by_name: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Union DataFrames with matching schemas, adding each one's name as the first column."""
    labelled_dfs = (
        df.select(lit(name).alias(label_column), "*")
        for name, df in dfs_by_name.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def computed_once(rows: DataFrame, *names: str) -> DataFrame:
    """Prevent downstream filters from recomputing the named columns.

    Predicate pushdown inlines a projected expression into the filter, which would reparse the
    payload for every reference. Filters on a generator's output are not pushed below it, so a
    single-row generator serves as an optimization barrier.
    """
    other_columns = [name for name in rows.columns if name not in names]
    return rows.select(*other_columns, inline(array(struct(*names))))

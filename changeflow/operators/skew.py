"""Hot key detection and salted joins for skewed data."""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    expr,
    from_json,
    get,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
    zip_with,
)

# Session config key for the minimum target number of rows per slice.
MIN_SLICE_ROWS_KEY = "spark.changeflow.minSliceRows"

_DEFAULT_MIN_SLICE_ROWS = 25_000
_SLICES_PER_PARTITION = 8
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class HotKeys:
    """Keys with far more rows than one task should process, each split into evenly sized slices.

    `cuts` maps a hot key's hash to its slice boundaries: the ascending positions where a new slice starts.
    Their total is capped at about `_MAX_SLICES`, regardless of data size. Boundaries come from a
    sample, but affect only partitioning, never the results.
    """

    keys: Sequence[str]
    cuts: Mapping[int, Sequence[Sequence[int]]]

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
    ) -> "HotKeys":
        """Detect hot keys by counting and sampling `df`, reading only `keys` and the integer `order_by` columns."""
        conf = df.sparkSession.conf
        num_slices = min(
            int(conf.get("spark.sql.shuffle.partitions")) * _SLICES_PER_PARTITION,
            _MAX_SLICES,
        )
        row_count = df.count()
        slice_rows = max(
            row_count / num_slices,
            int(conf.get(MIN_SLICE_ROWS_KEY, str(_DEFAULT_MIN_SLICE_ROWS))),
            1,
        )
        if row_count < 2 * slice_rows:
            return cls(keys, {})

        step = min(_SAMPLES_PER_SLICE, int(slice_rows))
        samples = defaultdict(list)
        for key, *position in (
            df.select(xxhash64(*keys), *order_by)
            .sample(step / slice_rows, seed=0)
            .collect()
        ):
            samples[key].append(position)
        hot_hashes = sorted(
            (key for key in samples if len(samples[key]) >= 2 * step),
            key=lambda k: -len(samples[k]),
        )
        return cls(keys, {key: sorted(samples[key])[step::step] for key in hot_hashes})

    def __bool__(self) -> bool:
        return bool(self.cuts)

    def is_hot(self) -> Column:
        """Return whether a row belongs to a hot key."""
        keys = ", ".join(f"`{key}`" for key in self.keys)
        hashes = ", ".join(f"{key}L" for key in self.cuts)
        return expr(f"xxhash64({keys}) IN ({hashes})")

    def slice_count(self) -> Column:
        """Return the number of slices for a row's key, which is 1 unless the key is hot."""
        counts = self._of_key(
            [len(boundaries) + 1 for boundaries in self.cuts.values()], "int"
        )
        return when(self.is_hot(), counts).otherwise(1)

    def slice_of(self, order_by: Sequence[str]) -> Column:
        """Return a row's zero-based slice index within its key. The index is non-decreasing in `order_by`."""
        strides = [
            1 << bit
            for bit in reversed(range(max(map(len, self.cuts.values())).bit_length()))
        ]

        def find_slice_index(boundaries: Column, position: Column) -> Column:
            # Binary search: advance by each stride, largest first, if that boundary is at or before the row.
            return aggregate(
                lit(strides),
                lit(0),
                lambda i, stride: when(
                    get(boundaries, i + stride - 1) <= position, i + stride
                ).otherwise(i),
            )

        key_bounds = self._of_key(list(self.cuts.values()), "array<array<bigint>>")
        # Pass both as lambda arguments so they are evaluated once per row instead of once per stride.
        index = zip_with(
            array(key_bounds),
            array(array(*order_by).cast("array<bigint>")),
            find_slice_index,
        )[0]
        return when(self.is_hot(), index).otherwise(0)

    def _of_key(self, values: list, value_type: str) -> Column:
        by_hash = map_from_arrays(
            _array_literal(list(self.cuts), "bigint"),
            _array_literal(values, value_type),
        )
        return by_hash[xxhash64(*self.keys)]


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    hot_keys: HotKeys,
    salt_columns: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Join `df` to a `lookup` with one row per key, on the key columns of `hot_keys`.

    Hot key rows are salted with a hash of `salt_columns` (all columns by default), and only their
    lookup rows are replicated. The salt is deterministic, so task retries partition rows the same way.
    """
    join_keys = list(hot_keys.keys)
    # Hot keys are identified by hash, which differs between an int and a bigint of the same value.
    lookup = lookup.withColumns(
        {key: col(key).try_cast(df.schema[key].dataType) for key in join_keys}
    )
    if not hot_keys:
        return df.join(lookup, join_keys, how)
    num_slices = hot_keys.slice_count().cast("bigint")
    salted = df.withColumn(
        "_salt", pmod(xxhash64(*(salt_columns or df.columns)), num_slices)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_slices - 1))
    )
    return salted.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


def _array_literal(values: list, element_type: str) -> Column:
    # This is constant-folded to one literal; `lit` would build an expression for each of thousands of elements.
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")

"""Column expression helpers for operators implemented purely in Spark SQL."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    flatten,
    from_json,
    greatest,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

_SCAN_CHUNK_SIZE = 256


def nested_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a single literal, avoiding the per-element expressions that `lit` builds."""
    return from_json(lit(json.dumps(value)), data_type)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it repeatedly or in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers. `combine` must be associative with identity 0.

    Appending to an array copies it, so a plain fold is quadratic. This scans short chunks instead,
    initializing each with the aggregate of the preceding chunks.
    """
    zero = lit(0).cast("bigint")

    def scan(items: Column, initial: Column) -> Column:
        return aggregate(
            items,
            array(initial),
            lambda acc, item: array_append(acc, combine(element_at(acc, -1), item)),
        )

    def split_into_chunks(items: Column) -> Column:
        chunk_starts = sequence(
            lit(1), greatest(size(items), lit(1)), lit(_SCAN_CHUNK_SIZE)
        )
        return transform(
            chunk_starts, lambda start: F.slice(items, start, _SCAN_CHUNK_SIZE)
        )

    def scan_chunks(chunks: Column) -> Column:
        totals = transform(
            chunks,
            lambda chunk: aggregate(chunk, zero, lambda acc, item: combine(acc, item)),
        )
        initial_values = F.slice(scan(totals, zero), 1, size(chunks))
        return flatten(
            zip_with(
                chunks,
                initial_values,
                lambda chunk, initial: F.slice(
                    scan(chunk, initial), 2, _SCAN_CHUNK_SIZE
                ),
            )
        )

    return bind(bind(values.cast("array<bigint>"), split_into_chunks), scan_chunks)

"""Helpers for limiting the memory use of an executor's Python workers."""

import ctypes
from collections.abc import Callable, Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_BYTES = 8 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def release_memory() -> None:
    """Release freed memory to the OS. Spark keeps idle workers alive, and they would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    with suppress(AttributeError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def map_texts(
    df: DataFrame, func: Callable[..., Iterator], schema: StructType | str
) -> DataFrame:
    """Apply `func` to whole texts with `mapInArrow`, using small batches and releasing memory after each task."""

    def map_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    limit_batch_bytes(df.sparkSession)
    return df.mapInArrow(map_and_release, schema)

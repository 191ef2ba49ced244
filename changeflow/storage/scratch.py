"""Scratch storage in the cluster's shared checkpoint directory, so data survives executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from changeflow.storage.files import Folder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_dirs: dict[str, str] = {}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may do without one."""
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_temp_dir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up with the enclosing `scratch_scope`, or else on application exit."""
    return f"{_scope.get() or _get_application_dir(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created inside the block on exit. Long-running streams need this to avoid leaking storage."""
    parent = Folder(spark, _get_application_dir(spark))
    name = f"scope-{uuid4().hex}"
    token = _scope.set(parent.create(name))
    try:
        yield
    finally:
        _scope.reset(token)
        parent.discard(name)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to scratch storage as Parquet and read them back.

    This truncates the lineage. Unlike caching or checkpointing, it also gives downstream queries column
    pruning, row counts from Parquet footers and accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_application_dir(spark: SparkSession) -> str:
    shared_dir = get_shared_dir(spark)
    if shared_dir not in _application_dirs:
        parent = Folder(spark, shared_dir)
        name = f"changeflow-{uuid4().hex}"
        _application_dirs[shared_dir] = parent.create(name)
        parent.discard(name, on_exit=True)
    return _application_dirs[shared_dir]


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="changeflow-")

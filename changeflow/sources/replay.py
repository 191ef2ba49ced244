"""Replay retained logs to a streaming job in a specified order.

A retained log is stored in a few large files, roughly in arrival order, and the file stream source
only reads whole files. To rebuild a job's output in log order, or reproduce its behavior in arrival
order, the log is split into batches (deliveries) that are released one at a time. Records are not modified.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, size
from pyspark.sql.streaming import StreamingQuery

from changeflow.functions.rows import get_order_position, union_with_label
from changeflow.sources.captured import CapturedTable
from changeflow.sources.logs import LogFolder
from changeflow.storage import scratch_path
from changeflow.storage.files import Folder

_ROWS_PER_DELIVERY = 200_000_000
_ROWS_PER_FILE = 1_000_000


class Replay:
    """A staged copy of table logs, range-partitioned into files and split into deliveries.

    The logs must all be raw or all share the same typed schema. File modification times follow replay
    order and each log keeps its reader options, so a job can process a delivery in micro-batches of any
    size. Use as a context manager; the staged copy is deleted on exit.

    Args:
        by: `seq` to replay in log order, or `arrived_at` to replay in arrival order.
        starts: The `by` values at which each delivery after the first begins.
        deliveries: The minimum number of equal-width ranges if `starts` is omitted. Large logs use more.
        merged: Whether to combine all records into one log, read with the first table's options.
            For ties on `by`, records from later tables come first.

    Attributes:
        tables: Copies of the input tables whose log sources point to the delivery directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Sequence[CapturedTable],
        by: str,
        starts: Sequence | None = None,
        deliveries: int = 2,
        merged: bool = False,
    ):
        logs = {f"log-{i:03d}": table.records(spark) for i, table in enumerate(tables)}
        records, position = union_with_label(logs, "log"), get_order_position(by)
        row_count, min_pos, max_pos = records.agg(
            count("*"), F.min(position), F.max(position)
        ).first()
        if starts is None:
            deliveries = (
                max(deliveries, math.ceil(row_count / _ROWS_PER_DELIVERY))
                if row_count
                else 1
            )
            starts = [
                min_pos + (max_pos - min_pos + 1) * step // deliveries
                for step in range(1, deliveries)
            ]
        else:
            position = col(by)

        log_names = ["merged" if merged else name for name in logs]
        self._scratch = Folder(spark, scratch_path(spark, "replay"))
        self._folder = Folder(spark, self._scratch.create("logs"))
        self._logs = dict(zip(log_names, logs.values()))
        self._waiting = list(range(len(starts) + 1))

        num_files = max(
            spark.sparkContext.defaultParallelism * len(self._waiting),
            math.ceil(row_count / _ROWS_PER_FILE),
        )
        partitioned_df = records.repartitionByRange(
            num_files, by, desc("log"), "seq"
        ).withColumns(
            {
                "log": lit("merged") if merged else col("log"),
                "delivery": size(
                    F.filter(lit(list(starts)), lambda start: position >= start)
                ),
            }
        )
        partitioned_df.write.partitionBy("log", "delivery").parquet(
            self._folder / "waiting"
        )
        self._folder.date_in_order("waiting/*/*/part-*")

        sources: dict[str, LogFolder] = {}
        for name, table in zip(log_names, tables):
            if name not in sources:
                options = table.log.options if isinstance(table.log, LogFolder) else {}
                overrides = {
                    "recursiveFileLookup": "true",
                    "pathGlobFilter": "*.parquet",
                }
                sources[name] = LogFolder(
                    self._folder.create(name), options={**options, **overrides}
                )
        self.tables = [
            replace(table, log=sources[name]) for name, table in zip(log_names, tables)
        ]

    def __enter__(self) -> "Replay":
        return self

    def __exit__(self, *_exc_info) -> None:
        self._scratch.discard("logs")

    def deliver(self) -> bool:
        """Release the next (possibly empty) delivery for every log. Return False if none was pending."""
        if not self._waiting:
            return False
        delivery_id = self._waiting.pop(0)
        for name, log_df in self._logs.items():
            staging_dir = f"waiting/log={name}/delivery={delivery_id}"
            delivery_dir = f"{name}/delivery-{delivery_id:05d}"
            if not self._folder.has(staging_dir):
                log_df.limit(0).write.parquet(self._folder / staging_dir)
            self._folder.move(staging_dir, delivery_dir)
        return True

    def run(self, start_job: Callable[[], StreamingQuery]) -> None:
        """After each delivery, start the job from its checkpoint and wait for it to catch up and terminate."""
        while self.deliver():
            start_job().awaitTermination()


def replay_into_stream(query: StreamingQuery, *replays: Replay) -> None:
    """Feed all deliveries to a running query, one per replay per iteration, then stop the query."""
    try:
        while any([replay.deliver() for replay in replays]):
            query.processAllAvailable()
        # A poll that started just before the last delivery can end the previous wait early, so wait again.
        query.processAllAvailable()
    finally:
        query.stop()

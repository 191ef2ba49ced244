"""An insert-only table of deduplicated changes, partitioned by arrival date."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from changeflow.storage.files import Folder


class DatePartitionedTable:
    """A plain Parquet table partitioned by the `divide_by` columns and then by `arrival_date`.

    Incoming rows are deduplicated against the table itself. A redelivered change keeps its original
    arrival time, so it maps to the same date partition however late it arrives. Each batch therefore
    reads only the `identity` columns for its own dates, and no separate state grows with the log.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        identity: Sequence[str],
        divide_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._identity = [*identity, "arrival_date"]
        self._partition_by = [*divide_by, "arrival_date"]

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` that are not yet in the table. `df` must already be deduplicated."""
        dates = ",".join(
            str(row.arrival_date)
            for row in df.select("arrival_date").distinct().collect()
        )
        glob_prefix = "*/" * (len(self._partition_by) - 1)
        partition_paths = (
            self._folder.glob(f"{glob_prefix}arrival_date={{{dates}}}") if dates else []
        )
        if not partition_paths:
            return df
        reader = self._spark.read.schema(df.select(self._identity).schema).option(
            "basePath", self._folder.path
        )
        return df.join(
            reader.parquet(*partition_paths), self._identity, "left_anti"
        ).select(df.columns)

    def insert(self, new_df: DataFrame) -> None:
        """Append rows returned by `unseen()`. After a partial failure, it is safe to filter and retry the batch."""
        writer = (
            new_df.hint("rebalance", *self._partition_by)
            .write.mode("append")
            .partitionBy(*self._partition_by)
        )
        # With the default attempt ID, this write would also commit orphaned files from a killed write.
        writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        ).parquet(self._folder.path)

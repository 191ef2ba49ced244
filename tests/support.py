"""Shared test helpers for building inputs, comparing results and querying the shop's tables in DuckDB."""

import json
import os
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changeflow.operators.skew import MIN_SLICE_ROWS_KEY
from changeflow.sources.logs import FEED_SCHEMA
from changeflow.spec import TableSpec

SHOP_TABLES = """
    user_info user_backup user_chunks user_chunk_rows recharge_info user_feed recharge_feed t_provider provider_log
""".split()


def data_dir(scale: str) -> str:
    """Return the test data directory for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def override_min_slice_rows(spark: SparkSession, rows: int = 3):
    """Temporarily lower the skew threshold so that keys with only a few rows count as hot keys."""
    return settings(spark, {MIN_SLICE_ROWS_KEY: str(rows)})


def is_commit_rename(source: str, destination: str) -> bool:
    """Return whether a rename commits a staged write as the table's next version."""
    return source.startswith("_draft") and destination.startswith("table_version=")


def timestamp_at_minute(minutes: float) -> datetime:
    """Return the timestamp the given number of minutes after 2026-03-01 00:00 UTC."""
    return datetime(2026, 3, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def make_envelope(
    op: str, before: dict | None = None, after: dict | None = None
) -> str:
    """Build the JSON envelope for a change event."""
    return json.dumps({"before": before, "after": after, "op": op})


def make_feed_row(
    spec: TableSpec, seq: int, payload: str | None, arrived: float | None = None
) -> tuple:
    """Build a raw feed row for a table. `arrived` is the arrival time as a minute offset and defaults to `seq`."""
    return (
        seq,
        spec.database,
        spec.name,
        timestamp_at_minute(seq if arrived is None else arrived),
        payload,
    )


def make_arrow_table(rows: list[tuple], schema: StructType | str) -> pa.Table:
    """Build an Arrow table from rows and a Spark schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from rows, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_feed_df(
    spark: SparkSession, spec: TableSpec, payloads: list[str | None]
) -> DataFrame:
    """Build a raw feed DataFrame, using each payload's index as its `seq`."""
    return make_df(
        spark,
        [make_feed_row(spec, seq, payload) for seq, payload in enumerate(payloads)],
        FEED_SCHEMA,
    )


def add_file(
    folder: Path, rows: list[tuple], schema: StructType | str = FEED_SCHEMA
) -> str:
    """Write a new Parquet file to `folder`, as a CDC connector would, and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), folder / f"{uuid4().hex}.parquet")
    return str(folder)


def plain(value):
    """Normalize a Spark or DuckDB value for hashing and comparison: containers to tuples, timestamps to naive UTC."""
    if isinstance(value, dict):
        return tuple(plain(item) for item in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(plain(item) for item in value)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_rows(rows: DataFrame) -> list[tuple]:
    """Collect a DataFrame as normalized tuples, preserving row order."""
    return [plain(row) for row in rows.toArrow().to_pylist()]


def assert_rows_equal(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that both inputs contain the same rows with the same duplicate counts, ignoring order."""
    actual_counts, expected_counts = (
        Counter(collect_rows(rows) if isinstance(rows, DataFrame) else map(plain, rows))
        for rows in (actual, expected)
    )
    missing = list(expected_counts - actual_counts)
    unexpected = list(actual_counts - expected_counts)
    assert (
        not missing and not unexpected
    ), f"{len(missing)} rows missing, such as {missing[:3]}; {len(unexpected)} surplus, such as {unexpected[:3]}"


def run_duckdb_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the shop's tables in `folder` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in SHOP_TABLES:
            path = Path(folder) / f"{table}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()

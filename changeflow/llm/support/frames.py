"""DataFrame helpers, including joins that handle skewed keys and lookup tables too large to broadcast."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from changeflow.storage import scratch_path, scratch_scope

# Session config keys: the broadcast size threshold, and the number of rows per salt value for a hot key.
BROADCAST_BYTES = "spark.changeflow.broadcastBytes"
ROWS_PER_SALT = "spark.changeflow.rowsPerSalt"

_DEFAULTS = {BROADCAST_BYTES: 32 << 20, ROWS_PER_SALT: 1024}
_MAX_HOT_KEYS = 16_384
_MAX_SALTS = 16_384
_SMALL_INPUT_BYTES = 64 << 20


def get_setting(spark: SparkSession, name: str) -> int:
    """Return one of this module's session settings, or its default if unset."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def fits_broadcast(df: DataFrame) -> bool:
    """Measure a materialized DataFrame with a flat schema and return whether it is small enough to broadcast."""
    byte_lengths = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = sum(byte_lengths, lit(16 + 8 * len(df.columns)))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= get_setting(
        df.sparkSession, BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size allows; otherwise a join shuffles it."""
    return broadcast(df) if fits_broadcast(df) else df


def find_hot_keys(groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of the largest `groups` by `size`, each with its number of salt values (`_salts`).

    The result is bounded in size and has a broadcast hint. An omitted key either fits within one salt
    value or accounts for at most 1/16,384 of all rows.
    """
    rows_per_salt = get_setting(groups.sparkSession, ROWS_PER_SALT)
    large_groups = (
        groups.where(col("size") > rows_per_salt).select(*keys, "size").distinct()
    )
    num_salts = least(ceil(col("size") / rows_per_salt), lit(_MAX_SALTS))
    return broadcast(
        large_groups.orderBy(desc("size"), *keys)
        .limit(_MAX_HOT_KEYS)
        .select(*keys, num_salts.alias("_salts"))
    )


def join_skewed_groups(
    df: DataFrame, groups: DataFrame, keys: list[str], salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to the materialized `groups` table, whose `size` column is the row count per join key.

    `groups` is broadcast if it is small enough. Otherwise hot keys are salted with a hash of the `salt_by`
    column, and only their rows in `groups` are replicated.
    """
    if fits_broadcast(groups):
        return df.join(broadcast(groups), keys, how)
    hot_keys = find_hot_keys(groups, keys)
    num_salts = coalesce("_salts", lit(1))
    salted = df.join(hot_keys, keys, "left").withColumn(
        "_salt", pmod(xxhash64(salt_by), num_salts)
    )
    replicated = groups.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a few small input files across all cores before expensive per-row work. Larger input is unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if estimated_bytes < _SMALL_INPUT_BYTES and 0 < len(df.inputFiles()) < parallelism:
        return df.repartition(parallelism)
    return df


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` in scratch space and delete its intermediate data."""
    path = scratch_path(spark, "result")
    with scratch_scope(spark):
        result = compute()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def unpack_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Flatten the `row` struct column, which wraps the caller's columns to avoid name collisions.

    `extra_columns` are added to the result, replacing any fields of the same name.
    """
    row = col("row")
    for name, column in extra_columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")

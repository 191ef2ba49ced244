"""Volume, delivery lag and key distribution metrics for a change log. Inputs must be deduplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    unix_date,
)

from changeflow.functions.envelope import CREATE, DELETE, READ, UPDATE
from changeflow.functions.times import millis_between, utc_date, utc_hour

OP_COUNT_COLUMNS = ("creates", "updates", "deletes", "others")

_LAG_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 5_000

# 2^14 registers give a standard error of 0.8% in 16 KB.
_HLL_LG_CONFIG_K = 14

# A frequent-items sketch of this capacity has an error below 0.05% of the row count.
_MAX_TRACKED_KEYS = 6_000


def compute_hourly_volume(changes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count changes by op per UTC commit hour, falling back to arrival time when the commit time is null."""
    op = col("op")
    conditions = (
        op.isin(CREATE, READ),
        op == UPDATE,
        op == DELETE,
        ~op.isin(CREATE, READ, UPDATE, DELETE),
    )
    hour = utc_hour(coalesce("committed_at", "arrived_at")).alias("hour_start")
    return changes.groupBy(*by, hour).agg(
        *(
            count_if(cond).alias(name)
            for name, cond in zip(OP_COUNT_COLUMNS, conditions)
        )
    )


def compute_lag_quantiles(changes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of delivery lag per UTC commit date."""
    lags = changes.where(col("committed_at").isNotNull()).select(
        *by,
        utc_date("committed_at").alias("commit_date"),
        millis_between("committed_at", "arrived_at").alias("lag"),
    )
    quantiles = percentile_approx(
        "lag", list(_LAG_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return lags.groupBy(*by, "commit_date").agg(
        count("*").alias("change_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(_LAG_QUANTILES)),
        F.max("lag").alias("max_lag_ms"),
    )


def build_daily_key_sketches(
    changes: DataFrame, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `change_count` and a HyperLogLog `sketch` of the changed keys per UTC arrival date.

    Sketches are mergeable, so distinct keys can be estimated for any date range without rereading the log.
    """
    return changes.groupBy(*by, utc_date("arrived_at").alias("arrival_date")).agg(
        count("*").alias("change_count"),
        hll_sketch_agg(key, _HLL_LG_CONFIG_K).alias("sketch"),
    )


def estimate_distinct_keys(
    sketches: DataFrame, by: Sequence[str] = (), **window_days: int | None
) -> DataFrame:
    """Replace daily sketches with distinct key estimates over trailing windows ending on each day.

    Each keyword names an output column and gives its window length in calendar days; `None` is unbounded.
    """
    date_window = Window.partitionBy(*by).orderBy(unix_date("arrival_date"))
    merged = {
        name: hll_union_agg("sketch").over(
            date_window.rangeBetween(
                Window.unboundedPreceding if days is None else 1 - days,
                Window.currentRow,
            )
        )
        for name, days in window_days.items()
    }
    return sketches.withColumns(
        {name: hll_sketch_estimate(merged[name]) for name in window_days}
    ).drop("sketch")


def find_frequent_keys(
    df: DataFrame, key: str, min_share: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return the keys estimated to account for at least `min_share` of the rows.

    Runs in one pass and shuffles only fixed-size sketches, never the keys. The error in
    `estimated_rows` is at most 0.05% of `input_rows`.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError(
            "min_share must lie between 0.001 and 1, well above the sketch's error"
        )
    # Even if every count is overestimated, fewer than this many keys can reach `min_share`.
    max_candidates = int(2 / min_share) + 1
    top_k = call_function(
        "approx_top_k", col(key), lit(max_candidates), lit(_MAX_TRACKED_KEYS)
    )
    return (
        df.groupBy(*by)
        .agg(top_k.alias("_top"), count("*").alias("input_rows"))
        .select(*by, inline("_top").alias(key, "estimated_rows"), "input_rows")
        .where(col("estimated_rows") >= col("input_rows") * min_share)
    )

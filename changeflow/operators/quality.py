"""Data quality checks that compare a feed's contents with its table spec."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_repeat,
    col,
    count,
    count_if,
    explode,
    first,
    inline,
    length,
    lit,
    map_concat,
    map_from_arrays,
    map_keys,
    schema_of_variant,
    size,
    struct,
    when,
)

from changeflow.functions.json_values import json_type, object_to_map
from changeflow.functions.oversized import may_be_oversized
from changeflow.functions.times import utc_date
from changeflow.operators.decode import decode_records, deduplicate_by_seq, has_keys
from changeflow.spec import Constraints, TableSpec


def profile_fields(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the change count and `seq` range for each field and JSON type in valid records.

    A declared field that is absent from a row image has the type `missing`. Images are grouped by
    schema first, so only one image per schema is exploded.
    """
    # Oversized values are stored as a different type, so these images cannot represent others with the same schema.
    oversized_seq = when(may_be_oversized(col("payload")), col("seq")).alias("apart")
    schema_groups = (
        deduplicate_by_seq(records.select("seq", "row_image", oversized_seq))
        .groupBy(schema_of_variant("row_image"), "apart")
        .agg(
            first("row_image").alias("row_image"),
            count("*").alias("change_count"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .withColumn("fields", object_to_map(col("row_image")))
    )
    missing = array_except(lit(spec.columns), map_keys("fields"))
    missing_map = map_from_arrays(
        missing, array_repeat(lit(None).cast("variant"), size(missing))
    )
    return (
        schema_groups.select(
            "*", explode(map_concat("fields", missing_map)).alias("field", "value")
        )
        .groupBy(
            "field",
            json_type(col("value")).alias("json_type"),
            col("field").isin(spec.columns).alias("is_declared"),
        )
        .agg(
            F.sum("change_count").alias("change_count"),
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
        )
    )


def find_constraint_violations(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Return one row of `seq`, `field` and `rule` for each constraint that a written row violates."""
    checks = [(name, "not_null", col(name).isNull()) for name in constraints.not_null]
    checks += [
        (name, "too_long", length(name) > max_length)
        for name, max_length in constraints.max_chars.items()
    ]
    checks += [
        (name, "out_of_range", ~col(name).between(*bounds))
        for name, bounds in constraints.ranges.items()
    ]
    results = array(
        *(
            when(is_violated, struct(lit(name), lit(rule)))
            for name, rule, is_violated in checks
        )
    )
    checked = df.select(
        "seq", inline(results.cast("array<struct<field: string, rule: string>>"))
    )
    # Violations are rare, so deduplicate them rather than the whole log.
    return checked.where(col("rule").isNotNull()).distinct()


def reconcile_row_counts(feed: DataFrame, spec: TableSpec, cut: int) -> DataFrame:
    """Count delivered rows by arrival date and outcome. The six outcome counts sum to `delivered`.

    Each row is counted under the first match: `strays` (from other tables), `repeats` (duplicates),
    `rejected`, `in_snapshot` (`seq` at or below the snapshot cutoff `cut`), `deletes` or `upserts`.
    """
    matches_table = (col("db_name") == spec.database) & (col("table_name") == spec.name)
    outcome = (
        when(~matches_table, "strays")
        .when(~has_keys(spec.required), "rejected")
        .when(col("seq") <= cut, "in_snapshot")
        .when(col("is_delete"), "deletes")
        .otherwise("upserts")
    )
    day = utc_date("arrived_at").alias("arrival_date")
    changes = (
        decode_records(feed, spec)
        .groupBy("seq", day, outcome.alias("fate"))
        .agg(count("*").alias("copies"))
    )
    delivery_count = col("copies")
    is_other_table = col("fate") == "strays"
    return changes.groupBy("arrival_date").agg(
        F.sum(delivery_count).alias("delivered"),
        F.sum(when(is_other_table, delivery_count).otherwise(0)).alias("strays"),
        F.sum(when(is_other_table, 0).otherwise(delivery_count - 1)).alias("repeats"),
        *(
            count_if(col("fate") == name).alias(name)
            for name in ("rejected", "in_snapshot", "deletes", "upserts")
        ),
    )

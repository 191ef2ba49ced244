"""Serialize rows and changes to message feed records, and deserialize them.

An append feed has keyless records with a `message`. An upsert feed has `msg_key` and `msg_value`,
and a null value is a tombstone. Both store `seq` alongside the message so that consumers can
detect redelivered records.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, unix_micros, when
from pyspark.sql.types import StructType

from changeflow.functions.messages import (
    NamingStrategy,
    as_declared,
    camel_case,
    message_columns,
    message_schema,
    to_message,
)
from changeflow.functions.rows import row_columns
from changeflow.functions.times import to_micros
from changeflow.operators.state import get_latest_changes
from changeflow.operators.timeline import Timeline, running_count
from changeflow.spec import TableSpec


def to_append_records(
    df: DataFrame,
    fields: Sequence[str],
    side_columns: Sequence[Column | str] = (),
    naming: NamingStrategy = camel_case,
) -> DataFrame:
    """Serialize each row's `fields` to a JSON `message` column, preceded by the pass-through `side_columns`."""
    return df.select(
        *side_columns,
        to_message((df.schema[name] for name in fields), naming).alias("message"),
    )


def from_append_records(
    records: DataFrame, schema: StructType, naming: NamingStrategy = camel_case
) -> DataFrame:
    """Parse append records into typed rows. A message that does not match the schema fails the job."""
    parsed = records.select(_parse_json("message", schema, naming).alias("_message"))
    return parsed.select(message_columns(col("_message"), schema, naming))


def to_upsert_records(
    changes: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str] = (),
    side_columns: Sequence[Column | str] = (),
    naming: NamingStrategy = as_declared,
) -> DataFrame:
    """Serialize keyed changes to upsert records. The value contains `fields`, or the whole row by default."""
    key = to_message((changes.schema[name] for name in keys), naming)
    value = to_message(
        (changes.schema[name] for name in fields or row_columns(changes)), naming
    )
    return changes.select(
        "seq",
        key.alias("msg_key"),
        when(~col("is_delete"), value).alias("msg_value"),
        *side_columns,
    )


def from_upsert_records(
    records: DataFrame, spec: TableSpec, naming: NamingStrategy = as_declared
) -> DataFrame:
    """Parse upsert records into keyed changes. A record that does not match the schema fails the job."""
    key_schema = StructType([spec.schema[name] for name in spec.keys])
    parsed = records.select(
        "seq",
        col("msg_value").isNull().alias("is_delete"),
        _parse_json("msg_key", key_schema, naming).alias("_key"),
        _parse_json("msg_value", spec.schema, naming).alias("_value"),
    )
    return parsed.select(
        "seq",
        "is_delete",
        *message_columns(col("_key"), key_schema, naming),
        *message_columns(
            col("_value"), (spec.schema[name] for name in spec.attributes), naming
        ),
    )


def add_record_numbers(records: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Add `record_no` to upsert records: a per-key row number that lets consumers detect gaps."""
    numbered = Timeline.of(records, ["msg_key"], like=like).scan(
        record_no=running_count()
    )
    return numbered.rows.select(*records.columns, "record_no")


def compact_records(records: DataFrame, tombstone_retention: timedelta) -> DataFrame:
    """Return the latest upsert record per key, dropping tombstones older than `tombstone_retention`.

    A tombstone's age is measured from its `committed_at` to the latest one in the feed. Tombstones are
    purged only after selecting the latest record, so deleted rows never reappear.
    """
    commit_micros = unix_micros("committed_at")
    max_commit_micros = records.agg(F.max(commit_micros)).scalar()
    is_retained = col("msg_value").isNotNull() | (
        max_commit_micros - commit_micros <= to_micros(tombstone_retention)
    )
    return get_latest_changes(records, ["msg_key"]).where(is_retained)


def _parse_json(column: str, schema: StructType, naming: NamingStrategy) -> Column:
    return from_json(column, message_schema(schema, naming), {"mode": "FAILFAST"})

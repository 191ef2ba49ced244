"""Convert rows to and from compact JSON messages, keeping field order and nulls. Timestamps use epoch milliseconds."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    struct,
    timestamp_millis,
    to_json,
    unix_millis,
    when,
)
from pyspark.sql.types import DataType, LongType, StructField, StructType, TimestampType

NamingStrategy = Callable[[str], str]


def as_declared(name: str) -> str:
    """Use the column name unchanged as the message field name."""
    return name


def camel_case(name: str) -> str:
    """Convert a column name to camel case: `pay_method` becomes `payMethod`."""
    first, *rest = name.split("_")
    return first + "".join(word[:1].upper() + word[1:] for word in rest)


def to_message(
    fields: Iterable[StructField], naming: NamingStrategy = as_declared
) -> Column:
    """Serialize the given columns as a JSON object."""
    values = [
        _serialize_value(col(f.name), f.dataType, naming).alias(naming(f.name))
        for f in fields
    ]
    return to_json(struct(*values), {"ignoreNullFields": "false"})


def message_schema(
    schema: StructType, naming: NamingStrategy = as_declared
) -> StructType:
    """Return the `from_json` schema for messages produced by `to_message`."""

    def get_serialized_type(data_type: DataType) -> DataType:
        if isinstance(data_type, StructType):
            return message_schema(data_type, naming)
        return LongType() if isinstance(data_type, TimestampType) else data_type

    return StructType(
        [StructField(naming(f.name), get_serialized_type(f.dataType)) for f in schema]
    )


def message_columns(
    parsed: Column, fields: Iterable[StructField], naming: NamingStrategy = as_declared
) -> list[Column]:
    """Extract typed columns from a message parsed with its `message_schema`."""
    return [
        _deserialize_value(parsed[naming(f.name)], f.dataType, naming).alias(f.name)
        for f in fields
    ]


def _serialize_value(
    value: Column, data_type: DataType, naming: NamingStrategy
) -> Column:
    if isinstance(data_type, StructType):
        values = [
            _serialize_value(value[f.name], f.dataType, naming).alias(naming(f.name))
            for f in data_type
        ]
        return when(value.isNotNull(), struct(*values))
    return unix_millis(value) if isinstance(data_type, TimestampType) else value


def _deserialize_value(
    value: Column, data_type: DataType, naming: NamingStrategy
) -> Column:
    if isinstance(data_type, StructType):
        return when(
            value.isNotNull(), struct(*message_columns(value, data_type, naming))
        )
    return timestamp_millis(value) if isinstance(data_type, TimestampType) else value

"""Convert loosely typed JSON, stored as variants, to typed values.

A SQL null represents a missing field and a variant null represents JSON `null`. Readers never raise:
a value that cannot be converted becomes null or the documented fallback.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    conv,
    date_from_unix_date,
    is_variant_null,
    length,
    lit,
    lower,
    lpad,
    replace,
    schema_of_variant,
    substring_index,
    timestamp_millis,
    try_to_binary,
    try_variant_get,
    unix_date,
    unix_millis,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampType,
)

from changeflow.functions.oversized import CHUNK_MARK, NUMBER_MARK

# Accepted string formats for identifiers, integers and timestamps (yyyy-MM-dd HH:mm:ss).
_ID_PATTERN = r"\A[+-]?[0-9]+\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_MIN_TIMESTAMP_MS = -62_135_596_800_000
_MAX_TIMESTAMP_MS = 253_402_300_799_999
_DAY_MS = 86_400_000


class InspectedValue(NamedTuple):
    """A variant with its type and string form. Readers reuse both, so callers may precompute them as columns."""

    value: Column
    kind: Column
    text: Column


def inspect_value(value: Column | InspectedValue) -> InspectedValue:
    """Wrap a variant with expressions for its type and string form, unless it is already wrapped."""
    if isinstance(value, InspectedValue):
        return value
    return InspectedValue(value, schema_of_variant(value), value.try_cast("string"))


def get_field(value: Column, name: str) -> Column:
    """Return the named field, or null if it is missing or the value is not an object."""
    return try_variant_get(value, f'$["{name}"]', "variant")


def object_to_map(value: Column) -> Column:
    """Cast a JSON object to a map of variants. Non-objects become null."""
    return value.try_cast("map<string, variant>")


def is_present(value: Column) -> Column:
    """Check whether a value is neither missing nor JSON `null`."""
    return value.isNotNull() & ~is_variant_null(value)


def is_object(value: Column) -> Column:
    """Check whether a value is a JSON object, without inspecting its fields."""
    return value.try_cast("struct<>").isNotNull()


def json_type(value: Column | InspectedValue) -> Column:
    """Return the JSON type name: string, number, boolean, object, array, null or missing."""
    value, kind, text = inspect_value(value)
    return (
        when(value.isNull(), "missing")
        .when(_is_number(kind) | text.startswith(NUMBER_MARK), "number")
        .when((kind == "STRING") | _is_chunked(text), "string")
        .when(kind == "VOID", "null")
        .otherwise(lower(substring_index(kind, "<", 1)))
    )


def read_id(
    value: Column | InspectedValue, data_type: DataType | str = "bigint"
) -> Column:
    """Parse an ID from a JSON integer or an optionally signed digit string. IDs are never truncated or defaulted."""
    value, kind, text = inspect_value(value)
    return when(
        (kind == "BIGINT") | ((kind == "STRING") & text.rlike(_ID_PATTERN)),
        value.try_cast(data_type),
    )


def read_integer(
    value: Column | InspectedValue, data_type: DataType | str = "int"
) -> Column:
    """Truncate a number or decimal string to an integer. `true` is 1, other non-null values are 0, overflow is null."""
    value, kind, text = inspect_value(value)
    return (
        when(_is_number(kind) | kind.isin("BOOLEAN", "VOID"), value.try_cast(data_type))
        .when(
            text.rlike(_INTEGER_PATTERN),
            substring_index(text, ".", 1).try_cast(data_type),
        )
        .when(text.startswith(NUMBER_MARK), _parse_long_number(text, data_type))
        .when(value.isNotNull(), lit(0).cast(data_type))
    )


def read_time(value: Column | InspectedValue, zone: str = "UTC") -> Column:
    """Parse a timestamp from epoch milliseconds or a `yyyy-MM-dd HH:mm:ss` string in time zone `zone`.

    Returns null for any other format, invalid dates and years outside 1 to 9999.
    """
    value, kind, text = inspect_value(value)
    millis = (
        when(_is_number(kind), value.try_cast("bigint"))
        .when(
            text.rlike(_TIMESTAMP_PATTERN),
            unix_millis(concat(text, lit(f" {zone}")).try_cast(TimestampType())),
        )
        .when(text.startswith(NUMBER_MARK), _parse_long_number(text, "bigint"))
    )
    return when(
        millis.between(_MIN_TIMESTAMP_MS, _MAX_TIMESTAMP_MS), timestamp_millis(millis)
    )


def read_text(value: Column | InspectedValue) -> Column:
    """Return strings unchanged, numbers and booleans as strings, and objects and arrays as ''."""
    value, kind, text = inspect_value(value)
    # Variants drop trailing zeros, so a scale-0 decimal that fits in 64 bits originally had a fractional part.
    is_fraction_dropped = (
        kind.like("DECIMAL(%,0)") & value.try_cast("bigint").isNotNull()
    )
    return (
        when(text.startswith(NUMBER_MARK), _strip_number_marker(text))
        .when(kind == "STRING", text)
        .when(
            _is_chunked(text),
            replace(array_join(value.try_cast("array<string>"), ""), lit(CHUNK_MARK)),
        )
        .when(kind.endswith(">"), "")
        .when(is_fraction_dropped, concat(text, lit(".0")))
        .otherwise(text)
    )


def read_date(value: Column | InspectedValue) -> Column:
    """Parse a date from integer epoch days or a date string. Years outside 1 to 9999 become null."""
    value, kind, _ = inspect_value(value)
    days = when(kind == "BIGINT", value.try_cast("int")).otherwise(
        unix_date(value.try_cast("date"))
    )
    return when(
        days.between(_MIN_TIMESTAMP_MS // _DAY_MS, _MAX_TIMESTAMP_MS // _DAY_MS),
        date_from_unix_date(days),
    )


def read_binary_decimal(
    value: Column | InspectedValue, data_type: DecimalType
) -> Column:
    """Parse a decimal from a number or its CDC encoding (base64 two's-complement unscaled value, up to 18 digits)."""
    value, kind, text = inspect_value(value)
    hex_digits = F.hex(try_to_binary(text, lit("base64")))
    sign_extended = lpad(hex_digits, 16, when(hex_digits >= "8", "F").otherwise("0"))
    unscaled = when(length(hex_digits).between(2, 16), conv(sign_extended, 16, -10))
    decoded = concat(unscaled, lit(f"E-{data_type.scale}")).try_cast(data_type)
    return when(kind == "STRING", decoded).otherwise(value.try_cast(data_type))


def read_value(
    value: Column | InspectedValue,
    data_type: DataType,
    *,
    is_id: bool = False,
    zone: str = "UTC",
) -> Column:
    """Convert a value using the reader for `data_type`. Other types fall back to Spark's `try_cast`."""
    inspected = inspect_value(value)
    if isinstance(data_type, IntegralType):
        return (
            read_id(inspected, data_type)
            if is_id
            else read_integer(inspected, data_type)
        )
    if isinstance(data_type, TimestampType):
        return read_time(inspected, zone)
    if isinstance(data_type, DateType):
        return read_date(inspected)
    if isinstance(data_type, StringType):
        return (
            when(
                inspected.kind.isin("STRING", "BIGINT"),
                _strip_number_marker(inspected.text),
            )
            if is_id
            else read_text(inspected)
        )
    return inspected.value.try_cast(data_type)


def get_read_error_reason(
    value: Column | InspectedValue,
    result: Column,
    data_type: DataType,
    *,
    is_id: bool = False,
) -> Column:
    """Return an error code if the `result` of `read_value` is a fallback (null, 0 or ''), or null on success."""
    value, kind, text = inspect_value(value)
    cast_failed = text.isNotNull() & result.isNull()
    if is_id:
        return when(cast_failed, "bad_id")
    if isinstance(data_type, IntegralType):
        is_numeric = (
            _is_number(kind)
            | (kind == "BOOLEAN")
            | text.rlike(_INTEGER_PATTERN)
            | text.startswith(NUMBER_MARK)
        )
        return when(cast_failed, "overflow").when(~is_numeric, "not_a_number")
    if isinstance(data_type, StringType):
        return when(kind.endswith(">") & ~_is_chunked(text), "not_text")
    return when(
        cast_failed,
        "bad_time" if isinstance(data_type, TimestampType | DateType) else "bad_value",
    )


def _is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL")


def _is_chunked(text: Column) -> Column:
    return text.startswith(f'["{CHUNK_MARK}"')


def _strip_number_marker(text: Column) -> Column:
    return substring_index(text, NUMBER_MARK, -1)


def _parse_long_number(text: Column, data_type: DataType | str) -> Column:
    digits = _strip_number_marker(text)
    integer_part = substring_index(digits, ".", 1).try_cast(data_type)
    return when(
        digits.rlike("[eE]"), digits.try_cast("double").try_cast(data_type)
    ).otherwise(integer_part)

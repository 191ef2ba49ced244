"""Helpers for the JSON change event envelope: `{"before": ROW, "after": ROW, "source": {...}, "op": "u"}`.

Spark's parser stops after the first value and ignores trailing content, so it would accept two
concatenated records. To detect this, a payload is parsed as `[payload, hash of payload]`: it is a single
well-formed value if and only if the second element equals the hash. The `envelope` arguments in
this module refer to that parsed pair.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, try_variant_get, xxhash64

from changeflow.functions.json_values import read_id, read_text, read_time
from changeflow.functions.oversized import rewrite_oversized_payload

# CDC operation codes: snapshot read, create, update and delete.
READ, CREATE, UPDATE, DELETE = "r", "c", "u", "d"

# Numeric suffix of a log file name, e.g. binlog.000042.
_FILE_NUMBER_PATTERN = r"\.([0-9]{1,18})\z"


def prepare_envelope_json(payload: Column, exact_numbers: bool) -> Column:
    """Wrap a payload and its checksum in a JSON array. Validate the parsed result with `is_well_formed_json`."""
    checksum = xxhash64(payload).cast("string")
    return concat(
        lit("["),
        rewrite_oversized_payload(payload, exact_numbers),
        lit(","),
        checksum,
        lit("]"),
    )


def is_well_formed_json(envelope: Column, payload: Column) -> Column:
    """Check whether the payload is exactly one well-formed JSON value."""
    return try_variant_get(envelope, "$[1]", "bigint") == xxhash64(payload)


def get_variant_at_path(envelope: Column, *path: str) -> Column:
    """Return the variant at a field path, or the payload's root value if the path is empty."""
    return try_variant_get(envelope, ".".join(["$[0]", *path]), "variant")


def extract_commit_time(envelope: Column) -> Column:
    """Extract the source commit timestamp, if present."""
    return read_time(get_variant_at_path(envelope, "source", "ts_ms"))


def extract_source_table(envelope: Column) -> dict[str, Column]:
    """Extract the source database and table names."""
    return {
        f"{name}_name": read_text(get_variant_at_path(envelope, "source", name))
        for name in ("db", "table")
    }


def extract_log_position(envelope: Column) -> dict[str, Column]:
    """Extract the source log position: file number, file offset and row number within the event."""
    file_name = read_text(get_variant_at_path(envelope, "source", "file"))
    return {
        "file_no": regexp_extract(file_name, _FILE_NUMBER_PATTERN, 1).try_cast(
            "bigint"
        ),
        "log_pos": read_id(get_variant_at_path(envelope, "source", "pos")),
        "row_no": read_id(get_variant_at_path(envelope, "source", "row")),
    }

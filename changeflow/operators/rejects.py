"""Validate records, assign reject reasons and repair recoverable rejects."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    explode,
    from_json,
    is_variant_null,
    lit,
    struct,
    when,
)

from changeflow.functions.envelope import get_variant_at_path
from changeflow.functions.json_values import is_object, is_present, json_type, get_field
from changeflow.functions.rows import all_of, computed_once
from changeflow.operators.decode import (
    apply_defaults,
    change_columns,
    decode_records,
    has_keys,
    parse_payloads,
)
from changeflow.spec import TableSpec

_JSON_WHITESPACE = " \t\r\n"


def validate_records(
    feed: DataFrame, spec: TableSpec, *, report_losses: bool = False
) -> DataFrame:
    """Decode every record and add its `reject_reason`, which is null for a valid change.

    The first matching reason is used: `empty` (null, blank or JSON null), `malformed`,
    `missing_key` (a required identifier is absent or null) or `bad_key` (it is present but invalid).
    """
    payload = col("payload")
    image = col("row_image")
    is_blank = payload.isNull() | (btrim(payload, lit(_JSON_WHITESPACE)) == "")
    reason = (
        when(has_keys(spec.required), None)
        .when(is_blank | is_variant_null(image), "empty")
        .when(col("envelope").isNull(), "malformed")
        .when(
            all_of(is_present(get_field(image, name)) for name in spec.required),
            "bad_key",
        )
        .otherwise("missing_key")
    )
    records = decode_records(feed, spec, report_losses=report_losses)
    return computed_once(records.withColumn("reject_reason", reason), "reject_reason")


def is_rejected() -> Column:
    """Return whether a record failed validation."""
    return col("reject_reason").isNotNull()


def validate_changes(
    feed: DataFrame, spec: TableSpec, *, report_losses: bool = False
) -> DataFrame:
    """Return typed changes and rejects in one narrow DataFrame, so both can be persisted from a single parse.

    Only rejects keep their payload. `report_losses` also keeps the column that `find_lossy_conversions` needs.
    """
    records = validate_records(feed, spec, report_losses=report_losses)
    payload = when(is_rejected(), col("payload")).alias("payload")
    loss_columns = ["unreadable"] if report_losses else []
    return apply_defaults(
        records.select(
            *change_columns(records, spec), "reject_reason", payload, *loss_columns
        ),
        spec,
    )


def find_lossy_conversions(
    validated: DataFrame, id_columns: Sequence[Column | str]
) -> DataFrame:
    """Return one row per value that was coerced to null, zero or empty in an accepted change."""
    losses = validated.where(~is_rejected()).withColumn(
        "unreadable", explode("unreadable")
    )
    return losses.select(
        "seq",
        "unreadable.field",
        *id_columns,
        "unreadable.reason",
        "unreadable.raw_value"
    )


def split_rejects(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validation output into valid changes and rejects. Rejects have `seq`, `reason` and `payload`."""
    valid = validated.where(~is_rejected()).drop(
        "reject_reason", "payload", "unreadable"
    )
    rejects = validated.where(is_rejected()).select(
        "seq", col("reject_reason").alias("reason"), "payload"
    )
    return valid, rejects


def repair_rejects(rejects: DataFrame, spec: TableSpec) -> DataFrame:
    """Add `repair` and `repaired_payload` to rejects; both are null unless the repair yields a valid change.

    Only one repair is attempted, one level deep. `unquoted` decodes a payload that is a JSON string,
    and `unwrapped` extracts the object from a nested `payload` field. Truncated JSON is never
    repaired, because its missing fields would be read as nulls.
    """
    envelope = col("envelope")
    is_quoted = json_type(get_variant_at_path(envelope)) == "string"
    is_wrapped = is_object(get_variant_at_path(envelope, "payload"))
    # A round trip through a variant would rewrite 7.0 as 7, making an invalid key valid.
    wrapped_text = from_json("payload", "payload string")["payload"]
    candidates = parse_payloads(rejects).select(
        struct(*rejects.columns).alias("_reject"),
        when(is_quoted, "unquoted").when(is_wrapped, "unwrapped").alias("_repair"),
        when(is_quoted, get_variant_at_path(envelope).try_cast("string"))
        .when(is_wrapped, wrapped_text)
        .alias("payload"),
    )
    return validate_records(candidates, spec).select(
        "_reject.*",
        when(~is_rejected(), col("_repair")).alias("repair"),
        when(~is_rejected(), col("payload")).alias("repaired_payload"),
    )

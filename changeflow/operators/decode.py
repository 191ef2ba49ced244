"""Decode raw JSON feeds into typed changes. All operators support both batch and streaming DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    map_keys,
    sort_array,
    struct,
    try_parse_json,
    when,
)
from pyspark.sql.types import DecimalType, StringType, StructField

from changeflow.functions.envelope import (
    CREATE,
    DELETE,
    prepare_envelope_json,
    is_well_formed_json,
    get_variant_at_path,
)
from changeflow.functions.json_values import (
    InspectedValue,
    inspect_value,
    is_object,
    is_present,
    get_field,
    object_to_map,
    read_binary_decimal,
    read_text,
    read_value,
    get_read_error_reason,
)
from changeflow.functions.oversized import restore_json_text, extract_exact_number_text
from changeflow.functions.rows import (
    all_of,
    attribute_columns,
    computed_once,
    get_matching_names,
)
from changeflow.spec import CHANGE_COLUMNS, Link, TableSpec


def parse_payloads(feed: DataFrame, *, exact_numbers: bool = False) -> DataFrame:
    """Parse each payload, adding `envelope` (null for malformed JSON) and `op` (`c` if absent).

    `exact_numbers` preserves numbers that would lose precision as doubles, at the cost of scanning every payload.
    """
    # Keep the last value of a duplicate JSON key. Spark exposes this only as a session setting.
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    envelope = col("envelope")
    payload = col("payload")
    parsed_df = feed.withColumn(
        "envelope", try_parse_json(prepare_envelope_json(payload, exact_numbers))
    )
    parsed_df = parsed_df.withColumn(
        "envelope", when(is_well_formed_json(envelope, payload), envelope)
    )
    df, values, temp_columns = _add_inspection_columns(
        parsed_df, {"op": get_variant_at_path(envelope, "op")}
    )
    df = df.withColumn("op", coalesce(read_text(values["op"]), lit(CREATE)))
    return computed_once(df.drop(*temp_columns), "envelope", "op")


def unwrap_changes(feed: DataFrame, *, exact_numbers: bool = True) -> DataFrame:
    """Add `envelope`, `op`, `row_image` and `image_from` to every record, without requiring a schema.

    The image is the first non-null of `after`, `before` and the root value, regardless of the op, so
    records with and without an envelope produce the same structure.
    """
    envelope = col("envelope")
    after = col("row_image")
    before = get_variant_at_path(envelope, "before")
    image_source = (
        when(is_present(after), "after")
        .when(is_present(before), "before")
        .otherwise("root")
    )
    image_from = col("image_from")
    image = (
        when(image_from == "after", after)
        .when(image_from == "before", before)
        .otherwise(get_variant_at_path(envelope))
    )
    return (
        parse_payloads(feed, exact_numbers=exact_numbers)
        .withColumn("row_image", get_variant_at_path(envelope, "after"))
        .withColumn("image_from", image_source)
        .withColumn("row_image", image)
        .transform(computed_once, "image_from", "row_image")
    )


def describe_images(unwrapped_df: DataFrame) -> DataFrame:
    """Return the row image as text and its sorted field names for every record that is a JSON object."""
    field_names = sort_array(map_keys(object_to_map(col("row_image"))))
    return unwrapped_df.where(
        (col("image_from") != "root") | is_object(col("row_image"))
    ).select(
        "seq",
        "op",
        "image_from",
        restore_json_text(col("row_image")).alias("image"),
        coalesce(field_names, array()).alias("field_names"),
    )


def read_column(value: Column | InspectedValue, spec: TableSpec, name: str) -> Column:
    """Parse a JSON value according to the table spec for column `name`."""
    data_type = spec.schema[name].dataType
    if spec.binary_decimals and isinstance(data_type, DecimalType):
        return read_binary_decimal(value, data_type)
    return read_value(value, data_type, is_id=_is_id(spec, name), zone=spec.zone)


def conform_table(
    images: DataFrame,
    spec: TableSpec,
    *,
    renames: Mapping[str, str] | None = None,
    report_losses: bool = False,
) -> DataFrame:
    """Add the table's typed columns, parsed from the loosely typed variant column `row_image`.

    Extra fields are ignored, missing fields are null, and rows with invalid values are kept. With
    `report_losses`, `lost_fields` names the fields coerced to null, and `unreadable` lists those and
    the fields coerced to zero or empty, each with its `field`, a `reason` and its `raw_value` as JSON.
    """
    output_names = {name: (renames or {}).get(name, name) for name in spec.columns}
    df, values, temp_columns = _add_inspection_columns(
        images, {name: get_field(col("row_image"), name) for name in output_names}
    )

    def restore_precision(name: str, text: Column) -> Column:
        if "image_from" not in images.columns:
            return text
        path = concat_ws(
            ".",
            lit("$"),
            when(col("image_from") != "root", col("image_from")),
            lit(name),
        )
        exact_text = extract_exact_number_text(col("payload"), path, values[name].text)
        return when(values[name].kind == "DOUBLE", exact_text).otherwise(text)

    def parse_field(name: str) -> Column:
        result = read_column(values[name], spec, name)
        is_string = spec.schema[name].dataType == StringType()
        return (
            restore_precision(name, result)
            if is_string and not _is_id(spec, name)
            else result
        )

    def get_field_errors(name: str) -> Column:
        reason = get_read_error_reason(
            values[name],
            col(output_names[name]),
            spec.schema[name].dataType,
            is_id=_is_id(spec, name),
        )
        raw_value = restore_precision(name, restore_json_text(values[name].value))
        entry = (
            lit(name).alias("field"),
            reason.alias("reason"),
            raw_value.alias("raw_value"),
        )
        return when(reason.isNotNull(), array(struct(*entry))).otherwise(array())

    df = df.withColumns(
        {output_names[name]: parse_field(name) for name in output_names}
    )
    if report_losses:
        coerced_to_null = {
            name: is_present(values[name].value) & col(output_names[name]).isNull()
            for name in output_names
        }
        df = df.withColumns(
            {
                "lost_fields": get_matching_names(coerced_to_null),
                "unreadable": concat(*map(get_field_errors, output_names)),
            }
        )
    return df.drop(*temp_columns)


def has_keys(keys: Sequence[str]) -> Column:
    """Check whether all key columns are non-null."""
    return all_of(col(key).isNotNull() for key in keys)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    return df.where(has_keys(keys))


def apply_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Replace nulls with the table's defaults."""
    # Unlike `coalesce`, this keeps the columns nullable, which Arrow requires for the fields of a null struct.
    return df.withColumns(
        {
            name: when(
                isnull(name), lit(value).cast(spec.schema[name].dataType)
            ).otherwise(col(name))
            for name, value in spec.defaults.items()
        }
    )


def mark_tombstones(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert deletes to key-only tombstones so that deleted values do not propagate downstream."""
    is_upsert = ~col("is_delete")
    return changes.withColumns(
        {name: when(is_upsert, col(name)) for name in attribute_columns(changes, keys)}
    )


def decode_records(
    feed: DataFrame, spec: TableSpec, *, report_losses: bool = False
) -> DataFrame:
    """Decode all records, including invalid ones, adding the envelope, image, `is_delete` and the table's columns."""
    typed_df = conform_table(
        unwrap_changes(feed, exact_numbers=False), spec, report_losses=report_losses
    )
    filter_columns = [*spec.required, "unreadable"] if report_losses else spec.required
    return computed_once(
        typed_df.withColumn("is_delete", col("op") == DELETE), *filter_columns
    )


def decode_valid_records(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Decode a feed, keeping only well-formed records that have the table's required identifiers."""
    return drop_null_keys(decode_records(feed, spec), spec.required)


def change_columns(records: DataFrame, spec: TableSpec) -> list[str]:
    """Return the change metadata columns present in `records`, followed by the table's columns."""
    return [name for name in CHANGE_COLUMNS if name in records.columns] + spec.columns


def decode_changes(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Decode a feed's valid records into typed changes with defaults applied. Deletes keep their before-image."""
    records = decode_valid_records(feed, spec)
    return apply_defaults(records.select(change_columns(records, spec)), spec)


def decode_dimension(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Decode a feed into keyed full-row upserts and key-only tombstones."""
    return mark_tombstones(
        drop_null_keys(decode_changes(feed, spec), spec.keys), spec.keys
    )


def key_only_row(fields: Iterable[StructField], link: Link) -> Column:
    """Build a placeholder dimension struct with the fact's foreign key and nulls for all other `fields`."""
    fk_by_key = dict(zip(link.on, link.foreign_keys))
    return struct(
        *(
            (col(fk_by_key[f.name]) if f.name in fk_by_key else lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in fields
        )
    )


def decode_facts(
    feed: DataFrame, spec: TableSpec, dim_spec: TableSpec, link: Link
) -> DataFrame:
    """Decode every valid change, regardless of op, into a fact with a key-only nested dimension row."""
    return decode_changes(feed, spec).withColumn(
        link.into, key_only_row(dim_spec.schema, link)
    )


def deduplicate_by_seq(changes: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate on `seq` and `extra_keys`. Duplicates are also dropped map-side, which limits shuffle volume."""
    return changes.dropDuplicates(["seq", *extra_keys])


def _is_id(spec: TableSpec, name: str) -> bool:
    return name in spec.keys or name in spec.required


def _add_inspection_columns(
    df: DataFrame, values: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, InspectedValue], list[str]]:
    """Add temporary columns for each named value, its kind and its text.

    Return the DataFrame, an `InspectedValue` per name, and the names of the temporary columns.
    """
    temp_columns = {
        name: [f"_{field}_{name}" for field in InspectedValue._fields]
        for name in values
    }
    df = df.withColumns(
        {temp_columns[name][0]: value for name, value in values.items()}
    )
    derived_columns = (
        zip(names[1:], inspect_value(col(names[0]))[1:])
        for names in temp_columns.values()
    )
    df = df.withColumns(
        {name: column for pairs in derived_columns for name, column in pairs}
    )
    return (
        df,
        {name: InspectedValue(*map(col, temp_columns[name])) for name in values},
        sum(temp_columns.values(), []),
    )

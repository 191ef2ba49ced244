"""Tests for feed data quality reports. All malformed payloads are synthetic."""

import json

from changeflow.operators import quality
from changeflow.operators.decode import decode_valid_records
from changeflow.operators.ordering import order_by_log_coordinates
from changeflow.plans.shop import PROVIDERS
from changeflow.sources.logs import FEED_SCHEMA
from tests.support import (
    assert_rows_equal,
    make_envelope,
    make_feed_df,
    make_feed_row,
    make_df,
    timestamp_at_minute,
)


def test_field_profile_is_case_sensitive_and_reports_raw_json_types(spark):
    nested = json.loads("[" * 200 + "]" * 200)
    images = [
        {"id": 1, "name": None, "Name": [{"a": 1}, {"A": "x"}], "a.b`": 1.5},
        {"id": "2", "name": None, "😀": nested, "￮": {}},
    ]
    records = decode_valid_records(
        make_feed_df(spark, PROVIDERS, [*map(json.dumps, images), '{"name":"no key"}']),
        PROVIDERS,
    )
    expected = [
        ("id", "number", True, 1, 0, 0),
        ("id", "string", True, 1, 1, 1),
        ("name", "null", True, 2, 0, 1),
        ("description", "missing", True, 2, 0, 1),
        ("Name", "array", False, 1, 0, 0),
        ("a.b`", "number", False, 1, 0, 0),
        ("😀", "array", False, 1, 1, 1),
        ("￮", "object", False, 1, 1, 1),
    ]
    assert_rows_equal(
        quality.profile_fields(records.union(records), PROVIDERS), expected
    )


def test_length_checks_count_code_points_and_nulls_violate_only_not_null(spark):
    rows = [(1, 1, "😀" * 32, None), (2, None, "😀" * 33, ""), (2, None, "😀" * 33, "")]
    upserts = make_df(
        spark, rows, "seq bigint, id bigint, name string, description string"
    )
    violations = quality.find_constraint_violations(upserts, PROVIDERS.constraints)
    assert_rows_equal(violations, [(2, "id", "not_null"), (2, "name", "too_long")])


def test_reconciliation_counts_each_row_in_exactly_one_category(spark):
    payloads = {1: '{"id":1}', 2: "{", 3: make_envelope("d", {"id": 1}), 4: '{"id":1}'}
    rows = [make_feed_row(PROVIDERS, *record) for record in payloads.items()] + [
        (5, "other", "table", timestamp_at_minute(5), "{")
    ]
    row_counts = quality.reconcile_row_counts(
        make_df(spark, rows * 3, FEED_SCHEMA), PROVIDERS, cut=2
    )
    expected = {
        "delivered": 15,
        "strays": 3,
        "repeats": 8,
        "rejected": 1,
        "in_snapshot": 1,
        "deletes": 1,
        "upserts": 1,
    }
    assert_rows_equal(row_counts.select(*expected), [expected])


def test_log_files_are_ordered_numerically(spark):
    files = [
        "log.1000000",
        "log.999999",
        "log.0999999",
        "log.1234567890123456789",
        "log",
    ]
    payloads = [
        json.dumps({"after": {"id": 1}, "source": {"file": name, "pos": "4", "row": 0}})
        for name in files
    ]
    ordered = order_by_log_coordinates(
        decode_valid_records(make_feed_df(spark, PROVIDERS, payloads), PROVIDERS),
        ["id"],
    )
    assert_rows_equal(
        ordered.select("version_no", "file_no", "is_latest"),
        [(1, 999_999, False), (2, 1_000_000, True)],
    )

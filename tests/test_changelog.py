"""Tests for changelogs, upsert records and key lineage."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from changeflow.operators import changelog, records
from changeflow.operators.lineage import resolve_key_lineage
from changeflow.operators.ordering import find_log_gaps
from changeflow.spec import TableSpec
from tests.support import assert_rows_equal, make_df, timestamp_at_minute

LOG_SCHEMA = "seq bigint, op string, before_row struct<id bigint, name string>, after_row struct<id bigint, name string>"
SAMPLE_CHANGES = [
    (1, "c", None, (1, "a")),
    (2, "u", (1, "a"), (1, None)),
    (3, "u", None, (2, "é")),
    (4, "d", (1, None), None),
    (5, "u", (2, "é"), (3, "é")),
    (6, "U", (3, "é"), (3, "ignored")),
    (7, "c", None, (None, "no key")),
]


@pytest.fixture
def log(spark):
    return make_df(spark, SAMPLE_CHANGES, LOG_SCHEMA)


def test_emits_one_changelog_row_per_keyed_row_image(log):
    expected = [
        (1, "+I", 1),
        (2, "-U", 1),
        (2, "+U", 1),
        (3, "+U", 2),
        (4, "-D", 1),
        (5, "-D", 2),
        (5, "+I", 3),
    ]
    assert_rows_equal(
        changelog.to_typed_changelog(log, ["id"]).select("seq", "row_kind", "id"),
        expected,
    )


def test_upsert_records_keep_nulls_and_split_key_change_into_delete_and_insert(log):
    expected = [
        (1, '{"id":1}', '{"id":1,"name":"a"}'),
        (2, '{"id":1}', '{"id":1,"name":null}'),
        (3, '{"id":2}', '{"id":2,"name":"é"}'),
        (4, '{"id":1}', None),
        (5, '{"id":2}', None),
        (5, '{"id":3}', '{"id":3,"name":"é"}'),
    ]
    assert_rows_equal(
        records.to_upsert_records(changelog.to_keyed_changes(log, ["id"]), ["id"]),
        expected,
    )


def test_select_changelog_always_keeps_key_row_kind_and_seq(log):
    changelog_df = changelog.to_typed_changelog(log, ["id"])
    assert changelog.select_changelog(changelog_df, ["id"], "id", "*").columns == [
        "seq",
        "row_kind",
        "id",
        "name",
    ]
    selected_df = changelog.select_changelog(
        changelog_df, ["id"], "upper(name) AS loud", lit(1).alias("one")
    )
    assert_rows_equal(selected_df.where("seq = 1"), [(1, "+I", 1, "A", 1)])
    with pytest.raises(ValueError):
        changelog.select_changelog(changelog_df, ["id"], "id + 1 AS id")


def test_filter_emits_tombstones_only_for_previously_matching_rows(log):
    filtered_df = changelog.filter_changes(
        changelog.to_keyed_changes(log, ["id"]), ["id"], col("name") == "a", ["name"]
    )
    assert_rows_equal(filtered_df, [(1, False, 1, "a"), (2, True, 1, None)])


def test_rollback_uses_first_change_per_key_after_position(log):
    expected = [(1, "restore", "a", 2), (2, "unknown", None, 3), (3, "remove", None, 5)]
    assert_rows_equal(
        changelog.build_rollback_records(log, ["id"], position=1), expected
    )


def test_detects_gap_when_change_is_inconsistent_with_previous_change(spark):
    gap_changes = [
        (8, "c", None, (3, "x")),
        (9, "u", (3, "y"), (3, "z")),
        (10, "d", (1, None), None),
    ]
    gaps_df = find_log_gaps(
        changelog.to_typed_changelog(
            make_df(spark, SAMPLE_CHANGES + gap_changes, LOG_SCHEMA), ["id"]
        ),
        ["id"],
    )
    expected = [
        (8, 3, "insert_over_live", 5),
        (9, 3, "before_mismatch", 8),
        (10, 1, "change_after_removal", 4),
    ]
    assert_rows_equal(gaps_df, expected)


def test_compaction_purges_expired_tombstones_without_restoring_deleted_rows(spark):
    feed = [
        (1, "a", "v", 0),
        (2, "a", None, 1),
        (3, "b", "v", 0),
        (4, "c", None, 2),
        (5, "d", "v", 12),
    ]
    rows = [
        (*record, timestamp_at_minute(commit_minute)) for *record, commit_minute in feed
    ]
    schema = "seq bigint, msg_key string, msg_value string, committed_at timestamp"
    compacted_df = records.compact_records(
        make_df(spark, rows, schema), timedelta(minutes=10)
    )
    assert_rows_equal(compacted_df.select("seq"), [(3,), (4,), (5,)])


def test_upsert_records_round_trip(spark):
    columns_ddl = "shop string, item bigint, note string, at timestamp"
    spec = TableSpec(
        "retail", "stock", StructType.fromDDL(columns_ddl), keys=["shop", "item"]
    )
    rows = [
        (1, False, '"\\\n😀', 2**63 - 1, "", timestamp_at_minute(1)),
        (2, True, "", -1, None, None),
        (3, False, "north", 0, None, None),
    ]
    changes_df = make_df(spark, rows, f"seq bigint, is_delete boolean, {columns_ddl}")
    assert_rows_equal(
        records.from_upsert_records(
            records.to_upsert_records(changes_df, spec.keys), spec
        ),
        rows,
    )


def test_nested_messages_round_trip_and_malformed_messages_raise(spark):
    schema = "the_user struct<user_id int, seen_at timestamp>, note string"
    input_df = make_df(
        spark, [((1, timestamp_at_minute(0)), "x"), (None, None)], schema
    )
    messages_df = records.to_append_records(input_df, input_df.columns)
    expected_messages = [
        '{"theUser":{"userId":1,"seenAt":1772323200000},"note":"x"}',
        '{"theUser":null,"note":null}',
    ]
    assert_rows_equal(messages_df, [(message,) for message in expected_messages])
    assert_rows_equal(
        records.from_append_records(messages_df, input_df.schema), input_df
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        records.from_append_records(
            make_df(spark, [("{",)], "message string"), input_df.schema
        ).collect()


def test_lineage_resolves_long_chain_with_reused_ids(spark, sliced):
    hops = 150
    chain = [(seq, "u", (seq % 3, None), ((seq + 1) % 3, None)) for seq in range(hops)]
    # Many rows are re-keyed to the same id, which is re-keyed once more and then deleted.
    merge_changes = [(1000 + n, "u", (100 + n, None), (50, None)) for n in range(30)]
    final_changes = [
        (2000, "u", (50, None), (51, None)),
        (2001, "d", (51, None), None),
        (2002, "u", (51, None), (52, None)),
    ]
    expected = [
        (seq, seq % 3, (seq + 1) % 3, hops % 3, hops - seq, False)
        for seq in range(hops)
    ]
    expected += [(1000 + n, 100 + n, 50, 51, 2, True) for n in range(30)]
    expected += [(2000, 50, 51, 51, 1, True), (2002, 51, 52, 52, 1, False)]
    assert_rows_equal(
        resolve_key_lineage(
            make_df(
                spark, chain + chain[:5] + merge_changes + final_changes, LOG_SCHEMA
            ),
            "id",
        ),
        expected,
    )

"""Tests for current-state and history operators on a small changelog."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from changeflow.operators import history, state
from changeflow.operators.compare import diff_snapshots, reconcile
from changeflow.operators.decode import apply_defaults
from changeflow.operators.ordering import find_out_of_order_changes
from changeflow.plans.shop import USERS
from tests.support import assert_rows_equal, make_df, timestamp_at_minute

KEYS = ["id"]
CHANGES_SCHEMA = "seq bigint, is_delete boolean, id int, name string"

# Key 1: no-op update, update to null, delete, reinsert. Key 2: deleted twice. Key 3: deleted but never inserted.
SAMPLE_CHANGES = [
    (1, False, 1, "a"),
    (2, False, 1, "a"),
    (3, False, 1, None),
    (4, False, 2, "x"),
    (5, True, 1, None),
    (6, True, 2, None),
    (7, True, 2, None),
    (8, False, 1, None),
    (9, True, 3, None),
]


@pytest.fixture
def changes(spark):
    return make_df(spark, SAMPLE_CHANGES[::-1], CHANGES_SCHEMA)


def test_latest_state_uses_last_write_including_nulls(changes):
    assert_rows_equal(
        state.get_latest_state(changes.union(changes), KEYS), [(1, None, 8)]
    )


def test_state_as_of_log_positions(changes):
    expected = [(2, 1, "a", 2), (4, 1, None, 3), (4, 2, "x", 4)]
    assert_rows_equal(state.get_state_as_of(changes, KEYS, [7, 4, 0, 2, 4]), expected)


def test_net_changes_skip_keys_with_same_start_and_end_state(changes):
    assert_rows_equal(state.get_net_changes(changes, KEYS, 3, 9), [])
    assert_rows_equal(
        state.get_net_changes(changes, KEYS, 2, 5),
        [(1, "d", ("a",), None, 2), (2, "c", None, ("x",), 1)],
    )


def test_null_row_image_with_defaulted_column_converts_to_arrow_in_utc_session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "UTC")
    inserts = make_df(
        session,
        [(1, False, 1, None)],
        "seq bigint, is_delete boolean, user_id bigint, status int",
    )
    assert_rows_equal(
        state.get_net_changes(apply_defaults(inserts, USERS), USERS.keys, 0, 1),
        [(1, "c", None, (0,), 1)],
    )


def test_reinsert_creates_version_but_noop_update_does_not(changes):
    first_key_versions = [
        (1, 1, 1, 3, False, "a"),
        (1, 2, 3, 5, False, None),
        (1, 3, 8, None, True, None),
    ]
    assert_rows_equal(
        history.build_version_history(changes, KEYS),
        [*first_key_versions, (2, 1, 4, 6, False, "x")],
    )


def test_field_changes_require_consecutive_upserts(changes):
    assert_rows_equal(
        history.get_field_changes(changes, KEYS), [(3, "name", 1, 2, "a", None)]
    )


def test_soft_delete_retains_last_row_and_first_delete_position(changes):
    assert_rows_equal(
        history.build_soft_delete_table(changes, KEYS),
        [(1, None, 1, 8, False, None), (2, "x", 4, 4, True, 6)],
    )


@pytest.mark.parametrize("cut, name", [(6, None), (7, "x")])
def test_erasure_skips_keys_present_in_later_snapshot(spark, changes, cut, name):
    redacted = history.erase_deleted_attributes(
        changes, KEYS, make_df(spark, [(cut, False, 2, "x")], CHANGES_SCHEMA)
    )
    assert redacted.count() == len(SAMPLE_CHANGES)
    assert_rows_equal(
        redacted.where("seq IN (1, 4)").select("id", "name"), [(1, "a"), (2, name)]
    )


def test_daily_snapshots_order_by_log_position_not_commit_time(spark):
    rows = [
        (2, False, 1, "new", timestamp_at_minute(0)),
        (1, False, 1, "old", timestamp_at_minute(1440)),
        (3, True, 1, None, timestamp_at_minute(3 * 1440)),
    ]
    days = make_df(spark, [(date(2026, 3, day),) for day in (1, 2, 2, 4)], "day date")
    snapshots = history.build_daily_snapshots(
        make_df(spark, rows, f"{CHANGES_SCHEMA}, committed_at timestamp"), KEYS, days
    )
    assert_rows_equal(
        snapshots, [(date(2026, 3, 1), 1, "new", 2), (date(2026, 3, 2), 1, "new", 2)]
    )


def test_change_is_out_of_order_only_if_newer_change_arrived_strictly_earlier(spark):
    rows = [
        (seq, False, 1, timestamp_at_minute(minute))
        for seq, minute in [(1, 5), (2, 1), (3, 2), (4, 2), (5, 5)]
    ]
    late_changes = find_out_of_order_changes(
        make_df(
            spark, rows, "seq bigint, is_delete boolean, id int, arrived_at timestamp"
        ),
        KEYS,
    )
    assert_rows_equal(late_changes, [(1, 1, False, 4, 240_000, False)])


def test_applying_diff_reproduces_new_snapshot(spark):
    old_snapshot = make_df(
        spark,
        [(1, "a"), (2, "b"), (3, None), (4, None), (5, "e")],
        "id int, name string",
    )
    new_snapshot = make_df(
        spark,
        [(1, "A"), (3, None), (4, ""), (5, "e"), (6, None)],
        "id int, name string",
    )
    diff = diff_snapshots(old_snapshot, new_snapshot, KEYS)
    assert_rows_equal(diff.select("id", "op"), [(1, "u"), (2, "d"), (4, "u"), (6, "c")])
    upserts = diff.where(col("op") != "d").select("id", "after_row.*")
    assert_rows_equal(
        old_snapshot.join(diff, "id", "left_anti").union(upserts), new_snapshot
    )


def test_reconcile_classifies_each_mismatch_type(spark, changes):
    changelog = changes.union(
        make_df(spark, [(10, False, 5, "only here")], CHANGES_SCHEMA)
    )
    snapshot = make_df(spark, [(1, ""), (2, "x"), (4, None)], "id int, name string")
    expected = [
        (1, "different"),
        (2, "wrongly_removed"),
        (4, "never_logged"),
        (5, "extra"),
    ]
    assert_rows_equal(
        reconcile(snapshot, changelog, KEYS).select("id", "finding"), expected
    )

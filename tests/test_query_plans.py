"""Tests for physical plan properties that affect query scalability."""

import os
import re

import pytest

from changeflow.plans.catalog import discover_queries
from changeflow.plans.shop import USERS
from tests.support import add_file, data_dir, make_feed_row


@pytest.fixture
def plan_of(spark, capsys):
    def explain(name):
        discover_queries()[name](spark, data_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name, feeds",
    [
        ("decode_user_changes", 1),
        ("conform_recharge_rows", 1),
        ("user_typed_changelog", 1),
        ("user_latest_state", 1),
        ("orphan_recharges", 2),
        ("source_constraint_check", 2),
        ("feed_accounting", 2),
    ],
)
def test_payloads_are_parsed_once_without_python_udfs(plan_of, name, feeds):
    plan = plan_of(name)
    assert plan.count("parseJson") == feeds
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name, images", [("decode_user_changes", 1), ("user_typed_changelog", 2)]
)
def test_field_and_op_types_are_inferred_once(plan_of, name, images):
    assert plan_of(name).count("schemaOfVariant") == images * len(USERS.columns) + 1


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("orphan_recharges")
    for pushed_filter in (
        "EqualTo(db_name,topup)",
        "EqualTo(table_name,recharge_info)",
        "GreaterThan(seq,100000000000)",
    ):
        assert pushed_filter in plan
    assert not re.search("remark|username|arrived_at", plan)


def test_latest_state_uses_partial_aggregation_and_one_shuffle(plan_of):
    plan = plan_of("user_latest_state")
    assert plan.count("hashpartitioning") == 1
    assert "partial_max_by" in plan


@pytest.mark.parametrize("files, is_small", [(1, True), (os.cpu_count(), False)])
def test_deduplication_shuffles_once_and_only_small_logs_shuffle_before_parsing(
    spark, tmp_path, capsys, files, is_small
):
    for seq in range(files):
        add_file(tmp_path / "user_feed.parquet", [make_feed_row(USERS, seq, "{}")])
    discover_queries()["decode_user_changes"](spark, str(tmp_path)).explain()
    after_shuffle, _ = capsys.readouterr().out.split("hashpartitioning")
    assert ("parseJson" in after_shuffle) == is_small


def test_as_of_lookup_without_hot_keys_uses_one_shuffle_and_no_join(plan_of):
    plan = plan_of("enrichment_drift")
    assert plan.count("hashpartitioning") == 1
    assert "Join" not in plan


@pytest.mark.parametrize(
    "name",
    ["enrichment_drift", "late_change_report", "user_history", "provider_log_gaps"],
)
def test_hot_keys_are_partitioned_by_slice_with_only_broadcast_hash_joins(
    plan_of, sliced, name
):
    plan = plan_of(name)
    assert re.search(r"hashpartitioning\(\w+#\d+L, _slice", plan)
    assert set(re.findall(r"\w+Join|Cartesian", plan)) == {"BroadcastHashJoin"}

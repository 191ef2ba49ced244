"""Tests for scratch storage, versioned tables and keyed tables."""

import random
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from changeflow.concurrency import run_in_parallel
from changeflow.sinks import keyed_table
from changeflow.sinks.keyed_table import KeyedTable
from changeflow.sinks.targets import FileSink
from changeflow.storage import VersionedTable, materialize, scratch_path, scratch_scope
from changeflow.storage.files import Folder
from changeflow.storage.scratch import get_shared_dir
from changeflow.streaming.batches import follow
from tests.support import (
    assert_rows_equal,
    make_df,
    is_commit_rename,
    collect_rows,
    settings,
)

CHANGES_SCHEMA = "seq bigint, is_delete boolean, id int, name string"


def make_ids_df(spark, *values):
    return make_df(spark, [(value,) for value in values], "id bigint")


def with_injected_error(df):
    return df.where(raise_error("made to fail").isNull())


def test_scratch_uses_shared_dir_and_scope_deletes_only_its_own_files(spark):
    assert scratch_path(spark, "x").startswith(get_shared_dir(spark))
    unscoped_df = materialize(make_ids_df(spark, 1))
    with scratch_scope(spark):
        (scoped_df,) = run_in_parallel(
            spark, lambda: materialize(make_ids_df(spark, 2))
        )
        file = Path(scoped_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.exists()
    assert_rows_equal(unscoped_df, [(1,)])


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)


def test_folder_refuses_to_create_or_delete_preexisting_directory(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    folder = Folder(spark, tmp_path)
    with pytest.raises(FileExistsError):
        folder.create("theirs")
    with pytest.raises(PermissionError):
        folder.discard("theirs")


def test_tagged_writes_are_idempotent_and_support_time_travel(spark, tmp_path):
    VersionedTable(spark, tmp_path).append(make_ids_df(spark, 1), "first")
    VersionedTable(spark, tmp_path).append(make_ids_df(spark, 2), "second")
    table = VersionedTable(spark, tmp_path)
    table.append(make_ids_df(spark, 2), "second")
    assert_rows_equal(table.read(), [(1,), (2,)])
    table.replace(make_ids_df(spark, 3), "third")
    table.replace(make_ids_df(spark, 4), "third")
    assert_rows_equal(table.read(), [(3,)])
    assert_rows_equal(table.read(before="third"), [(1,), (2,)])


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.append(make_ids_df(spark, 1))
    with pytest.raises(ValueError, match="other columns"):
        table.append(make_df(spark, [("1",)], "id string"))


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_ids_df(spark, 1))
    with pytest.raises(Exception, match="made to fail"):
        table.replace(with_injected_error(spark.range(5)))
    assert_rows_equal(table.read(), [(1,)])
    table.append(make_ids_df(spark, 2))
    assert_rows_equal(VersionedTable(spark, tmp_path).read(), [(1,), (2,)])
    assert_rows_equal(spark.read.parquet(str(tmp_path)).select("id"), [(1,), (2,)])
    assert (
        table.unused_parts() == [str(path) for path in tmp_path.glob("_draft-*")] != []
    )


@pytest.mark.parametrize("crash", [RuntimeError, SystemExit])
def test_crash_before_commit_does_not_expose_uncommitted_data(
    spark, tmp_path, monkeypatch, crash
):
    original_move = Folder.move
    path = str(tmp_path / "table")

    def crash_on_commit(folder, source, destination):
        if is_commit_rename(source, destination):
            raise crash()
        original_move(folder, source, destination)

    for value in (1, 2):
        VersionedTable(spark, path).append(make_ids_df(spark, value))
    with monkeypatch.context() as patch, pytest.raises(crash):
        patch.setattr(Folder, "move", crash_on_commit)
        VersionedTable(spark, path).replace(make_ids_df(spark, 9))
    assert_rows_equal(VersionedTable(spark, path).read(), [(1,), (2,)])

    VersionedTable(spark, path).append(make_ids_df(spark, 3))
    stream = FileSink(spark, path).replay_log(
        spark, make_ids_df(spark).schema, streaming=True
    )
    streamed_rows = []
    follow(
        stream,
        lambda df, _: streamed_rows.extend(collect_rows(df)),
        str(tmp_path / "checkpoint"),
    ).awaitTermination()
    assert_rows_equal(streamed_rows, [(1,), (2,), (3,)])
    assert_rows_equal(spark.read.parquet(path).select("id"), streamed_rows)


def test_listing_live_parts_reads_one_commit_marker(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, tmp_path)
    read_text = Folder.read_text
    reads = []
    for value in range(6):
        table.append(make_ids_df(spark, value))
    monkeypatch.setattr(
        Folder,
        "read_text",
        lambda folder, name: reads.append(name) or read_text(folder, name),
    )
    assert len(VersionedTable(spark, tmp_path).live_parts()) == 6
    assert len(reads) == 1


def test_writer_expires_own_replaced_parts_and_reports_others_as_unused(
    spark, tmp_path
):
    VersionedTable(spark, tmp_path).replace(make_ids_df(spark, 1))
    table = VersionedTable(spark, tmp_path, retention=timedelta(0))
    for value in (2, 3, 4):
        table.replace(make_ids_df(spark, value), f"batch {value}")
    assert sorted(path.name[-1] for path in tmp_path.iterdir()) == ["1", "3", "4"]
    assert table.unused_parts() == [f"{tmp_path}/_replaced-000000001"]
    assert_rows_equal(table.read(before="batch 4"), [(3,)])


def test_replace_drops_partitions_missing_from_new_data(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, partition_by=["day"])
    table.replace(make_df(spark, [(1, "old"), (2, "old")], "day int, name string"))
    table.replace(
        make_df(spark, [(1, "new"), (None, "undated")], "day int, name string")
    )
    assert_rows_equal(table.read(), [(1, "new"), (None, "undated")])
    assert (tmp_path / "table_version=000000002" / "day=1").is_dir()
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).select("day", "name"), table.read()
    )


def test_files_per_partition_do_not_grow_with_task_count(spark, tmp_path):
    nine_partition_df = spark.range(0, 99, 1, 9).selectExpr("id", "id % 3 AS day")
    VersionedTable(spark, tmp_path, partition_by=["day"]).replace(nine_partition_df)
    assert len(list(tmp_path.glob("*/day=*/*.parquet"))) == 3


def test_small_lookup_avoids_shuffle_and_scan_does_not_grow_with_table_size(
    spark, tmp_path
):
    def count_scanned_rows(size):
        table = KeyedTable(spark, tmp_path / str(size), ["id"])
        table.start_from(
            spark.range(size).selectExpr("0L AS seq", f"id * 7919 % {size} AS id")
        )
        with settings(
            spark,
            {
                "spark.sql.adaptive.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            },
        ):
            matched_df = table.stored_changes(
                of=make_ids_df(spark, *range(0, size, size // 20))
            )
            assert len(matched_df.collect()) == 20
        plan = matched_df._jdf.queryExecution().executedPlan()
        assert "hashpartitioning" not in plan.toString()
        return plan.collectLeaves().head().metrics().apply("numOutputRows").value()

    assert count_scanned_rows(500_000) <= 1.1 * count_scanned_rows(50_000) < 15_000


def test_lookup_above_broadcast_limit_shuffles_few_unmatched_rows(
    spark, tmp_path, monkeypatch
):
    def count_shuffled_rows(plan):
        children = plan.children()
        records_written = plan.metrics().get("shuffleRecordsWritten")
        child_total = sum(
            count_shuffled_rows(children.apply(i)) for i in range(children.size())
        )
        return child_total + (
            records_written.get().value() if records_written.isDefined() else 0
        )

    monkeypatch.setattr(keyed_table, "_MAX_BROADCAST_KEYS", 400)
    table = KeyedTable(spark, tmp_path, ["id"])
    keys = range(0, 200_000, 100)
    table.start_from(spark.range(200_000).selectExpr("0L AS seq", "id"))
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        matched_df = table.stored_changes(
            of=make_df(spark, [(key,) for key in (None, 0, *keys)], "id int")
        )
        assert sorted(row.id for row in matched_df.collect()) == list(keys)
    assert (
        2 * len(keys)
        <= count_shuffled_rows(matched_df._jdf.queryExecution().executedPlan())
        < 4 * len(keys)
    )


def test_out_of_order_merges_keep_latest_state_and_compact_parts(spark, tmp_path):
    rng = random.Random(5)
    changes = [
        (seq, rng.random() < 0.3, rng.randrange(12), f"v{seq}")
        for seq in rng.sample(range(1, 99), 40)
    ]
    snapshot = [(0, False, key, "first") for key in range(5000)]
    table = KeyedTable(spark, tmp_path, ["id"], max_parts=3)
    table.start_from(make_df(spark, snapshot, CHANGES_SCHEMA))
    for start in (0, 10, 0, 20, 30, 10):
        table.merge(make_df(spark, changes[start : start + 10], CHANGES_SCHEMA))
    table.start_from(make_df(spark, [(100, False, 0, "too late")], CHANGES_SCHEMA))

    assert_rows_equal(
        table.read(),
        list({change[2]: change for change in snapshot + sorted(changes)}.values()),
    )
    parts = {Path(file).parent.name for file in table.stored_changes().inputFiles()}
    assert len(parts) <= 3
    assert (
        "table_version=000000001" in parts
    ), "small merges must not rewrite the large first part"


def test_read_after_small_merge_avoids_full_table_deduplication(
    spark, tmp_path, capsys
):
    snapshot = [(0, False, key, f"name {key}") for key in range(5000)]
    changes = [
        (1, True, 0, None),
        (3, False, 1, "newer"),
        (2, False, 1, "older"),
        (4, False, -1, "new key"),
    ]
    table = KeyedTable(spark, tmp_path, ["id"])
    table.start_from(make_df(spark, snapshot, CHANGES_SCHEMA))
    table.merge(make_df(spark, changes, CHANGES_SCHEMA).coalesce(1), fold_first=False)
    assert_rows_equal(table.read(), [changes[0], changes[1], changes[3], *snapshot[2:]])
    table.read().explain()
    assert "LeftAnti" in capsys.readouterr().out


def test_read_after_large_merge_does_not_sort_before_shuffle(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"])
    table.start_from(
        make_df(spark, [(0, False, key, "first") for key in range(50)], CHANGES_SCHEMA)
    )
    changes = [(1, False, key, "second") for key in range(50)]
    table.merge(make_df(spark, changes, CHANGES_SCHEMA))
    assert_rows_equal(table.read(), changes)
    _, pre_shuffle_plan = (
        table.read()._jdf.queryExecution().executedPlan().toString().split("Exchange")
    )
    assert "Sort" not in pre_shuffle_plan


def test_failed_merge_leaves_previous_version_readable(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"])
    table.start_from(make_df(spark, [(1, False, 1, "a")], CHANGES_SCHEMA))
    with pytest.raises(Exception, match="made to fail"):
        table.merge(
            with_injected_error(make_df(spark, [(2, True, 1, None)], CHANGES_SCHEMA))
        )
    assert_rows_equal(table.rows(), [(1, "a", 1)])

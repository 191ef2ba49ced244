"""End-to-end tests for the enrichment and replication jobs. All users and payloads are synthetic."""

import json
import time
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from changeflow.jobs.consumers import follow_replica
from changeflow.jobs.enrichment import (
    EnrichmentJob,
    backfill_enrichment,
    finish_enrichment,
    follow_enrichment,
)
from changeflow.jobs.envelopes import (
    backfill_from_envelopes,
    finish_from_envelopes,
    follow_from_envelopes,
)
from changeflow.jobs.intake import quarantine_feeds, replay_quarantine, write_full_feed
from changeflow.jobs.replication import backfill_replication, follow_replication
from changeflow.plans.enrichment.loading import load_recharge_messages
from changeflow.plans.shop import MESSAGE_FIELDS, PAYER_JOIN, RECHARGES, USERS
from changeflow.sinks.keyed_table import KeyedTable
from changeflow.sinks.targets import FileSink
from changeflow.sources.captured import CapturedTable, LogPosition, Snapshot
from changeflow.sources.logs import LogFolder
from changeflow.spec import Link, TableSpec
from changeflow.storage import VersionedTable
from tests.support import (
    add_file,
    assert_rows_equal,
    make_envelope,
    make_feed_row,
    collect_rows,
)

CUTOFF = 10
LOGIN = datetime(2026, 6, 29, 20, 15, 48, tzinfo=UTC)
PAID = datetime(2026, 1, 12, 23, 18, 6, tzinfo=UTC)
PAYMENT_JSON_SUFFIX = (
    '"price":380,"actionTime":1768259886000,"payMethod":2,"remark":"礼包"}'
)
MATCHED_MESSAGE = (
    '{"userInfo":{"userId":1,"username":"ann","phoneNum":"555-0101","loginTime":1782764148000,"status":0},'
    + PAYMENT_JSON_SUFFIX
)
UNMATCHED_MESSAGE = (
    '{"userInfo":{"userId":2,"username":null,"phoneNum":null,"loginTime":null,"status":null},'
    + PAYMENT_JSON_SUFFIX
)


def rename(seq, username, user_id=1):
    return make_feed_row(
        USERS, seq, make_envelope("u", after={"user_id": user_id, "username": username})
    )


def pay(seq):
    return make_feed_row(
        RECHARGES, seq, make_envelope("c", after={"id": seq, "user_id": 1})
    )


def read_rows_in_file_order(df):
    return [
        row
        for file in sorted(df.inputFiles())
        for row in pq.read_table(file, partitioning=None).to_pylist()
    ]


@pytest.fixture
def job(tmp_path):
    def make_captured_table(spec, rows):
        snapshot = Snapshot(
            add_file(tmp_path / f"{spec.name}-snapshot", rows, spec.schema), CUTOFF
        )
        return CapturedTable(
            spec, LogFolder(add_file(tmp_path / f"{spec.name}-log", [])), snapshot
        )

    recharges = make_captured_table(
        RECHARGES, [(key, key, 380, PAID, 2, "礼包") for key in (1, 2)]
    )
    return EnrichmentJob(
        recharges,
        make_captured_table(USERS, [(1, "ann", "555-0101", LOGIN, None)]),
        PAYER_JOIN,
        MESSAGE_FIELDS,
    )


@pytest.fixture
def target(spark, tmp_path):
    return FileSink(spark, str(tmp_path / "target"))


def deliver(table, *rows):
    add_file(Path(table.log.path), list(rows))


def test_backfill_is_idempotent_and_writes_expected_loadable_messages(
    spark, job, target, tmp_path
):
    deliver(
        job.dimension,
        rename(CUTOFF, "already in the snapshot"),
        make_feed_row(USERS, 11, "{"),
    )
    for _ in range(2):
        backfill_enrichment(spark, job, target, str(tmp_path / "quarantine"))
    assert_rows_equal(
        target.read(),
        [
            (CUTOFF, 1, "r", True, MATCHED_MESSAGE),
            (CUTOFF, 2, "r", False, UNMATCHED_MESSAGE),
        ],
    )
    assert_rows_equal(
        VersionedTable(spark, tmp_path / "quarantine").read(),
        [("user_info", 11, "malformed", "{")],
    )
    loaded = load_recharge_messages(spark, target, str(tmp_path / "loaded"))
    expected = [(True, LOGIN, PAID.date()), (False, None, PAID.date())]
    assert_rows_equal(loaded.select("dim_hit", "login_time", "action_date"), expected)


def test_backfill_rerun_writes_only_when_messages_change(spark, job, target, tmp_path):
    backfill = partial(
        backfill_enrichment, spark, job, target, str(tmp_path / "quarantine")
    )
    deliver(job.facts, pay(12))
    backfill()
    backfill()
    assert spark.read.parquet(str(tmp_path / "target")).count() == 3
    deliver(job.dimension, rename(11, "came late"))
    backfill()
    parquet_df = spark.read.parquet(str(tmp_path / "target"))
    assert_rows_equal(
        parquet_df.selectExpr("id", "message LIKE '%came late%'"),
        [(1, False), (2, False), (12, True)],
    )


def test_stream_enrichment_handles_misaligned_log_files_across_restart(
    spark, job, target, tmp_path
):
    def with_one_file_per_trigger(table):
        return replace(
            table, log=replace(table.log, options={"maxFilesPerTrigger": "1"})
        )

    job = replace(
        job,
        facts=with_one_file_per_trigger(job.facts),
        dimension=with_one_file_per_trigger(job.dimension),
    )
    for payments, user_files in [
        ([21, 31, 41], [[20], [30]]),
        ([50, 61], [[40, 50, 60, 70]]),
    ]:
        deliver(job.facts, *map(pay, payments))
        for positions in user_files:
            time.sleep(0.02)
            deliver(job.dimension, *(rename(seq, f"as of {seq}") for seq in positions))
        follow_enrichment(
            spark, job, target, f"{tmp_path}/quarantine", f"{tmp_path}/checkpoint"
        ).awaitTermination()
    finish_enrichment(spark, job, target, f"{tmp_path}/checkpoint")
    usernames = (
        target.read()
        .where(f"seq > {CUTOFF}")
        .selectExpr("seq", "get_json_object(message, '$.userInfo.username')")
    )
    assert_rows_equal(
        usernames, [(seq, f"as of {seq // 10}0") for seq in (21, 31, 41, 50, 61)]
    )


def test_jsonl_backfill_enriches_using_only_log_coordinates(
    spark, job, target, tmp_path
):
    def make_json_line(spec, file_no, **row):
        source = {
            "db": spec.database,
            "table": spec.name,
            "file": f"log.{file_no}",
            "pos": 2**62,
            "row": 0,
        }
        return json.dumps({"after": {"user_id": 1, **row}, "source": source})

    def with_jsonl_source(table, *lines):
        (path := tmp_path / f"{table.spec.name}.jsonl").write_text("\n".join(lines))
        return CapturedTable(
            table.spec,
            LogFolder(str(path), "text"),
            replace(table.snapshot, cut=cutoff),
        )

    cutoff = LogPosition(7, 2**62, 0)
    bare_payload = '{"user_id":1}'
    users = with_jsonl_source(
        job.dimension,
        make_json_line(USERS, 10, username="a"),
        make_json_line(USERS, 10, username="b"),
        "{",
    )
    payments = [
        make_json_line(RECHARGES, file_no, id=file_no) for file_no in (7, 9, 10, 10)
    ]
    recharges = with_jsonl_source(
        job.facts, *payments, make_json_line(USERS, 11), bare_payload
    )
    backfill_from_envelopes(
        spark,
        replace(job, facts=recharges, dimension=users),
        target,
        f"{tmp_path}/quarantine",
    )
    usernames = target.read().selectExpr(
        "file_no", "id", "get_json_object(message, '$.userInfo.username')"
    )
    assert_rows_equal(
        usernames, [(7, 1, "ann"), (7, 2, None), (9, 9, "ann"), (10, 10, "b")]
    )
    rejects = [
        ("user_info", "malformed", "{"),
        ("recharge_info", "missing_coordinates", bare_payload),
    ]
    assert_rows_equal(VersionedTable(spark, tmp_path / "quarantine").read(), rejects)


def test_jsonl_stream_waits_for_lagging_feed_across_restart(
    spark, job, target, tmp_path
):
    def make_json_line(spec, file_offset, pos, row_no=0, **row):
        source = {
            "db": spec.database,
            "table": spec.name,
            "file": f"log.{first_file_no + file_offset}",
            "pos": pos,
            "row": row_no,
        }
        return json.dumps({"after": {"user_id": 1, **row}, "source": source})

    def with_jsonl_source(table):
        log = LogFolder(str(tmp_path / table.spec.name), "text")
        Path(log.path).mkdir()
        return CapturedTable(
            table.spec,
            log,
            replace(table.snapshot, cut=LogPosition(first_file_no, 50, 0)),
        )

    first_file_no = 2**40
    max_pos = 2**32 - 1
    bare_payload = '{"user_id":1}'
    job = replace(
        job,
        facts=with_jsonl_source(job.facts),
        dimension=with_jsonl_source(job.dimension),
    )
    out_of_range_payload = make_json_line(USERS, 0, 2**32)
    coordinates_by_id = {3: (0, 50), 4: (0, 60), 5: (0, max_pos, 4095), 6: (1, 4)}
    payments = [
        make_json_line(RECHARGES, *coordinates, id=key)
        for key, coordinates in coordinates_by_id.items()
    ]
    runs = [
        (
            [*payments, bare_payload],
            [
                make_json_line(USERS, 0, 60, 1, username="a"),
                "{",
                "{",
                "[",
                out_of_range_payload,
            ],
        ),
        (
            payments[-1:],
            [
                make_json_line(USERS, 0, max_pos, 4094, username="b"),
                make_json_line(USERS, 1, 4, username="c"),
            ],
        ),
    ]
    for run_index, batches in enumerate(runs):
        for table, lines in zip((job.facts, job.dimension), batches):
            Path(table.log.path, f"{run_index}.jsonl").write_text("\n".join(lines))
        follow_from_envelopes(
            spark, job, target, f"{tmp_path}/quarantine", f"{tmp_path}/checkpoint"
        ).awaitTermination()
    finish_from_envelopes(spark, job, target, f"{tmp_path}/checkpoint")

    usernames = target.read().selectExpr(
        "id", "run_no", "get_json_object(message, '$.userInfo.username')"
    )
    assert_rows_equal(
        usernames,
        [(1, 1, "ann"), (2, 1, None), (4, 1, "ann"), (5, 2, "b"), (6, 2, "c")],
    )
    rejects = [
        ("malformed", "{"),
        ("malformed", "["),
        ("position_out_of_range", out_of_range_payload),
        ("missing_coordinates", bare_payload),
    ]
    assert_rows_equal(
        VersionedTable(spark, tmp_path / "quarantine").read().drop("table_name"),
        rejects,
    )


def test_enrichment_resumes_from_checkpoint_without_snapshots(
    spark, job, target, tmp_path, run_with_crashes
):
    paths = str(tmp_path / "quarantine"), str(tmp_path / "checkpoint")
    deliver(job.dimension, rename(12, "bea"))
    deliver(job.facts, pay(11), pay(12), pay(12), make_feed_row(RECHARGES, 13, None))
    run_with_crashes(partial(follow_enrichment, spark, job, target, *paths))
    initial_rows = collect_rows(target.read())

    missing_snapshot = Snapshot(str(tmp_path / "no such snapshot"), CUTOFF)
    job = replace(
        job,
        facts=replace(job.facts, snapshot=missing_snapshot),
        dimension=replace(job.dimension, snapshot=missing_snapshot),
    )
    deliver(job.facts, pay(14))
    for _ in range(2):
        follow_enrichment(spark, job, target, *paths).awaitTermination()
        finish_enrichment(spark, job, target, paths[1])

    rows = collect_rows(target.read())
    usernames = [(row[1], json.loads(row[4])["userInfo"]["username"]) for row in rows]
    assert_rows_equal(
        usernames, [(1, "ann"), (2, None), (11, "ann"), (12, "bea"), (14, "bea")]
    )
    assert set(initial_rows) < set(rows)
    assert_rows_equal(
        VersionedTable(spark, paths[0]).read(), [("recharge_info", 13, "empty", None)]
    )


def test_enrichment_and_replication_support_custom_tables_without_snapshots(
    spark, tmp_path
):
    def make_captured_table(name, ddl, keys, required, seq, row):
        spec = TableSpec("retail", name, StructType.fromDDL(ddl), keys, required)
        log_path = add_file(
            tmp_path / name, [make_feed_row(spec, seq, make_envelope("c", after=row))]
        )
        return CapturedTable(spec, LogFolder(log_path))

    # Use common column names that could collide with an operator's internal columns.
    item = {"shop": "north", "key": 4, "image": "a.png", "value": 1.5}
    sale = {
        "receipt": "r1",
        "source": "north",
        "item_no": 4,
        "reason": "gift",
        "message": None,
    }
    stock = make_captured_table(
        "stock",
        "shop string, key int, image string, value double",
        ["shop", "key"],
        [],
        1,
        item,
    )
    sales_ddl = (
        "receipt string, source string, item_no bigint, reason string, message string"
    )
    sales = make_captured_table(
        "sales", sales_ddl, ["receipt"], ["source", "item_no"], 2, sale
    )
    job = EnrichmentJob(
        sales,
        stock,
        Link(["shop", "key"], "item", ["source", "item_no"]),
        ["reason", "message", "item"],
    )
    enrichment_sink, replication_sink = (
        FileSink(spark, str(tmp_path / name)) for name in ("enriched", "replicated")
    )

    follow_enrichment(
        spark, job, enrichment_sink, f"{tmp_path}/quarantine", f"{tmp_path}/checkpoint"
    ).awaitTermination()
    finish_enrichment(spark, job, enrichment_sink, f"{tmp_path}/checkpoint")
    backfill_replication(spark, stock, replication_sink)
    assert json.loads(enrichment_sink.read().first().message) == {
        "reason": "gift",
        "message": None,
        "item": item,
    }
    record = replication_sink.read().first()
    assert (record.msg_key, json.loads(record.msg_value)) == (
        '{"shop":"north","key":4}',
        item,
    )


def test_rejects_invalid_enrichment_config(job):
    with pytest.raises(ValueError, match="same log position"):
        replace(
            job, facts=replace(job.facts, snapshot=Snapshot("elsewhere", CUTOFF + 1))
        )
    with pytest.raises(ValueError, match="must require"):
        replace(job, facts=replace(job.facts, spec=replace(RECHARGES, required=["id"])))


def test_replication_preserves_per_key_order_across_files_and_is_idempotent(
    spark, job, target
):
    deliver(
        job.dimension,
        *(rename(seq, "x", user_id=1 if seq % 2 else seq) for seq in range(400, 0, -1)),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for _ in range(2):
            backfill_replication(spark, job.dimension, target, numbered=True)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows = read_rows_in_file_order(target.read())
    hot_key_records = [
        (row["record_no"], row["seq"])
        for row in rows
        if row["msg_key"] == '{"user_id":1}'
    ]
    assert hot_key_records == list(enumerate([CUTOFF, *range(11, 400, 2)], 1))
    assert len(target.read().inputFiles()) == 8


def test_replica_applies_projected_changes(
    spark, job, target, tmp_path, run_with_crashes
):
    projection = ["upper(username) AS username"]
    publish = partial(
        follow_replication,
        spark,
        job.dimension,
        target,
        str(tmp_path / "publisher"),
        select=projection,
    )
    replica = KeyedTable(spark, tmp_path / "replica", USERS.keys)
    consume = partial(
        follow_replica, spark, target, USERS, replica, str(tmp_path / "consumer")
    )
    key_update = make_feed_row(
        USERS, 13, make_envelope("u", {"user_id": 2}, {"user_id": 3, "username": "cy"})
    )
    for batch, expected in [
        ([rename(11, "bea", 2)], (2, "BEA")),
        ([key_update], (3, "CY")),
    ]:
        deliver(job.dimension, *batch)
        run_with_crashes(publish)
        consume().awaitTermination()
        assert_rows_equal(
            replica.rows().select("user_id", "username"), [(1, "ANN"), expected]
        )
    assert target.read().count() == 4


def test_full_feed_writes_snapshot_rows_before_log_records(spark, job, tmp_path):
    deliver(
        job.dimension,
        rename(12, "x"),
        rename(CUTOFF, "skipped"),
        make_feed_row(USERS, 11, None),
        rename(12, "x"),
    )
    feed = VersionedTable(spark, tmp_path / "feed")
    write_full_feed(spark, [job.dimension, job.facts], feed)
    assert [row["seq"] for row in read_rows_in_file_order(feed.read())] == [
        CUTOFF,
        CUTOFF,
        CUTOFF,
        11,
        12,
    ]
    assert len(feed.live_parts()) == 1


def test_replay_removes_only_recovered_records_from_quarantine(spark, job, tmp_path):
    double_encoded = make_feed_row(USERS, 2, json.dumps('{"user_id":5}'))
    deliver(
        job.dimension,
        rename(1, "good"),
        double_encoded,
        double_encoded,
        make_feed_row(USERS, 3, "{"),
    )
    accepted, quarantine, recovered = (
        VersionedTable(spark, tmp_path / name) for name in ("good", "bad", "recovered")
    )
    for _ in range(2):
        quarantine_feeds(spark, {"users": job.dimension}, accepted, quarantine)
        replay_quarantine({"users": USERS}, quarantine, recovered)
    assert_rows_equal(accepted.read().drop("feed"), [rename(1, "good")])
    assert_rows_equal(
        recovered.read(),
        [("users", *make_feed_row(USERS, 2, '{"user_id":5}'), "unquoted")],
    )
    assert_rows_equal(quarantine.read().select("seq", "reason"), [(3, "malformed")])

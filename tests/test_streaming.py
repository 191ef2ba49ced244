"""Tests that streaming results match batch results regardless of micro-batch boundaries or crashes."""

import random
import time
from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql.functions import col

from changeflow.operators.enrich import enrich_as_of, enrich_with_wait
from changeflow.plans.shop import RECHARGES, USERS
from changeflow.sinks.day_folders import DatePartitionedTable
from changeflow.sinks.keyed_table import KeyedTable
from changeflow.sinks.targets import FileSink
from changeflow.sources.logs import FEED_SCHEMA
from changeflow.spec import Link
from changeflow.streaming.enrich import BufferedLookup, StreamingLookup, enrich_stream
from changeflow.streaming.history import HistoryTable
from changeflow.streaming.landing import land_feeds, read_landed
from changeflow.streaming.publish import maintain_state, write_newer_upserts
from changeflow.streaming.totals import RunningTotals
from changeflow.streaming.view import EnrichedView
from changeflow.streaming.volume import VolumeCounts
from tests.support import (
    add_file,
    assert_rows_equal,
    make_feed_row,
    make_df,
    timestamp_at_minute,
)

USER_JOIN = Link(on=["key"], into="user")
USER_CHANGES_SCHEMA = (
    "seq bigint, arrived_at timestamp, is_delete boolean, key bigint, name string"
)
FACT_CHANGES_SCHEMA = "seq bigint, arrived_at timestamp, is_delete boolean, id bigint, key bigint, price int"


class FileStreamInput:
    """A Parquet streaming source over a directory that tests write batches to."""

    def __init__(self, spark, input_dir, schema):
        input_dir.mkdir()
        self.deliver = partial(add_file, input_dir, schema=schema)
        self.stream = spark.readStream.schema(schema).parquet(str(input_dir))


@pytest.fixture
def users(spark, tmp_path):
    return FileStreamInput(spark, tmp_path / "users", USER_CHANGES_SCHEMA)


@pytest.fixture
def facts(spark, tmp_path):
    return FileStreamInput(spark, tmp_path / "facts", FACT_CHANGES_SCHEMA)


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def target(spark, tmp_path):
    return FileSink(spark, str(tmp_path / "target"))


def generate_random_changes(seed):
    """Generate unordered user and fact changes, using narrow key, sequence and time ranges to force ties."""
    rng = random.Random(seed)

    def make_change_metadata(seq):
        return seq, timestamp_at_minute(rng.randrange(30)), rng.random() < 0.35

    return (
        [
            (*make_change_metadata(seq), rng.randrange(5), f"v{seq}")
            for seq in rng.sample(range(1, 70), 36)
        ],
        [
            (
                *make_change_metadata(seq),
                rng.randrange(15),
                rng.randrange(6),
                rng.choice([None, 3, 2**31 - 1]),
            )
            for seq in rng.sample(range(1, 70), 48)
        ],
    )


def make_overlapping_batches(changes, num_batches):
    """Split changes into batches, each repeating the last few records of the previous batch."""
    batch_size = len(changes) // num_batches
    return [
        changes[max(0, i * batch_size - 4) : (i + 1) * batch_size]
        for i in range(num_batches)
    ]


def latest_by_key(changes):
    return {change[3]: change for change in sorted(changes)}


@pytest.mark.parametrize("by, column", [("seq", 0), ("arrived_at", 1)])
def test_streaming_lookup_matches_as_of_join_for_ordered_batches(
    spark, users, facts, target, checkpoint, by, column
):
    user_changes, fact_changes = generate_random_changes(seed=column)
    merged = sorted(
        [(row[column], 0, row) for row in user_changes]
        + [(row[column], 1, row) for row in fact_changes]
    )
    expected_count = 0
    for batch in (merged[:1], merged[1:30], merged[30:55], merged[55:]):
        for side, source in enumerate((users, facts)):
            source.deliver([row for _, row_side, row in batch if row_side == side])
        lookup = StreamingLookup(spark, USER_JOIN, target.publish, checkpoint, by)
        enrich_stream(facts.stream, users.stream, lookup).awaitTermination()
        expected_count += sum(row_side for _, row_side, _ in batch)
        assert target.read().count() == expected_count
    input_dfs = make_df(spark, fact_changes, FACT_CHANGES_SCHEMA), make_df(
        spark, user_changes, USER_CHANGES_SCHEMA
    )
    assert_rows_equal(target.read(), enrich_as_of(*input_dfs, USER_JOIN, by=by))


def test_buffered_lookup_handles_crashes_and_uneven_input_rates(
    spark, users, facts, target, checkpoint, run_with_crashes
):
    user_changes, fact_changes = (
        sorted(changes, key=lambda row: row[1])
        for changes in generate_random_changes(seed=2)
    )
    max_wait = timedelta(minutes=4)
    make_lookup = partial(
        BufferedLookup,
        spark,
        USER_JOIN,
        target.publish,
        checkpoint,
        "arrived_at",
        max_wait,
    )
    for user_batch, fact_batch in [
        (user_changes[:12], fact_changes[:30]),
        (user_changes[12:], fact_changes[29:40]),
    ]:
        users.deliver(user_batch)
        facts.deliver(fact_batch)
        run_with_crashes(
            lambda: enrich_stream(facts.stream, users.stream, make_lookup())
        )
    facts.deliver(fact_changes[40:])
    enrich_stream(facts.stream, users.stream, make_lookup()).awaitTermination()
    assert 0 < target.read().count() < len(fact_changes)

    make_lookup().release_all()
    make_lookup().release_all()
    input_dfs = make_df(spark, fact_changes, FACT_CHANGES_SCHEMA), make_df(
        spark, user_changes, USER_CHANGES_SCHEMA
    )
    assert_rows_equal(target.read(), enrich_with_wait(*input_dfs, USER_JOIN, max_wait))


def test_zero_max_lead_emits_buffered_facts_strictly_after_deadline(
    spark, users, facts, target, checkpoint
):
    lookup = BufferedLookup(
        spark,
        USER_JOIN,
        target.publish,
        checkpoint,
        "arrived_at",
        timedelta(minutes=10),
        max_lead=0,
    )

    def process_and_read_output(source, rows):
        source.deliver(rows)
        enrich_stream(facts.stream, users.stream, lookup).awaitTermination()
        return target.read().select("key", "user.name")

    def make_fact(key, arrival_minute):
        return key, timestamp_at_minute(arrival_minute), False, key, key, 0

    assert_rows_equal(
        process_and_read_output(
            facts, [make_fact(1, 0), make_fact(2, 0), make_fact(3, 10)]
        ),
        [],
    )
    assert_rows_equal(
        process_and_read_output(
            users, [(1, timestamp_at_minute(10), False, 1, "just in time")]
        ),
        [],
    )
    assert_rows_equal(
        process_and_read_output(facts, [make_fact(4, 21)]),
        [(1, "just in time"), (2, None), (3, None)],
    )


@pytest.mark.parametrize("max_lead, emitted", [(None, []), (10, [(1,)])])
def test_max_lead_limits_buffering_when_dimension_is_idle(
    spark, users, facts, target, checkpoint, max_lead, emitted
):
    facts.deliver(
        [(seq, timestamp_at_minute(0), False, seq, 1, 0) for seq in (1, 10, 20)]
    )
    lookup = BufferedLookup(
        spark, USER_JOIN, target.publish, checkpoint, max_lead=max_lead
    )
    enrich_stream(facts.stream, users.stream, lookup).awaitTermination()
    assert_rows_equal(target.read().select("seq"), emitted)


def test_dimension_with_backlog_is_not_treated_as_idle(
    spark, users, facts, target, checkpoint, tmp_path
):
    for batch in ([], [(5, timestamp_at_minute(0), False, 1, "read later")]):
        users.deliver(batch)
        time.sleep(0.02)
    facts.deliver([(seq, timestamp_at_minute(0), False, seq, 1, 0) for seq in (10, 20)])
    throttled_df = (
        spark.readStream.schema(USER_CHANGES_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "users"))
    )
    lookup = BufferedLookup(spark, USER_JOIN, target.publish, checkpoint, max_lead=0)
    enrich_stream(facts.stream, throttled_df, lookup).awaitTermination()
    lookup.release_all()
    assert_rows_equal(
        target.read().select("seq", "user.name"),
        [(10, "read later"), (20, "read later")],
    )


def test_state_holds_latest_change_per_key_after_each_batch(
    spark, users, checkpoint, tmp_path, run_with_crashes
):
    table, seen = KeyedTable(spark, tmp_path / "table", ["key"]), []
    for batch in make_overlapping_batches(generate_random_changes(seed=3)[0], 3):
        users.deliver(batch)
        run_with_crashes(partial(maintain_state, users.stream, table, checkpoint))
        seen += batch
        assert_rows_equal(
            table.read(),
            [(seq, *rest) for seq, _, *rest in latest_by_key(seen).values()],
        )


def test_view_updates_on_fact_and_dimension_changes(
    spark, users, facts, checkpoint, tmp_path, run_with_crashes
):
    seen_users, seen_facts = [(0, timestamp_at_minute(0), False, 1, "first")], [
        (0, timestamp_at_minute(0), False, 99, 1, 5)
    ]
    view = EnrichedView(spark, str(tmp_path / "view"), ["id"], USER_JOIN)
    view.start_from(
        make_df(spark, seen_facts, FACT_CHANGES_SCHEMA),
        make_df(spark, seen_users, USER_CHANGES_SCHEMA),
    )
    for user_batch, fact_batch in zip(
        *(
            make_overlapping_batches(changes, 2)
            for changes in generate_random_changes(seed=4)
        )
    ):
        users.deliver(user_batch)
        facts.deliver(fact_batch)
        run_with_crashes(partial(view.follow, facts.stream, users.stream, checkpoint))
        seen_users += user_batch
        seen_facts += fact_batch
        names = {
            key: name
            for _, _, is_delete, key, name in latest_by_key(seen_users).values()
            if not is_delete
        }
        expected = [
            (row[3], row[4], names.get(row[4]))
            for row in latest_by_key(seen_facts).values()
            if not row[2]
        ]
        assert_rows_equal(view.read().select("id", "key", "user.name"), expected)


def test_large_batch_rewrites_view_and_small_batch_appends(
    spark, users, facts, checkpoint, tmp_path, run_with_crashes
):
    now = timestamp_at_minute(0)
    seen_users = [(0, now, False, key, "first") for key in range(40)]
    seen_facts = [(0, now, False, fact_id, fact_id % 40, 5) for fact_id in range(400)]
    view = EnrichedView(spark, str(tmp_path / "view"), ["id"], USER_JOIN)
    view.start_from(
        make_df(spark, seen_facts, FACT_CHANGES_SCHEMA),
        make_df(spark, seen_users, USER_CHANGES_SCHEMA),
    )

    def process_and_count_stored_rows(user_batch, fact_batch):
        users.deliver(user_batch)
        facts.deliver(fact_batch)
        run_with_crashes(partial(view.follow, facts.stream, users.stream, checkpoint))
        seen_users.extend(user_batch)
        seen_facts.extend(fact_batch)
        names = {
            key: name
            for _, _, is_delete, key, name in latest_by_key(seen_users).values()
            if not is_delete
        }
        expected = [
            (row[3], row[4], names.get(row[4]))
            for row in latest_by_key(seen_facts).values()
            if not row[2]
        ]
        assert_rows_equal(view.read().select("id", "key", "user.name"), expected)
        return spark.read.parquet(*view.read().inputFiles()).count()

    renamed_users = [(100 + key, now, key == 3, key, "second") for key in range(30)]
    assert (
        process_and_count_stored_rows(
            renamed_users, [(200, now, True, 0, 0, None), (201, now, False, 1, 35, 5)]
        )
        == 400
    )
    late_and_updated_users = [
        (50, now, False, 3, "late"),
        (300, now, False, 1, "third"),
    ]
    late_and_reassigned_facts = [
        (51, now, False, 0, 0, 5),
        (301, now, False, 2, 4, 5),
        (302, now, False, 2, 1, 5),
    ]
    assert (
        process_and_count_stored_rows(late_and_updated_users, late_and_reassigned_facts)
        == 400 + 2 * 10 + 2
    )


def test_running_totals_retract_updated_and_deleted_rows(
    spark, facts, checkpoint, tmp_path, run_with_crashes
):
    seen = [
        (0, timestamp_at_minute(99), False, fact_id, fact_id % 7, 5)
        for fact_id in range(10)
    ]
    totals = RunningTotals(
        spark,
        str(tmp_path / "totals"),
        ["id"],
        group="key",
        amount="price",
        time="arrived_at",
    )
    totals.start_from(make_df(spark, seen, FACT_CHANGES_SCHEMA))
    for batch in make_overlapping_batches(generate_random_changes(seed=5)[1], 2):
        facts.deliver(batch)
        run_with_crashes(partial(totals.follow, facts.stream, checkpoint))
        seen += batch
        groups = defaultdict(list)
        for _, paid_at, is_delete, _, key, price in latest_by_key(seen).values():
            if not is_delete:
                groups[key].append((price or 0, paid_at))
        expected = [
            (key, len(rows), sum(p for p, _ in rows), max(t for _, t in rows))
            for key, rows in groups.items()
        ]
        assert_rows_equal(totals.read(), expected)


def test_history_table_merges_late_arriving_changes(
    spark, users, checkpoint, tmp_path, run_with_crashes
):
    changes = generate_random_changes(seed=6)[0]
    history = HistoryTable(spark, str(tmp_path / "history"), ["key"])
    for batch in make_overlapping_batches(changes, 4):
        users.deliver(batch)
        run_with_crashes(partial(history.follow, users.stream, checkpoint))
    expected = []
    for seq, _, is_delete, key, name in changes:
        later_changes = [
            (row[0], "removal" if row[2] else "put")
            for row in changes
            if row[3] == key and row[0] > seq
        ]
        if not is_delete:
            expected.append((key, seq, *min(later_changes, default=(None, None)), name))
    assert_rows_equal(history.read(), expected)


def test_stale_and_duplicate_upserts_are_skipped_across_batches(
    spark, target, checkpoint, tmp_path, run_with_crashes
):
    source = FileStreamInput(
        spark, tmp_path / "records", "seq bigint, msg_key string, msg_value string"
    )
    first_batch = [(5, "a", None), (5, "b", "moved"), (1, "a", "early")]
    second_batch = [
        (3, "a", "late"),
        (5, "b", "moved"),
        (6, "b", "new"),
        (2, "c", "other key"),
    ]
    for batch in (first_batch, second_batch):
        source.deliver(batch)
        run_with_crashes(
            partial(write_newer_upserts, source.stream, target, checkpoint)
        )
    assert_rows_equal(target.read(), first_batch + second_batch[2:])


def test_volume_counts_ignore_late_duplicates(
    spark, checkpoint, tmp_path, run_with_crashes
):
    source = FileStreamInput(
        spark,
        tmp_path / "feed",
        "seq bigint, op string, committed_at timestamp, arrived_at timestamp",
    )
    changes = [
        (
            seq,
            "cudX"[seq % 4],
            timestamp_at_minute(seq % 3 * 60),
            timestamp_at_minute(seq * 500),
        )
        for seq in range(24)
    ]
    counts = VolumeCounts(spark, str(tmp_path / "counts"))
    for batch in (changes[:16], changes[:3] + changes[12:] * 2):
        source.deliver(batch)
        run_with_crashes(partial(counts.follow, {"one": source.stream}, checkpoint))
    expected_counts = Counter((hour, op) for _, op, hour, _ in changes)
    hours = {hour for hour, _ in expected_counts}
    assert_rows_equal(
        counts.read(),
        [
            ("one", hour, *(expected_counts[hour, op] for op in "cudX"))
            for hour in hours
        ],
    )


def test_uncommitted_files_from_aborted_write_are_not_landed(spark, tmp_path):
    # Completed task output is staged here until the job commits.
    add_file(
        tmp_path / "_temporary/0/task_1_0001_m_000000/arrival_date=2026-03-01",
        [(1,)],
        "seq bigint",
    )
    table = DatePartitionedTable(spark, str(tmp_path), identity=["seq"])
    df = make_df(
        spark, [(1, timestamp_at_minute(0).date())], "seq bigint, arrival_date date"
    )
    table.insert(table.unseen(df))
    assert_rows_equal(spark.read.parquet(str(tmp_path)), df)


def test_landing_is_idempotent_after_checkpoint_loss(spark, tmp_path):
    source = FileStreamInput(spark, tmp_path / "feed", FEED_SCHEMA)
    landing_dir = tmp_path / "landed"
    first_batch = [
        make_feed_row(USERS, 1, None),
        make_feed_row(USERS, 1, None),
        make_feed_row(RECHARGES, 2, "other table"),
    ]

    def run_landing(checkpoint_name):
        feeds = {"one": source.stream, "two": source.stream.where(col("seq") == 1)}
        land_feeds(
            feeds,
            USERS.database,
            [USERS.name],
            str(landing_dir),
            str(tmp_path / checkpoint_name),
        ).awaitTermination()

    for batch in (
        first_batch,
        [*first_batch, make_feed_row(USERS, 3, "{", arrived=1440)],
    ):
        source.deliver(batch)
        run_landing("checkpoint")
    run_landing("another checkpoint")
    landed_df = read_landed(spark, str(landing_dir))
    assert_rows_equal(
        landed_df.select("feed", "seq", "payload"),
        [("one", 1, None), ("two", 1, None), ("one", 3, "{")],
    )
    assert (landing_dir / "table_name=user_info" / "arrival_date=2026-03-02").is_dir()

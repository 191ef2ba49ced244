"""Batch and streaming queries that enrich recharges with user data."""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from changeflow.concurrency import run_in_parallel
from changeflow.functions.rows import drop_change_metadata
from changeflow.functions.times import millis_between
from changeflow.jobs.enrichment import (
    backfill_enrichment,
    backfill_keyed_enrichment,
    finish_enrichment,
    follow_enrichment,
    stream_with_static_dimension,
)
from changeflow.jobs.envelopes import backfill_from_envelopes
from changeflow.operators import enrich
from changeflow.operators.decode import decode_changes, decode_dimension
from changeflow.operators.state import get_latest_changes
from changeflow.plans import shop
from changeflow.plans.shop import PAYER_JOIN, RECHARGES, USERS
from changeflow.sinks.targets import FileSink, FanOutSink, KafkaSink
from changeflow.sources.captured import CapturedTable
from changeflow.sources.replay import Replay, replay_into_stream
from changeflow.storage import VersionedTable, materialize, scratch_path
from changeflow.streaming.enrich import BufferedLookup, StreamingLookup, enrich_stream
from changeflow.streaming.view import EnrichedView

_PAYMENT_COLUMNS = ("price", "action_time", "pay_method", "remark")
_USER_COLUMNS = tuple(f"user_info.{name}" for name in USERS.attributes)
_MESSAGE_ID_COLUMNS = ("seq", "id")


def recharge_enrichment_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill the enriched feed in one batch, joining each recharge to its user as of its log position."""
    output_dir = target or scratch_path(spark, "enrichment")
    sink = FileSink(spark, f"{output_dir}/messages")
    backfill_enrichment(
        spark,
        shop.enrichment(data_dir),
        sink,
        f"{output_dir}/quarantine",
        f"{output_dir}/notices",
    )
    return sink.read().select("seq", _recharge_id(), "op", "dim_hit", "message")


def recharge_enrichment_from_envelopes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill the enriched feed from raw JSON envelopes.

    The envelopes' log coordinates determine the source table, the ordering and the snapshot cutoff.
    """
    output_dir = target or scratch_path(spark, "enrichment")
    sink = FileSink(spark, f"{output_dir}/messages")
    tables = (
        replace(table, snapshot=replace(table.snapshot, cut=shop.SNAPSHOT_POSITION))
        for table in (shop.recharges(data_dir), shop.users(data_dir))
    )
    backfill_from_envelopes(
        spark, shop.build_enrichment(*tables), sink, f"{output_dir}/quarantine"
    )
    return sink.read().select(
        "file_no", "log_pos", "row_no", _recharge_id(), "dim_hit", "message"
    )


def recharge_enrichment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the same messages as the backfill by loading the snapshots, then streaming both feeds in log order."""
    work_dir = scratch_path(spark, "enrichment")
    sink = FileSink(spark, f"{work_dir}/messages")
    with _build_replay(spark, data_dir, by="seq") as replay:
        job = shop.build_enrichment(*replay.tables)
        replay.run(
            partial(
                follow_enrichment,
                spark,
                job,
                sink,
                f"{work_dir}/quarantine",
                f"{work_dir}/checkpoint",
            )
        )
    finish_enrichment(spark, job, sink, f"{work_dir}/checkpoint")
    return sink.read(_MESSAGE_ID_COLUMNS).select(
        "seq", _recharge_id(), "op", "dim_hit", "message"
    )


def recharge_enrichment_resume(
    spark: SparkSession, data_dir: str, stop_after: int = 300_000_000_000
) -> DataFrame:
    """Enrich up to log position `stop_after`, resume from the checkpoint, then rerun with no new input."""
    work_dir = scratch_path(spark, "enrichment")
    sink = FileSink(spark, f"{work_dir}/messages")
    with _build_replay(spark, data_dir, by="seq", starts=[stop_after + 1]) as replay:
        job = shop.build_enrichment(*replay.tables)
        start_query = partial(
            follow_enrichment,
            spark,
            job,
            sink,
            f"{work_dir}/quarantine",
            f"{work_dir}/checkpoint",
        )
        while replay.deliver():
            start_query().awaitTermination()
            finish_enrichment(spark, job, sink, f"{work_dir}/checkpoint")
        start_query().awaitTermination()
    return sink.read().select("seq", _recharge_id(), "run_no", "dim_hit", "message")


def recharge_enrichment_live_sources(
    spark: SparkSession, data_dir: str, broker: KafkaSink | None = None
) -> DataFrame:
    """Run the enrichment continuously while the two feeds arrive independently.

    The user version that a recharge joins to depends on arrival timing, but every recharge is published.
    Messages are written to a file sink, which is read back for the result, and to `broker` if provided.
    """
    work_dir = scratch_path(spark, "enrichment")
    file_sink = FileSink(spark, f"{work_dir}/messages")
    with (
        Replay(
            spark, [shop.recharges(data_dir)], by="arrived_at", deliveries=3
        ) as recharge_replay,
        Replay(
            spark, [shop.users(data_dir)], by="arrived_at", deliveries=2
        ) as user_replay,
    ):
        query = follow_enrichment(
            spark,
            shop.build_enrichment(*recharge_replay.tables, *user_replay.tables),
            FanOutSink([broker, file_sink]) if broker else file_sink,
            f"{work_dir}/quarantine",
            f"{work_dir}/checkpoint",
            interval="100 milliseconds",
            lookup_type=partial(StreamingLookup, by="arrived_at"),
        )
        replay_into_stream(query, recharge_replay, user_replay)
    return file_sink.read(_MESSAGE_ID_COLUMNS).select(
        "seq", _recharge_id(), "op", "dim_hit", "message"
    )


def recharge_enrichment_aligned_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish exactly the same messages as the backfill, even when the user feed lags the recharge feed.

    The feeds arrive independently, each in log order. A recharge is buffered until the user feed has
    advanced past its log position.
    """
    work_dir = scratch_path(spark, "enrichment")
    sink = FileSink(spark, f"{work_dir}/messages")
    quarantine = f"{work_dir}/quarantine"
    checkpoint = f"{work_dir}/checkpoint"
    with (
        Replay(
            spark, [shop.recharges(data_dir)], by="seq", starts=[]
        ) as recharge_replay,
        Replay(spark, [shop.users(data_dir)], by="seq", deliveries=2) as user_replay,
    ):
        job = shop.build_enrichment(*recharge_replay.tables, *user_replay.tables)
        recharge_replay.deliver()
        user_replay.run(
            partial(follow_enrichment, spark, job, sink, quarantine, checkpoint)
        )
    finish_enrichment(spark, job, sink, checkpoint)
    return sink.read(_MESSAGE_ID_COLUMNS).select(
        "seq", _recharge_id(), "op", "dim_hit", "message"
    )


def enrich_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every recharge change to its user's current row. Use when point-in-time accuracy is not needed."""
    latest_users = get_latest_changes(shop.users(data_dir).changes(spark), USERS.keys)
    # Materialize the users so Spark knows their actual size before deciding whether to shuffle the recharges.
    recharges, users = run_in_parallel(
        spark,
        partial(shop.recharges(data_dir).stored_changes, spark),
        partial(materialize, latest_users),
    )
    enriched = enrich.enrich_current(recharges, users, PAYER_JOIN)
    return enriched.select(
        "seq",
        _recharge_id(),
        "op",
        "user_id",
        "dim_hit",
        *_USER_COLUMNS,
        *_PAYMENT_COLUMNS,
    )


def enrich_as_of(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a typed table of recharge changes, each with a nested user row as of its log position."""
    job = shop.enrichment(data_dir)
    enriched = job.enrich_all(*job.stored_logs(spark))
    table = VersionedTable(spark, target or scratch_path(spark, "enriched_recharges"))
    table.replace(
        enriched.select(
            "seq",
            _recharge_id(),
            "op",
            _user_seq(),
            "dim_hit",
            "user_info",
            *_PAYMENT_COLUMNS,
        )
    )
    return table.read()


def enrich_by_arrival_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each recharge with the user state as of its arrival time, without waiting or later updates.

    Nothing is buffered, so the input is aligned instead: both feeds are merged into one log in arrival order.
    """
    columns = ["seq", "user_id", "price", _user_seq(), "dim_hit", *_USER_COLUMNS]
    return _run_enrichment_stream(
        spark, data_dir, StreamingLookup, columns, merged=True
    )


def enrich_wait_for_user_stream(
    spark: SparkSession, data_dir: str, patience: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Like `enrich_by_arrival_stream`, but buffer a recharge for up to `patience` if its user has not arrived."""
    waited_ms = millis_between("arrived_at", "released_at").alias("waited_ms")
    user_columns = [
        when(col("dim_hit"), col("dim_seq")).alias("user_seq"),
        "user_info.username",
        "user_info.status",
    ]
    columns = ["seq", "user_id", "price", "dim_hit", *user_columns, waited_ms]
    return _run_enrichment_stream(
        spark,
        data_dir,
        partial(BufferedLookup, patience=patience),
        columns,
        merged=False,
    )


def enrich_fixed_users_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the full retained recharge feed, using the user snapshot as a static dimension."""
    work_dir = scratch_path(spark, "fixed_users")
    sink = FileSink(spark, f"{work_dir}/messages")
    job = shop.build_enrichment(
        replace(shop.recharges(data_dir), snapshot=None), shop.users(data_dir)
    )
    stream_with_static_dimension(
        spark, job, sink, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return sink.read(["seq"]).select("seq", "dim_hit", "message")


def enrichment_miss_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recharges with no matching user, the reason, and the user's first row if it was created later."""
    misses = enrich.diagnose_lookup_misses(
        *shop.enrichment(data_dir).stored_changes(spark), PAYER_JOIN
    )
    repair_seq = col("dim_seq").alias("repair_seq")
    return misses.select(
        "seq", _recharge_id(), "user_id", "price", "reason", repair_seq, *_USER_COLUMNS
    )


def enrichment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published recharges whose embedded user data is stale, ignoring changes to `login_time`."""
    tracked_columns = ["username", "phone_num", "status"]
    drifted = enrich.find_dimension_drift(
        *shop.enrichment(data_dir).stored_changes(spark), PAYER_JOIN, tracked_columns
    )
    return drifted.select("seq", _recharge_id(), "user_id", "drift", "changed_fields")


def enriched_upsert_feed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish enriched recharges as upserts and tombstones keyed by id, so consumers count each payment once."""
    sink = FileSink(spark, target or scratch_path(spark, "enriched_upserts"))
    backfill_keyed_enrichment(spark, shop.enrichment(data_dir), sink)
    return sink.read()


def enriched_view_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a materialized view of current recharges joined to current users, updated when either side changes."""
    work_dir = scratch_path(spark, "enriched_view")
    view = EnrichedView(spark, f"{work_dir}/view", RECHARGES.keys, PAYER_JOIN)
    recharges = shop.recharges(data_dir)
    users = shop.users(data_dir)
    view.start_from(recharges.snapshot_changes(spark), users.snapshot_changes(spark))
    view.follow(
        *_read_change_streams(spark, recharges, users), f"{work_dir}/checkpoint"
    ).awaitTermination()
    return view.read().select(
        "id", "user_id", *_PAYMENT_COLUMNS, "dim_hit", *_USER_COLUMNS
    )


def _build_replay(spark: SparkSession, data_dir: str, **order) -> Replay:
    return Replay(spark, [shop.recharges(data_dir), shop.users(data_dir)], **order)


def _read_change_streams(
    spark: SparkSession, recharges: CapturedTable, users: CapturedTable
) -> tuple[DataFrame, DataFrame]:
    """Return the decoded change streams of both tables.

    A shared log is read as a single source so that both streams have the same micro-batch boundaries.
    """
    recharge_log = recharges.log.replay_log(spark, streaming=True)
    user_log = (
        recharge_log
        if users.log == recharges.log
        else users.log.replay_log(spark, streaming=True)
    )
    facts = decode_changes(recharges.records_in(recharge_log), RECHARGES)
    return facts, decode_dimension(users.records_in(user_log), USERS)


def _run_enrichment_stream(
    spark: SparkSession,
    data_dir: str,
    lookup_type: Callable[..., StreamingLookup],
    columns: list[Column | str],
    merged: bool,
) -> DataFrame:
    """Load the user snapshot, stream both feeds through a lookup, and publish the selected `columns`."""
    work_dir = scratch_path(spark, "by_arrival")
    sink = FileSink(spark, f"{work_dir}/enriched")

    def publish_batch(enriched: DataFrame, tag: str | None) -> None:
        sink.publish(enriched.select(columns), tag)

    lookup = lookup_type(
        spark, PAYER_JOIN, publish_batch, f"{work_dir}/checkpoint", by="arrived_at"
    )
    lookup.dimension.start_from(
        drop_change_metadata(shop.users(data_dir).snapshot_changes(spark))
    )
    with _build_replay(spark, data_dir, by="arrived_at", merged=merged) as replay:
        recharges, users = _read_change_streams(spark, *replay.tables)
        facts = recharges.select("seq", "arrived_at", "id", "user_id", "price")
        replay.run(partial(enrich_stream, facts, users, lookup))
    lookup.release_all()
    return sink.read(["seq"])


def _recharge_id() -> Column:
    return col("id").alias("recharge_id")


def _user_seq() -> Column:
    return col("dim_seq").alias("user_seq")

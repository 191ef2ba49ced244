"""Tests for Kafka sources and sinks, using a fake file-backed connector and a dummy broker address."""

import json
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import datasource

from changeflow.jobs.enrichment import backfill_enrichment, follow_enrichment
from changeflow.jobs.envelopes import backfill_from_envelopes
from changeflow.jobs.replication import follow_replication
from changeflow.plans.shop import PROVIDERS, RECHARGES, USERS, build_enrichment
from changeflow.sinks.targets import FileSink, FanOutSink, KafkaSink
from changeflow.sources.captured import CapturedTable, LogPosition, Snapshot
from changeflow.sources.logs import KafkaLogSource
from tests.support import (
    add_file,
    assert_rows_equal,
    make_envelope,
    make_df,
    timestamp_at_minute,
    collect_rows,
)

BOOTSTRAP_SERVERS = "broker.invalid:9092"
ARRIVAL_TIME = timestamp_at_minute(0)
OTHER_TABLE_PAYLOAD = '{"source":{"db":"other","table":"stray"}}'
LIVE_PAYLOADS = [
    make_envelope("c", after={"id": 1, "name": "a"}),
    OTHER_TABLE_PAYLOAD,
    make_envelope("d", before={"id": 1}),
]


@pytest.fixture(scope="module")
def connector(spark):
    """Register a data source that has Kafka's columns and writes each topic to a directory, and return its name."""

    class FakeKafkaWriter(datasource.DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def write(self, rows):
            messages = [
                {
                    **row.asDict(),
                    "headers": {k: v and v.decode() for k, v in row.headers},
                }
                for row in rows
            ]
            Path(self.options["topic"], f"{uuid4().hex}.json").write_text(
                json.dumps([self.options, messages])
            )
            return datasource.WriterCommitMessage()

    class FakeKafkaReader(datasource.DataSourceReader):
        def __init__(self, values):
            defaults = [
                (b"{}", 1, 0),
                (None, 1, 1),
                (b"{", 1, 2),
                (OTHER_TABLE_PAYLOAD.encode(), 0, 0),
            ]
            self.messages = [
                (value.encode(), 0, offset)
                for offset, value in enumerate(values.splitlines())
            ] or defaults

        def read(self, partition):
            for message in self.messages:
                yield *message, ARRIVAL_TIME

    class FakeKafkaStreamReader(datasource.SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            end = {"offset": len(LIVE_PAYLOADS)}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            return iter(
                [
                    (LIVE_PAYLOADS[i].encode(), 0, i, ARRIVAL_TIME)
                    for i in range(start["offset"], end["offset"])
                ]
            )

    class FakeKafkaDataSource(datasource.DataSource):
        def schema(self):
            return "value binary, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            assert (self.options["subscribe"], self.options["startingOffsets"]) == (
                "changes",
                "earliest",
            )
            return FakeKafkaReader(self.options.get("values", ""))

        def simpleStreamReader(self, schema):
            return FakeKafkaStreamReader()

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(self.options)

    spark.dataSource.register(FakeKafkaDataSource)
    return FakeKafkaDataSource.name()


def read_producer_options(topic_dir):
    return [json.loads(file.read_text()) for file in topic_dir.glob("*.json")]


def test_sink_sends_keyless_messages_with_acks_all_and_five_retries(
    spark, connector, tmp_path
):
    archive = FileSink(spark, str(tmp_path / "archive"))
    target = FanOutSink(
        [KafkaSink(BOOTSTRAP_SERVERS, str(tmp_path), connector=connector), archive]
    )
    target.publish(
        make_df(spark, [(7, None, "{}")], "seq bigint, id bigint, message string")
    )
    sent = [
        message
        for _, messages in read_producer_options(tmp_path)
        for message in messages
    ]
    assert sent == [{"value": "{}", "headers": {"seq": "7", "id": None}}]
    options = read_producer_options(tmp_path)[0][0]
    assert [
        options[f"kafka.{name}"] for name in ("bootstrap.servers", "acks", "retries")
    ] == [BOOTSTRAP_SERVERS, "all", "5"]
    assert_rows_equal(archive.read(), [(7, None, "{}")])


def test_records_with_same_key_are_sent_in_order_by_one_producer(
    spark, connector, tmp_path
):
    records = [
        (seq, f"key {seq % 3}", None if seq % 5 else "row") for seq in range(60, 0, -1)
    ]
    schema = "seq bigint, msg_key string, msg_value string"
    KafkaSink(BOOTSTRAP_SERVERS, str(tmp_path), connector=connector).rebuild(
        make_df(spark, records, schema).repartition(4)
    )
    batches = [
        [(int(m["headers"]["seq"]), m["key"], m["value"]) for m in sent]
        for _, sent in read_producer_options(tmp_path)
    ]
    for key in ("key 0", "key 1", "key 2"):
        (key_records,) = filter(
            None,
            ([record for record in batch if record[1] == key] for batch in batches),
        )
        assert key_records == sorted(record for record in records if record[1] == key)


def test_source_reads_topic_as_change_feed(spark, connector):
    feed_df = KafkaLogSource(
        BOOTSTRAP_SERVERS, "changes", "shop", "users", connector=connector
    ).replay_log(spark)
    expected = [
        ("other", "stray", OTHER_TABLE_PAYLOAD),
        ("shop", "users", "{}"),
        ("shop", "users", "{"),
    ]
    assert (
        collect_rows(
            feed_df.dropDuplicates(["seq"])
            .orderBy("seq")
            .select("db_name", "table_name", "payload")
        )
        == expected
    )


def test_replicates_table_between_topics(spark, connector, tmp_path):
    log = KafkaLogSource(
        BOOTSTRAP_SERVERS,
        "changes",
        PROVIDERS.database,
        PROVIDERS.name,
        connector=connector,
    )
    target = KafkaSink(BOOTSTRAP_SERVERS, str(tmp_path), connector=connector)
    follow_replication(
        spark, CapturedTable(PROVIDERS, log), target, f"{tmp_path}/checkpoint"
    ).awaitTermination()
    sent = [
        (message["key"], message["value"])
        for _, messages in read_producer_options(tmp_path)
        for message in messages
    ]
    assert sent == [
        ('{"id":1}', '{"id":1,"name":"a","description":null}'),
        ('{"id":1}', None),
    ]


def test_rejects_database_position_as_snapshot_cutoff_for_topic():
    with pytest.raises(ValueError, match="cut -1"):
        CapturedTable(
            USERS,
            KafkaLogSource(BOOTSTRAP_SERVERS, "changes", "shop", "users"),
            Snapshot("somewhere", cut=100),
        )


def test_topic_join_uses_envelope_log_positions_and_rejects_offsets(
    spark, connector, tmp_path
):
    def make_captured_table(spec, positions):
        source = {"db": spec.database, "table": spec.name, "file": "log.1", "row": 0}
        values = "\n".join(
            json.dumps({"after": {"user_id": 1}, "source": source | {"pos": pos}})
            for pos in positions
        )
        log = KafkaLogSource(
            BOOTSTRAP_SERVERS,
            "changes",
            spec.database,
            spec.name,
            {"values": values},
            connector,
        )
        return CapturedTable(
            spec,
            log,
            Snapshot(
                add_file(tmp_path / spec.name, [], spec.schema), LogPosition(1, 5, 0)
            ),
        )

    job = build_enrichment(
        make_captured_table(RECHARGES, [9, 7, 5]), make_captured_table(USERS, [4, 8])
    )
    target = FileSink(spark, tmp_path / "out")
    backfill_from_envelopes(spark, job, target, f"{tmp_path}/quarantine")
    assert_rows_equal(
        target.read().select("log_pos", "dim_hit"), [(7, False), (9, True)]
    )
    with pytest.raises(ValueError, match="offsets"):
        backfill_enrichment(spark, job, target, f"{tmp_path}/quarantine")
    with pytest.raises(ValueError, match="offsets"):
        follow_enrichment(
            spark, job, target, f"{tmp_path}/quarantine", f"{tmp_path}/checkpoint"
        )

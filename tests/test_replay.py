"""Tests for replaying a retained log in batches."""

from pathlib import Path

import pytest

from changeflow.plans.shop import USERS
from changeflow.sources.captured import CapturedTable
from changeflow.sources.logs import LogFolder
from changeflow.sources.replay import Replay
from tests.support import (
    add_file,
    assert_rows_equal,
    make_feed_row,
    timestamp_at_minute,
)

ARRIVAL_MINUTE_BY_SEQ = {-(2**63): 9, 5: 1, 2**63 - 1: 5}


@pytest.mark.parametrize(
    "order, deliveries",
    [
        ({"by": "seq"}, [[-(2**63)], [5, 2**63 - 1]]),
        (
            {
                "by": "arrived_at",
                "starts": [timestamp_at_minute(2), timestamp_at_minute(5)],
            },
            [[5], [], [-(2**63), 2**63 - 1]],
        ),
    ],
)
def test_replay_delivers_records_unchanged_in_expected_batches(
    spark, tmp_path, order, deliveries
):
    records = [
        make_feed_row(USERS, seq, None, minute)
        for seq, minute in ARRIVAL_MINUTE_BY_SEQ.items()
    ] * 2
    with Replay(
        spark, [CapturedTable(USERS, LogFolder(add_file(tmp_path, records)))], **order
    ) as replay:
        replay_source, expected_positions = replay.tables[0].log, []
        for positions in deliveries:
            assert replay.deliver()
            expected_positions += positions
            assert_rows_equal(
                replay_source.replay_log(spark),
                [record for record in records if record[0] in expected_positions],
            )
        assert not replay.deliver()
    assert not Path(replay_source.path).exists()
    assert any(tmp_path.iterdir())

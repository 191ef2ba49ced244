"""Fixture that forces the corpus operators to use their query plans for large, skewed input."""

import pytest

from changeflow.llm.support.frames import BROADCAST_BYTES, ROWS_PER_SALT
from tests.support import settings


@pytest.fixture
def as_if_huge(spark):
    """Disable size-based broadcasts and shuffle partition coalescing, and salt every repeated key."""
    overrides = {
        BROADCAST_BYTES: "-1",
        ROWS_PER_SALT: "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, overrides):
        yield

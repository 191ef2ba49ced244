"""Shared fixtures: the Spark session, forced key slicing and crash injection."""

import threading

import pytest
from pyspark.errors import StreamingQueryException

from changeflow.session import build_session
from changeflow.storage.files import Folder
from tests.support import is_commit_rename, override_min_slice_rows


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a non-UTC time zone, since results must not depend on the time zone."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("changeflow tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def sliced(spark):
    """Force key slicing, even for keys with only a few rows."""
    with override_min_slice_rows(spark):
        yield


class InjectedFailure(Exception):
    """Raised to simulate a job crash."""


@pytest.fixture
def run_with_crashes(monkeypatch):
    """Return a runner that crashes a streaming job after each commit and restarts it until it completes.

    Concurrent writes fail just before committing, leaving orphaned files.
    """
    original_move = Folder.move
    commit_permit = threading.Semaphore(0)

    def commit_and_crash(folder, source, destination):
        if not is_commit_rename(source, destination):
            return original_move(folder, source, destination)
        if commit_permit.acquire(blocking=False):
            original_move(folder, source, destination)
        raise InjectedFailure()

    def run(start_job):
        with monkeypatch.context() as patch:
            patch.setattr(Folder, "move", commit_and_crash)
            for crash_count in range(20):
                commit_permit.acquire(blocking=False)
                commit_permit.release()
                try:
                    start_job().awaitTermination()
                except (InjectedFailure, StreamingQueryException) as error:
                    if InjectedFailure.__name__ not in repr(error) + str(error):
                        raise
                else:
                    assert crash_count, "the job wrote nothing"
                    return
        pytest.fail("the job made no progress")

    return run

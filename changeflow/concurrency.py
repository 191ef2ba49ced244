"""Run independent Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run actions concurrently and return their results, so a batch takes only as long as its slowest write.

    Waits for all actions to finish before raising the first failure. Actions inherit the caller's session
    and scratch scope. They also inherit its job group, so stopping a stream cancels them.
    """

    def run_with_active_session(action: Callable[[], object]) -> object:
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return action()

    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inherit_properties(run_with_active_session), action
            )
            for action in actions
        ]
    return [future.result() for future in futures]

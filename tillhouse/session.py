"""Spark session defaults and a helper for running independent actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    # AQE sizes shuffle partitions to the data and handles skew in joins that are not salted.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site costs milliseconds per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. If ``master`` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def can_broadcast(spark: SparkSession) -> bool:
    """Return whether automatic broadcast joins are enabled."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def run_concurrently(*actions: Callable[[], T]) -> list[T]:
    """Run a few independent actions concurrently, so one job's straggler tasks do not leave the cluster idle.

    All actions have finished by the time this returns or raises, so the caller can clean up after a failure.
    The actions inherit the caller's job group, so cancelling the group cancels them.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    inherit_properties = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]

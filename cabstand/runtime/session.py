"""Create and configure Spark sessions, and run independent job steps concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Registering partitions would otherwise launch a job to gather unused file statistics.
    "spark.sql.hive.gatherFastStats": "false",
    # Jobs run many short queries. These settings let them reuse generated code and build plans faster.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "cabstand") -> SparkSession:
    """Return the active session or create one. Master, memory and other settings come from ``spark-submit``.

    The library relies on adaptive query execution (on by default) to split skewed joins and
    writes. Its results do not depend on the session time zone or ANSI mode.
    """
    builder = SparkSession.builder.appName(app_name).config(map=SETTINGS)
    return SparkSession.getActiveSession() or builder.getOrCreate()


@contextmanager
def with_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings. Concurrent steps also see them, so they must not affect results."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    to_restore = {
        key: value for key, value in previous.items() if value != str(settings[key])
    }
    try:
        for key in to_restore:
            spark.conf.set(key, str(settings[key]))
        yield
    finally:
        for key, value in to_restore.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, object]
) -> dict[str, object]:
    """Return the entries of ``defaults`` that are not explicitly set in the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def clone_session(spark: SparkSession, defaults: Mapping[str, object]) -> SparkSession:
    """Clone the session with its settings, views and functions, applying ``defaults`` to the clone only."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in get_unset_defaults(spark, defaults).items():
        session.conf.set(key, str(value))
    return session


def run_concurrently[T](
    spark: SparkSession, steps: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent steps concurrently and return their results in input order.

    This lets one step's scan keep the cluster busy while another commits its files. All steps
    finish before the first exception, if any, is raised.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]

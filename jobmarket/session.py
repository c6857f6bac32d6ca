"""SparkSession defaults and helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Batch jobs run many short stages and streams repeat the same ones, so share compiled code
    # across stages and skip recording a Python call site for every expression in a plan.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library defaults, overridden by ``settings``.

    Jobs produce the same results in any other session, regardless of its time zone or ANSI mode.
    """
    builder = SparkSession.builder.appName("jobmarket")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent actions concurrently so that a small one does not leave the cluster idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    return {
        name: future.result()
        for name, future in try_run_concurrently(spark, actions).items()
    }


def try_run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, Future[T]]:
    """Run actions concurrently and return their futures once all have succeeded or failed."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        return {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], T]) -> Iterator[Future[T]]:
    """Run an action in a background thread; on exit, wait for it and propagate its exception."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield future
        future.result()

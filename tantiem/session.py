"""Spark session configuration and concurrent execution of independent steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a call site for every Column makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One yearly load compiles far more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied unless already set by the cluster or the caller. These do not affect results.
DEFAULT_SETTINGS = {
    # Split skewed join partitions at runtime, even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when every partition of the lookup table is within this size,
    # which avoids sorting the large side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Avoid re-sorting buckets for a join when they were already sorted on write.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}

MAX_CONCURRENT_STEPS = 8


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings, overridden by ``settings``."""
    options = {**STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    for key, value in filter_unset_settings(spark, DEFAULT_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, T]
) -> dict[str, T]:
    """Return the entries of ``settings`` that are not explicitly set in the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def in_background(
    spark: SparkSession, steps: Iterable[Callable[[], T]]
) -> Iterator[list[Future[T]]]:
    """Submit independent steps to a thread pool and yield their futures.

    This lets small jobs use the task slots that a large job leaves idle. Exiting the block waits
    for all steps to finish. Steps inherit the caller's job group and can be cancelled with it.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        yield [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run steps concurrently and return their results. All finish before any error is raised."""
    with in_background(spark, steps) as futures:
        return [future.result() for future in futures]

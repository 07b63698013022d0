"""Spark session configuration for the warehouse, and helpers for running steps concurrently.

Results do not depend on any of these settings, so the jobs also run in an externally built session.
"""

import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A feed can be heavily skewed towards one dealer, campaign or placeholder vehicle. Splitting
    # the skewed join partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has the statistics needed for timestamp filter pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full run reuses far more generated classes than the default 100-entry cache holds.
    "spark.sql.codegen.cache.maxEntries": "4000",
}

SINGLE_MACHINE_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 1),
    # Even small tables have many date partitions, which are faster to write in parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Listing local directories on the driver is faster than launching a partition discovery job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}

_MAX_THREADS = 16


def build_session(
    app_name: str = "recallyard",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=SINGLE_MACHINE_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def in_background(
    spark: SparkSession, *steps: Callable[[], Any]
) -> Iterator[list[Future]]:
    """Submit independent steps to a thread pool, yield their futures and wait for them on exit."""
    # Wrap each step separately, since threads must not share one copy of Spark's local properties.
    thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        yield [pool.submit(copy_context().run, step) for step in thread_targets]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    If any step fails, the first exception in step order is raised after all steps have finished.
    """
    with in_background(spark, *steps) as futures:
        return [future.result() for future in futures]

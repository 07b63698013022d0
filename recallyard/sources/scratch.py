"""Materialize intermediate results in the cluster's shared checkpoint directory.

Materialized data survives executor loss, truncates the lineage of iterative jobs and gives the
optimizer accurate size statistics. Each application uses its own subdirectory, deleted on exit.
"""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from recallyard.sources.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Zstandard at level 1 is about as fast as the default codec and produces smaller files.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="recallyard-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, valid until the enclosing `scratch_scope` or application exits."""
    return f"{_scope.get() or application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate results on exit, so they do not accumulate during long runs.

    Use for work whose results are written to tables. No DataFrame created in the block may outlive it.
    """
    scope_dir = scratch_path(spark, "scope")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        FileSystem(spark, scope_dir).remove(scope_dir)


def application_folder(spark: SparkSession) -> str:
    """Get or create this application's scratch directory, which is deleted when it exits."""
    with _lock:
        checkpoint_dir = shared_folder(spark)
        cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
        if cache_key not in _application_folders:
            fs = FileSystem(spark, checkpoint_dir)
            app_dir = fs.qualify(f"{checkpoint_dir}/recallyard-{uuid4().hex}")
            fs.make_folder(app_dir)
            fs.remove_on_exit(app_dir)
            _application_folders[cache_key] = app_dir
        return _application_folders[cache_key]


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once by writing them to scratch storage as Parquet and reading them back."""
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_measuring(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and also return metrics observed during the write, without an extra pass."""
    observed_df, observation = _attach_observation(rows, metrics)
    return materialize(observed_df), observation.get


def collect_metrics(rows: DataFrame, /, **metrics: Column) -> dict[str, Any]:
    """Compute global aggregates in a single pass, avoiding the final shuffle that `agg` requires."""
    observed_df, observation = _attach_observation(rows, metrics)
    observed_df.write.format("noop").mode("append").save()
    return observation.get


def _attach_observation(
    rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    return rows.observe(observation, *metric_exprs), observation

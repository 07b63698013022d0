"""Pipeline health reports built from the batch log and the reject log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    trunc,
    unix_micros,
    when,
)

from recallyard.functions.text import first_matching_label
from recallyard.functions.times import MICROSECOND, seconds_between
from recallyard.models.rejects import is_open
from recallyard.operators.histograms import exact_quantile, rank_by_count
from recallyard.operators.ordered import add_running_aggregates
from recallyard.session import run_concurrently

_JOB_MONTH = ["batch_name", "month_start"]


def reconcile_counts(batch_log: DataFrame, reject_log: DataFrame) -> DataFrame:
    """Check whether each run's logged row counts balance and match the rows it quarantined."""
    logged_counts = batch_log.selectExpr(
        "batch_id",
        "batch_name",
        "rows_rejected",
        "rows_extracted - rows_loaded - rows_rejected AS rows_unaccounted",
    )
    reject_counts = (
        reject_log.filter("batch_id IS NOT NULL")
        .groupBy("batch_id")
        .agg(count("*").alias("rejects_found"))
    )
    verdict_conditions = {
        "NOT_LOGGED": col("batch_name").isNull(),
        "COUNTS_MISSING": col("rows_unaccounted").isNull(),
        "REJECTS_DIFFER": col("rejects_found") != col("rows_rejected"),
        "UNBALANCED": col("rows_unaccounted") != 0,
        "OK": lit(True),
    }
    return (
        logged_counts.join(reject_counts, "batch_id", "full")
        .fillna(0, ["rejects_found"])
        .select(
            "batch_id",
            "batch_name",
            "rows_rejected",
            "rejects_found",
            "rows_unaccounted",
        )
        .withColumn("verdict", first_matching_label(verdict_conditions))
    )


def _compute_longest_failure_streaks(runs: DataFrame) -> DataFrame:
    """Find each job's longest streak per month, grouping failures by their prior non-failure count."""
    order_by = ["start_time", "batch_id"]
    streak_breaks = {"breaks": (~col("has_failed")).cast("int")}
    with_break_counts = add_running_aggregates(
        runs.select(*_JOB_MONTH, *order_by, "has_failed"),
        _JOB_MONTH,
        order_by,
        sums=streak_breaks,
    )
    streaks = (
        with_break_counts.filter("has_failed").groupBy(*_JOB_MONTH, "breaks").count()
    )
    return streaks.groupBy(*_JOB_MONTH).agg(
        F.max("count").alias("longest_failure_streak")
    )


def _compute_peak_concurrency(timed_runs: DataFrame) -> DataFrame:
    """Compute peak concurrent runs per job and month, using a sweep line to avoid a self-join."""
    deltas = (
        timed_runs.selectExpr(
            *_JOB_MONTH, "stack(2, start_time, 1, end_time, -1) AS (moment, step)"
        )
        .groupBy(*_JOB_MONTH, "moment")
        .agg(F.sum("step").alias("step"))
    )
    running_totals = add_running_aggregates(
        deltas, _JOB_MONTH, ["moment"], sums={"running": col("step")}
    )
    return running_totals.groupBy(*_JOB_MONTH).agg(
        expr("max(running + step) AS peak_concurrent")
    )


def summarize_run_health(batch_log: DataFrame) -> DataFrame:
    """Summarize failures, longest failure streak, p95 duration and peak concurrency by job and month."""
    runs = batch_log.withColumns(
        {
            "month_start": trunc("run_date", "month"),
            "has_failed": col("status").eqNullSafe("FAILED"),
            "seconds": seconds_between("start_time", "end_time"),
        }
    )
    timed_runs = runs.filter("end_time > start_time")
    summary = runs.groupBy(*_JOB_MONTH).agg(
        count("*").alias("runs"), count_if("has_failed").alias("failed")
    )
    metrics = run_concurrently(
        batch_log.sparkSession,
        lambda: _compute_longest_failure_streaks(runs),
        lambda: exact_quantile(
            timed_runs, _JOB_MONTH, "seconds", 95, "p95_seconds"
        ).drop("value_count"),
        lambda: _compute_peak_concurrency(timed_runs),
    )
    for metric in metrics:
        summary = summary.join(metric, _JOB_MONTH, "left")
    return summary.fillna(0, ["longest_failure_streak", "peak_concurrent"])


def rank_reject_causes(
    reject_log: DataFrame, now: datetime, due_within: timedelta = timedelta(days=30)
) -> DataFrame:
    """Rank reject reasons within each source table by their number of open rejects."""
    latency_micros = unix_micros("reprocessed_at") - unix_micros("rejected_at")
    latency_hours = when(
        col("reprocessed_flag"), latency_micros / (timedelta(hours=1) / MICROSECOND)
    )
    reason_stats = reject_log.groupBy("source_table", "reject_reason").agg(
        count("*").alias("rejects"),
        count_if(is_open()).alias("open_rejects"),
        F.min(when(is_open(), col("rejected_at"))).alias("oldest_open_at"),
        count_if(is_open() & (col("rejected_at") < now - due_within)).alias("overdue"),
        avg(latency_hours).alias("mean_hours_to_reprocess"),
    )
    return rank_by_count(reason_stats, ["source_table"], "open_rejects", "backlog_rank")

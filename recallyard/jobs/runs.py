"""Job run context and batch logging."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from recallyard.schemas import BATCH_LOG
from recallyard.sources.scratch import scratch_scope
from recallyard.sources.tables import WriteResult
from recallyard.sources.warehouse import Warehouse


def utc_now() -> datetime:
    return datetime.now(UTC)


@dataclass(frozen=True)
class Run:
    """Context for a job run: the timestamp written to its rows and an optional batch id.

    The timestamp is passed in rather than read from the clock, so replays are deterministic.
    """

    now: datetime
    batch_id: int | None = None

    def __post_init__(self):
        if self.now.tzinfo is None:
            raise ValueError("The run time needs a time zone")

    @property
    def today(self) -> date:
        return self.now.astimezone(UTC).date()

    def days_back(self, days: int | None) -> date | None:
        """Return the start date of a lookback window of `days` days, or None if unbounded."""
        return None if days is None else self.today - timedelta(days=days)


@dataclass(frozen=True)
class Counts:
    """The number of rows a job read, wrote to its target and quarantined."""

    extracted: int
    loaded: int
    rejected: int = 0

    @classmethod
    def derived(cls, result: WriteResult) -> "Counts":
        """Return counts for a derived-table job, which has no feed and loads every row it builds."""
        return cls(extracted=result.count, loaded=result.count)


def run_logged(
    warehouse: Warehouse,
    name: str,
    now: datetime,
    job: Callable[[Warehouse, Run], Counts],
    source_system: str | None = None,
) -> Counts:
    """Run a job under a new batch id and record its status in the batch log.

    The status is RUNNING until the job ends, then SUCCESS with the row counts or FAILED with the
    error message. Exceptions are re-raised.
    """
    entry = _BatchLogEntry(warehouse, now)
    entry.record(
        batch_name=name,
        source_system=source_system,
        run_date=Run(now).today,
        start_time=utc_now(),
        status="RUNNING",
    )
    try:
        with scratch_scope(warehouse.spark):
            counts = job(warehouse, Run(now, entry.values["batch_id"]))
    except Exception as error:
        message = f"{type(error).__name__}: {error}"
        entry.record(status="FAILED", end_time=utc_now(), error_message=message)
        raise
    entry.record(
        status="SUCCESS",
        end_time=utc_now(),
        rows_extracted=counts.extracted,
        rows_loaded=counts.loaded,
        rows_rejected=counts.rejected,
    )
    return counts


class _BatchLogEntry:
    """A run's row in the batch log. The batch id is assigned on the first write."""

    def __init__(self, warehouse: Warehouse, now: datetime):
        self.warehouse, self.now = warehouse, now
        self.values: dict[str, Any] = {}

    def record(self, **updates: Any) -> None:
        with self.warehouse.turn(BATCH_LOG):
            log = self.warehouse.table(BATCH_LOG)
            self.values = {"batch_id": log.last_key + 1, **self.values, **updates}
            log.put([self.values], self.now)


def with_rows_skipped(log: DataFrame) -> DataFrame:
    """Add the count of rows neither loaded nor rejected: pre-watermark, superseded or unmatched."""
    return log.withColumn(
        "rows_skipped", expr("rows_extracted - rows_loaded - rows_rejected")
    )

"""Scheduled incremental loads. Each processes the data that has landed since its watermark.

Watermarks are committed last and every earlier step is safe to rerun, so an interrupted run can
be completed by restarting it.
"""

from collections.abc import Callable
from concurrent.futures import Future
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from recallyard.functions.times import from_micros, utc_midnight
from recallyard.jobs import dealers, enrolments, marks, repairs, vehicles
from recallyard.jobs.common import in_turn
from recallyard.jobs.quarantine import expire_log_partitions
from recallyard.jobs.runs import Counts, Run, run_logged
from recallyard.models.dealers import filter_files_after
from recallyard.models.enrolments import validate_exports
from recallyard.models.repairs import validate_changes
from recallyard.schemas import (
    DEALER_FEED,
    DEALER_REJECTS,
    DEALER_STAGING,
    ENROLMENT_FEED,
    OWNERSHIP_EXTRACT,
    REPAIR_FEED,
)
from recallyard.session import in_background
from recallyard.settings import Provenance
from recallyard.sources.scratch import scratch_scope
from recallyard.sources.warehouse import Warehouse


def _read_staged_since(warehouse: Warehouse, file_watermark: date) -> DataFrame:
    return filter_files_after(warehouse.read(DEALER_STAGING), file_watermark)


def _get_last_start_time(extract: DataFrame) -> datetime | None:
    (micros,) = extract.select(
        unix_micros(utc_midnight(F.max("ownership_start_date")))
    ).first()
    return None if micros is None else from_micros(micros)


def ownership_cycle(warehouse: Warehouse, now: datetime) -> Counts:
    """Merge staged ownership intervals that start after the watermark into the history table."""

    @in_turn
    def job(warehouse: Warehouse, run: Run) -> Counts:
        watermark = marks.current_marks(warehouse)[OWNERSHIP_EXTRACT.name].date()
        extract = warehouse.read(OWNERSHIP_EXTRACT)
        counts = vehicles.merge_ownership(warehouse, run, extract, watermark)
        marks.advance_marks(
            warehouse, now, {OWNERSHIP_EXTRACT.name: _get_last_start_time(extract)}
        )
        return counts

    return run_logged(warehouse, "ownership_cycle", now, job, Provenance.OWNERSHIP)


def dealer_cycle(warehouse: Warehouse, now: datetime) -> Counts:
    """Load dealer files dated after the watermark into staging, the key registry and dimension."""

    @in_turn
    def job(warehouse: Warehouse, run: Run) -> Counts:
        watermark = marks.current_marks(warehouse)["dealer_files"].date()
        batch = dealers.screen_new_files(
            warehouse.landing(DEALER_FEED).read(), watermark
        )
        counts = dealers.stage_records(warehouse, run, batch)
        dealers.publish_staged(warehouse, run, _read_staged_since(warehouse, watermark))
        marks.advance_marks(warehouse, now, {"dealer_files": batch.newest})
        return counts

    return run_logged(warehouse, "dealer_cycle", now, job, Provenance.DEALER_FILES)


def enrolment_cycle(warehouse: Warehouse, now: datetime) -> Counts:
    """Load the daily exports. Completions are preserved, so this can overlap `repair_cycle`."""

    @in_turn
    def job(warehouse: Warehouse, run: Run) -> Counts:
        watermark = marks.current_marks(warehouse)[ENROLMENT_FEED.name].date()
        batch = validate_exports(marks.waiting_records(warehouse, ENROLMENT_FEED))
        counts = enrolments.load_exports(
            warehouse, run, batch, watermark, keep_completions=True
        )
        marks.advance_marks(warehouse, now, {ENROLMENT_FEED.name: batch.newest})
        marks.acknowledge(warehouse, now, {ENROLMENT_FEED.name: batch})
        return counts

    return run_logged(
        warehouse, "enrolment_cycle", now, job, Provenance.ENROLMENT_EXPORT
    )


def repair_cycle(
    warehouse: Warehouse, now: datetime, gate: Callable[[Counts], None] | None = None
) -> Counts:
    """Load repair changes made after the watermark and sync the resulting completions.

    Also validates their dealer assignments and drops expired dealer quarantine partitions.
    Late-arriving changes behind the watermark are skipped. Use `reports.feeds.find_late_changes`
    to list them, or `streaming.loads.apply_repair_changes` to load without skipping any.
    `gate` is called with the counts after the data is written. If it raises, the run fails and
    the watermark does not advance.
    """

    @in_turn
    def job(warehouse: Warehouse, run: Run) -> Counts:
        watermark = marks.current_marks(warehouse)[REPAIR_FEED.name]
        batch = validate_changes(marks.waiting_records(warehouse, REPAIR_FEED))
        repairs.register_delivery(warehouse, run, batch)
        counts = repairs.load_changes(warehouse, run, batch, watermark, sync=True)
        expire_log_partitions(warehouse, run, DEALER_REJECTS)
        if gate:
            gate(counts)
        marks.advance_marks(warehouse, now, {REPAIR_FEED.name: batch.newest})
        marks.acknowledge(warehouse, now, {REPAIR_FEED.name: batch})
        return counts

    return run_logged(warehouse, "repair_cycle", now, job, Provenance.REPAIR_CHANGES)


def full_run(warehouse: Warehouse, now: datetime) -> dict[str, Counts]:
    """Run every load in dependency order, each with its own entry in the batch log.

    Any failure, including a failed check, aborts the run before any watermark advances.
    """
    warehouse.create()
    with warehouse.turn(), scratch_scope(warehouse.spark):
        return _run_all_loads(warehouse, now)


def _run_all_loads(warehouse: Warehouse, now: datetime) -> dict[str, Counts]:
    watermarks = marks.current_marks(warehouse)
    ownership_watermark = watermarks["ownership_extract"].date()
    file_watermark = watermarks["dealer_files"].date()
    export_watermark = watermarks["enrolment_feed"].date()
    change_watermark = watermarks["repair_feed"]
    extract = warehouse.read(OWNERSHIP_EXTRACT)

    # Parse the feeds while the first jobs run. Errors are raised in the job that consumes the feed.
    with in_background(
        warehouse.spark,
        lambda: dealers.screen_new_files(
            warehouse.landing(DEALER_FEED).read(), file_watermark
        ),
        lambda: validate_exports(marks.waiting_records(warehouse, ENROLMENT_FEED)),
        lambda: validate_changes(marks.waiting_records(warehouse, REPAIR_FEED)),
    ) as (dealers_future, exports_future, changes_future):
        counts = {}

        def run_step(name: str, job: Callable[..., Counts], *inputs: Any) -> None:
            def run_with_inputs(warehouse: Warehouse, run: Run) -> Counts:
                resolved = [
                    arg.result() if isinstance(arg, Future) else arg for arg in inputs
                ]
                return job(warehouse, run, *resolved)

            counts[name] = run_logged(warehouse, name, now, run_with_inputs)

        run_step(
            "ownership_merge", vehicles.merge_ownership, extract, ownership_watermark
        )
        run_step("dealer_staging_load", dealers.stage_records, dealers_future)
        staged = _read_staged_since(warehouse, file_watermark)
        run_step("dealer_key_registry", dealers.register_dealers, staged)
        run_step("dealer_dimension_load", dealers.load_dimension, staged)
        run_step("dealer_ancestor_closure", dealers.rebuild_closure)
        run_step("vehicle_golden_refresh", vehicles.refresh_golden)
        run_step(
            "enrolment_fact_load",
            enrolments.load_exports,
            exports_future,
            export_watermark,
        )
        run_step("enrol_eligible_vehicles", enrolments.enrol_eligible)
        run_step("repair_key_registry", repairs.register_delivery, changes_future)
        run_step(
            "repair_fact_load", repairs.load_changes, changes_future, change_watermark
        )
        run_step("enrolment_completion_sync", enrolments.sync_completions)

    batches = {
        ENROLMENT_FEED.name: exports_future.result(),
        REPAIR_FEED.name: changes_future.result(),
    }
    new_watermarks = {name: batch.newest for name, batch in batches.items()}
    new_watermarks |= {
        "ownership_extract": _get_last_start_time(extract),
        "dealer_files": dealers_future.result().newest,
    }
    marks.advance_marks(warehouse, now, new_watermarks)
    marks.acknowledge(warehouse, now, batches)
    return counts

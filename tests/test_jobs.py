"""Tests for the business rules and idempotency of individual jobs, using hand-written rows."""

import json
from datetime import datetime, timedelta

import pytest

from recallyard import schemas
from recallyard.jobs import repairs, reporting
from recallyard.jobs.common import register
from recallyard.jobs.quarantine import expire_log_partitions
from recallyard.jobs.runs import Counts, Run, run_logged
from recallyard.models.enrolments import validate_exports
from recallyard.models.repairs import validate_changes
from recallyard.operators.checks import DataQualityError
from recallyard.settings import DEFAULT_WATERMARKS
from recallyard.sources.warehouse import Warehouse
from tests import stock
from tests.stock import (
    bind,
    build,
    change,
    make_enrolment_row,
    export,
    write_landing_file,
    record,
    seed_table,
)
from tests.support import NOW, day, make_df, utc_timestamp, values

pytestmark = pytest.mark.usefixtures("few_rows")

RUN = Run(NOW, batch_id=7)
LATER_RUN = Run(NOW + timedelta(hours=4), batch_id=8)
LONG_AGO = day("2020-01-01")


def make_df_from_spec(warehouse, spec, *rows):
    return make_df(warehouse.spark, spec.ddl, rows)


@pytest.mark.parametrize("clash", [(1001, "B"), (1002, "A"), (1002, None)])
def test_register_rejects_duplicate_or_null_id_or_key(warehouse, clash):
    seed_table(warehouse, schemas.DEALER_REGISTRY, (1001, "A"))
    registry = warehouse.table(schemas.DEALER_REGISTRY)
    new_entries_df = make_df_from_spec(warehouse, schemas.DEALER_REGISTRY, clash)
    with pytest.raises(DataQualityError):
        register(
            registry, RUN, new_entries_df, lambda *_: new_entries_df, rebuild=False
        )
    assert values(registry.read(), "dealer_key", "dealer_id") == [(1001, "A")]


def load_repairs(warehouse, *changes):
    write_landing_file(warehouse, schemas.REPAIR_FEED, "changes.csv", *changes)
    delivery = validate_changes(warehouse.landing(schemas.REPAIR_FEED).read())
    repairs.register_delivery(warehouse, RUN, delivery)
    return repairs.load_changes(
        warehouse, RUN, delivery, DEFAULT_WATERMARKS["repair_feed"]
    )


def test_malformed_change_is_quarantined_intact_and_earlier_change_is_loaded(warehouse):
    malformed = change(
        "R1", "2024-03-09", parts_cost="12,50", repair_end_date="", technician_id=""
    )
    counts = load_repairs(
        stock.seed_lookups(warehouse), change("R1", "2024-03-02", "OPEN"), malformed
    )

    assert counts == Counts(2, 1, 1)
    assert values(warehouse.read(schemas.REPAIR_FACT), "repair_status") == [("OPEN",)]
    ((reason, payload),) = values(
        warehouse.read(schemas.REJECT_LOG), "reject_reason", "raw_row_data"
    )
    assert reason == "repair_end_date,parts_cost"
    assert json.loads(payload) == dict.fromkeys(schemas.REPAIR_FEED.columns) | malformed


def test_expired_partitions_are_deleted_from_table_and_disk(warehouse, tmp_path):
    timestamps = ["2025-01-02T23:59:59", "2025-01-03T00:00:00"]
    rejects = [
        {"reject_id": key, "rejected_at": utc_timestamp(ts)}
        for key, ts in enumerate(timestamps)
    ]
    seed_table(warehouse, schemas.DEALER_REJECTS, *rejects)
    for _ in range(2):
        expire_log_partitions(
            Warehouse(warehouse.spark, warehouse.root), RUN, schemas.DEALER_REJECTS
        )
        assert values(warehouse.read(schemas.DEALER_REJECTS), "reject_id") == [(1,)]
        partition_dirs = [path.parent.name for path in tmp_path.rglob("*.parquet")]
        assert partition_dirs == ["rejected_at_day=2025-01-03"]


def test_batch_log_records_running_and_final_status(warehouse):
    def read_batch_log():
        log_df = warehouse.read(schemas.BATCH_LOG)
        return values(log_df, "batch_id", "status", "rows_loaded", "error_message")

    def successful_job(_, run):
        assert read_batch_log() == [(run.batch_id, "RUNNING", None, None)]
        return Counts(5, 3, 1)

    def failing_job(*_):
        raise OSError("disk full")

    run_logged(warehouse, "first", NOW, successful_job)
    with pytest.raises(OSError):
        run_logged(warehouse, "second", NOW, failing_job)
    assert read_batch_log() == [
        (1, "SUCCESS", 3, None),
        (2, "FAILED", None, "OSError: disk full"),
    ]


def test_run_rejects_naive_datetime():
    with pytest.raises(ValueError):
        Run(datetime(2025, 7, 1))


def test_calendar_uses_configured_holidays_and_fiscal_start(warehouse):
    bind(
        warehouse,
        schemas.ENROLMENT_FACT,
        make_enrolment_row(1, 101, enrolment_date=day("2024-08-08")),
    )
    assert (
        reporting.rebuild_calendar(
            warehouse, RUN, [(7, 4)], first_fiscal_month=7
        ).loaded
        == 366
    )
    dates_df = warehouse.read(schemas.DATE_DIMENSION).filter(
        "date_key IN (20240101, 20240704)"
    )
    actual = values(
        dates_df, "day_of_week", "is_business_day", "fiscal_year", "fiscal_month"
    )
    assert actual == [("Monday", True, 2024, 7), ("Thursday", False, 2025, 1)]

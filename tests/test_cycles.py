"""Tests for scheduled runs: resuming from watermarks, partial failures and overlapping runs."""

import time
from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException

from recallyard import schemas
from recallyard.jobs import cycles
from recallyard.sources.tables import Table
from tests import stock
from tests.stock import (
    bind,
    build,
    change,
    export,
    write_landing_file,
    make_ownership_row,
    record,
    seed_table,
)
from tests.support import NOW, day, utc_timestamp, values

pytestmark = pytest.mark.usefixtures("few_rows")

LATER = NOW + timedelta(hours=4)


def break_down(*_):
    raise OSError("stopped")


def test_restarted_run_quarantines_each_assignment_once_and_expires_old_rejects(
    warehouse,
):
    bind(stock.seed_lookups(warehouse), schemas.CAMPAIGN_DEALERS)
    expired_reject = {
        "reject_id": 40,
        "rejected_at": utc_timestamp("2025-01-02T23:59:59"),
    }
    seed_table(warehouse, schemas.DEALER_REJECTS, expired_reject)
    write_landing_file(
        warehouse, schemas.REPAIR_FEED, "1.csv", change("R1", "2024-03-02")
    )
    with pytest.raises(OSError):
        cycles.repair_cycle(warehouse, NOW, gate=break_down)
    write_landing_file(
        warehouse,
        schemas.REPAIR_FEED,
        "2.csv",
        change("R2", "2024-03-02", dealer_id="?"),
    )
    cycles.repair_cycle(warehouse, NOW + timedelta(days=2))

    actual = values(warehouse.read(schemas.DEALER_REJECTS), "reject_id", "reject_code")
    assert actual == [(41, "DEALER_NOT_ENROLLED"), (42, "INVALID_DEALER")]


def test_unreadable_feed_is_logged_as_failure(warehouse):
    with pytest.raises(AnalysisException):
        cycles.repair_cycle(warehouse, NOW)
    assert values(warehouse.read(schemas.BATCH_LOG), "status") == [("FAILED",)]


def test_ownership_cycle_loads_each_interval_once(warehouse):
    bind(warehouse, schemas.OWNERSHIP_EXTRACT, make_ownership_row(None, "V1"))
    assert [cycles.ownership_cycle(warehouse, now).loaded for now in (NOW, LATER)] == [
        1,
        0,
    ]

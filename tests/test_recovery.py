"""Tests for reprocessing quarantined records, using hand-written rows."""

import json
from datetime import timedelta

import pytest

from recallyard import schemas
from recallyard.jobs import recovery, repairs
from recallyard.jobs.runs import Run
from recallyard.models.repairs import latest_state, get_valid_changes
from recallyard.plans.repairs import read_fact_with_order_id
from tests import stock
from tests.stock import bind, build, change, record, seed_table
from tests.support import NOW, day, make_df, values

pytestmark = pytest.mark.usefixtures("few_rows")

RUN = Run(NOW)
LATER = Run(NOW + timedelta(hours=4))


def make_reject_rows(*payloads, first=1, **columns):
    return [
        {
            "reject_id": reject_id,
            "raw_row_data": json.dumps(payload).encode(),
            "rejected_at": NOW,
        }
        | columns
        for reject_id, payload in enumerate(payloads, first)
    ]


def load_repair_changes(warehouse, *changes):
    """Merge the changes into the repair fact table and return the latest state of each order."""
    feed_df = make_df(warehouse.spark, schemas.REPAIR_FEED.ddl, changes)
    repairs.register_orders(warehouse, RUN, feed_df)
    repairs.merge_orders(
        warehouse, RUN, repairs.with_order_keys(warehouse, get_valid_changes(feed_df))
    )
    return latest_state(get_valid_changes(feed_df))


def test_recovered_order_is_loaded_once_and_does_not_overwrite_newer_data(warehouse):
    dealer = {
        "dealer_key": 10,
        "dealer_id": "D1",
        "region_code": "N",
        "is_current": True,
    }
    bind(stock.seed_lookups(warehouse), schemas.DEALER_DIMENSION, dealer)
    bind(warehouse, schemas.CAMPAIGN_DEALERS, ("C1", "D1", "N"))
    unmatched_change = change("absent", "2024-03-05", dealer_id=" d1")
    valid_changes = [
        change(order_id, "2024-03-05") for order_id in ("equal", "later", "older")
    ]
    feed_state_df = load_repair_changes(warehouse, *valid_changes, unmatched_change)

    change_dates = {"equal": "2024-03-05", "later": "2024-03-06", "older": "2024-03-04"}
    change_dates["new"] = "2023-01-01"
    rejected = [
        change(order_id, date, "OPEN", dealer_id="d1 ")
        for order_id, date in change_dates.items()
    ]
    seed_table(
        warehouse,
        schemas.DEALER_REJECTS,
        *make_reject_rows(*rejected, rejected[0] | {"vehicle_id": "?"}),
    )
    batch_df = make_df(warehouse.spark, schemas.REPAIR_FEED.ddl, [unmatched_change])
    repairs.check_assignments(warehouse, RUN, batch_df)

    for run, expected_count in ((RUN, 6), (LATER, 1)):
        assert (
            recovery.reload_assignments(warehouse, run, feed_state_df).count()
            == expected_count
        )
        fact_df = read_fact_with_order_id(warehouse)
        assert values(
            fact_df, "repair_order_key", "repair_order_id", "repair_status"
        ) == [
            (100001, "absent", "COMPLETED"),
            (100002, "equal", "COMPLETED"),
            (100003, "later", "OPEN"),
            (100004, "older", "COMPLETED"),
            (100005, "new", "OPEN"),
        ]
    reprocessed_at_by_id = dict(
        values(warehouse.read(schemas.DEALER_REJECTS), "reject_id", "reprocessed_at")
    )
    assert reprocessed_at_by_id == {1: NOW, 2: NOW, 3: NOW, 4: NOW, 5: None, 6: NOW}


def test_feed_rejects_are_corrected_loaded_and_marked_reprocessed_once(warehouse):
    bind(warehouse, schemas.RECALL_CAMPAIGNS, (1, "C1"))
    bind(warehouse, schemas.VEHICLE_GOLDEN, (101, "V1"))
    dealer_version = {"dealer_key": 1, "dealer_id": "D1", "effective_from": stock.START}
    seed_table(
        warehouse, schemas.DEALER_DIMENSION, dealer_version | {"is_current": True}
    )
    feed_state_df = load_repair_changes(warehouse, change("R1", "2024-03-05"))

    repair_payloads = [
        change("R1", "2024-03-05", parts_cost="1,5"),
        change("R2", "2024-03-05", parts_cost="12,50", repair_start_date="29.02.2024"),
        change("R3", "2024-03-05", vehicle_id="V9"),
        change("R4", "soon"),
        "no object",
    ]
    dealer_payloads = [record(" d2", "15.03.2024"), record("D3", "30.02.2024")]
    seed_table(
        warehouse,
        schemas.REJECT_LOG,
        *make_reject_rows(
            *repair_payloads, source_system="TEST", source_table="repair_feed"
        ),
        *make_reject_rows(
            *dealer_payloads, first=6, source_system="TEST", source_table="dealer_feed"
        ),
    )
    failed_outcomes = {3: "UNRESOLVED", 4: "INVALID", 5: "UNREADABLE", 7: "INVALID"}
    for run, resolved_outcomes in (
        (RUN, {1: "SUPERSEDED", 2: "RECOVERED", 6: "RECOVERED"}),
        (LATER, {}),
    ):
        replayed_df = recovery.replay_feed_rejects(warehouse, run, feed_state_df)
        assert (
            dict(values(replayed_df, "reject_id", "outcome"))
            == failed_outcomes | resolved_outcomes
        )

    fact_rows = values(
        warehouse.read(schemas.REPAIR_FACT), "repair_start_date", "parts_cost"
    )
    assert fact_rows == [(day("2024-02-29"), 12.5), (day("2024-03-01"), None)]
    assert values(warehouse.read(schemas.DEALER_STAGING), "load_date") == [
        (day("2024-03-15"),)
    ]
    assert values(warehouse.read(schemas.DEALER_DIMENSION), "dealer_id") == [
        ("D1",),
        ("D2",),
    ]

"""Tests for reports, using small inputs with hand-calculated expected results."""

from decimal import Decimal

import pytest

from recallyard import schemas
from recallyard.models import enrolments, repairs
from recallyard.models.vehicles import build_golden_vehicles, reconcile_history
from recallyard.plans.extracts import Extracts
from recallyard.reports import campaigns, feeds, operations, vehicles
from recallyard.reports import repairs as repair_reports
from tests.stock import build, change, make_enrolment_row, export, make_ownership_row
from tests.support import day, make_df, utc_timestamp, physical_plan, settings, values


@pytest.fixture
def rows(spark):
    return lambda spec, *records: make_df(spark, spec.ddl, records)


@pytest.fixture
def changes(rows):
    return lambda *records: repairs.get_valid_changes(
        rows(schemas.REPAIR_FEED, *records)
    )


def test_reconcile_history_keeps_all_versions_and_owners(rows):
    master_rows = [build(1, "A", is_current=False), build(2, "A"), build(3, "B")]
    ownership_rows = [
        make_ownership_row(11, "A", is_current_owner=False),
        make_ownership_row(12, "A"),
        make_ownership_row(13, "C"),
    ]
    history_df = reconcile_history(
        rows(schemas.VEHICLE_MASTER, *master_rows),
        rows(schemas.VEHICLE_OWNERSHIP, *ownership_rows),
    )
    assert values(history_df, "vehicle_golden_key", "completeness_state") == [
        (1, "MASTER_ONLY"),
        (2, "COMPLETE"),
        (2, "COMPLETE"),
        (3, "MASTER_ONLY"),
        (13, "OWNERSHIP_ONLY"),
    ]


def test_enrolment_with_superseded_vehicle_key_is_reported_as_stale(rows):
    master_df = rows(
        schemas.VEHICLE_MASTER, build(1, "A", is_current=False), build(2, "A")
    )
    golden_df = build_golden_vehicles(
        master_df, rows(schemas.VEHICLE_OWNERSHIP, make_ownership_row(11, "A"))
    )
    fact_df = rows(
        schemas.ENROLMENT_FACT, make_enrolment_row(7, 1), make_enrolment_row(8, 2)
    )
    stale_df = feeds.find_stale_enrolment_keys(fact_df, master_df, golden_df)
    assert values(stale_df) == [(7, 1, 1, "A", 2, "SUPERSEDED", True)]


def test_month_end_counts_revert_to_earlier_owner_when_later_interval_ends(rows):
    fleet_interval = {
        "ownership_start_date": day("2024-12-31"),
        "ownership_end_date": day("2025-02-28"),
    }
    ownership_df = rows(
        schemas.VEHICLE_OWNERSHIP,
        make_ownership_row(1, "A", owner_type="PRIVATE"),
        make_ownership_row(2, "A", owner_type="FLEET", **fleet_interval),
    )
    counts_df = vehicles.count_vehicles_at_month_end(
        ownership_df, day("2024-11-01"), day("2025-02-01")
    )
    assert values(counts_df, "month_end", "owner_type", "vehicles", "newly_owned") == [
        (day("2024-11-30"), "PRIVATE", 1, 0),
        (day("2024-12-31"), "FLEET", 1, 1),
        (day("2025-01-31"), "FLEET", 1, 0),
        (day("2025-02-28"), "PRIVATE", 1, 0),
    ]


def test_survival_curve_right_censors_unrepaired_vehicles(rows, changes):
    exports = [export(vehicle_id, "2024-02-01") for vehicle_id in ("V1", "V2", "V3")]
    exports.append(export("V4", "2024-03-01", enrolment_date="2024-02-25"))
    enrolments_df = enrolments.get_latest_state(
        enrolments.get_valid_exports(rows(schemas.ENROLMENT_FEED, *exports))
    )
    orders_df = changes(
        change("R1", "2024-03-01", repair_end_date="2024-01-20"),
        change("R2", "2024-03-01", repair_end_date="2024-02-11", vehicle_id="V2"),
    )
    curve_df = campaigns.compute_survival_curve(
        enrolments_df, orders_df, today=day("2024-03-01")
    )
    assert values(curve_df) == [("C1", 0, 4, 1, 0.75), ("C1", 10, 2, 1, 0.375)]


def test_status_duration_starts_at_first_of_consecutive_same_status_changes(changes):
    status_by_day = {
        "01": "OPEN",
        "02": "OPEN",
        "04": None,
        "05": None,
        "09": "OPEN",
        "10": None,
    }
    feed_df = changes(
        *[
            change("R1", f"2024-03-{day_of_month}", status)
            for day_of_month, status in status_by_day.items()
        ]
    )
    assert values(repair_reports.summarize_status_transitions(feed_df)) == [
        (None, "OPEN", 1, 1, 5 * 86400, 5 * 86400),
        ("OPEN", None, 2, 1, 2 * 86400, 3 * 86400),
    ]


def test_cost_outlier_detection_uses_full_decimal_precision(changes):
    costs = ["9"] * 4 + ["10"] * 2 + ["11"] * 3 + ["16", "16.000000001"]
    orders_df = changes(
        *[
            change(f"R{i}", "2024-03-05", parts_cost=cost)
            for i, cost in enumerate(costs)
        ]
    )
    outliers_df = repair_reports.find_cost_outliers(orders_df)
    actual = values(outliers_df, "parts_cost", "median_cost", "median_deviation")
    assert actual == [(Decimal("16.000000001"), 10, 1)]


def test_find_late_changes_flags_late_arrivals_but_not_redeliveries(changes):
    feed_df = changes(
        change("R1", "2024-03-05", extract_timestamp="2024-03-05T03:59:59"),
        change("R1", "2024-03-05", extract_timestamp="2024-03-06T00:00:00"),
        change("R2", "2024-03-04", extract_timestamp="2024-03-05T04:00:00"),
    )
    late_df = feeds.find_late_changes(feed_df, first_mark=utc_timestamp("2024-01-01"))
    actual = values(late_df, "repair_order_id", "run_time", "seconds_behind")
    assert actual == [("R2", utc_timestamp("2024-03-05T08:00:00"), 86400)]


def test_back_to_back_runs_are_not_counted_as_overlapping(rows):
    intervals = [(1, 3, "FAILED"), (2, 4, None), (3, 5, "FAILED"), (4, 4, "FAILED")]
    runs = [
        {
            "batch_id": start,
            "batch_name": "load",
            "run_date": day("2024-03-01"),
            "start_time": utc_timestamp(f"2024-03-01T0{start}:00"),
            "end_time": utc_timestamp(f"2024-03-01T0{end}:00"),
            "status": status,
        }
        for start, end, status in intervals
    ]
    health_df = operations.summarize_run_health(rows(schemas.BATCH_LOG, *runs))
    assert values(health_df) == [("load", day("2024-03-01"), 4, 3, 2, 7200, 2)]


def test_golden_key_lookup_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    keys_df = Extracts(spark, odd_dir).golden.select("vehicle_id", "vehicle_golden_key")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(keys_df)
    assert (
        "EqualTo(is_current,true)" in plan and "EqualTo(is_current_owner,true)" in plan
    )
    assert "make:string" not in plan and "owner_type:string" not in plan

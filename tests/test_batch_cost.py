"""Tests that a small batch neither reads nor rewrites unaffected partitions."""

import json
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import Mock

import pytest

from recallyard import schemas
from recallyard.jobs import cycles, repairs, reporting
from recallyard.operators import merge
from recallyard.streaming import monitors
from tests import stock
from tests.stock import (
    change,
    make_enrolment_row,
    write_landing_file,
    record,
    seed_table,
)
from tests.support import (
    NOW,
    day,
    make_df,
    utc_timestamp,
    physical_plan,
    settings,
    values,
)

pytestmark = pytest.mark.usefixtures("few_rows")

# One order per month of 2024, started and last modified in that month.
ORDER_CHANGES = [
    change(
        f"R{month}",
        f"2024-{month:02}-05",
        "OPEN",
        repair_start_date=f"2024-{month:02}-05",
    )
    for month in range(1, 13)
]
ORDER_START_COLUMNS = ["repair_order_key", "repair_start_date"]
PAIR_SCHEMA = "campaign_key bigint, vehicle_golden_key bigint"


@contextmanager
def only_partitions_of(warehouse, spec, *rows):
    """Temporarily corrupt all partitions except those of `rows`; assert they are not rewritten."""
    table = warehouse.table(spec)
    partitions = table.partitions_of(make_df(warehouse.spark, spec.ddl, rows))
    files = Path(table.path.removeprefix("file:")).rglob("*.parquet")
    backups = {
        path: path.read_bytes() for path in files if path.parent.name not in partitions
    }
    assert len(backups) >= 3
    for path in backups:
        # Deliberately corrupt the test file so that any read fails.
        path.write_text("not Parquet")
    yield
    for path, content in backups.items():
        assert path.exists()
        path.write_bytes(content)


def scheduled(warehouse):
    cycles.repair_cycle(warehouse, NOW)


@pytest.mark.parametrize("load", [scheduled])
def test_moved_order_touches_only_old_and_new_partitions_and_registry_bucket(
    warehouse, load
):
    write_landing_file(
        stock.seed_lookups(warehouse), schemas.REPAIR_FEED, "1.csv", *ORDER_CHANGES
    )
    load(warehouse)
    moved_order = change("R3", "2025-01-01", repair_start_date="2024-05-05")
    write_landing_file(warehouse, schemas.REPAIR_FEED, "2.csv", moved_order)
    partition_rows = [
        {"repair_start_date": day(start)} for start in ("2024-03-05", "2024-05-05")
    ]
    with (
        only_partitions_of(warehouse, schemas.REPAIR_FACT, *partition_rows),
        only_partitions_of(
            warehouse, schemas.REPAIR_REGISTRY, {"repair_order_id": "R3"}
        ),
    ):
        load(warehouse)
    start_dates = values(warehouse.read(schemas.REPAIR_FACT), "repair_start_date")
    assert [start.month for (start,) in start_dates] == [1, 2, 4, 5, *range(5, 13)]


def test_order_lookup_reads_only_its_month_partition(spark, warehouse):
    write_landing_file(
        stock.seed_lookups(warehouse), schemas.REPAIR_FEED, "1.csv", *ORDER_CHANGES
    )
    scheduled(warehouse)
    key, start = values(warehouse.read(schemas.REPAIR_FACT), *ORDER_START_COLUMNS)[2]
    orders_df = make_df(spark, "repair_order_key bigint", [(key,), (key + 99,)])
    with only_partitions_of(
        warehouse, schemas.REPAIR_FACT, {"repair_start_date": start}
    ):
        existing_df = repairs.read_existing_fact_rows(warehouse, orders_df)
        assert values(existing_df, *ORDER_START_COLUMNS) == [(key, day("2024-03-05"))]


def test_order_change_touches_only_its_alert_partitions(warehouse):
    write_landing_file(warehouse, schemas.REPAIR_FEED, "1.csv", *ORDER_CHANGES)
    monitors.watch_stalled_orders(warehouse).awaitTermination()
    write_landing_file(
        warehouse, schemas.REPAIR_FEED, "2.csv", change("R3", "2024-03-06")
    )
    with (
        only_partitions_of(
            warehouse, schemas.STALLED_ORDERS, ("R3", utc_timestamp("2024-03-05"))
        ),
        only_partitions_of(warehouse, schemas.ORDER_SPANS, {"repair_order_id": "R3"}),
    ):
        monitors.watch_stalled_orders(warehouse).awaitTermination()
    stalled = values(warehouse.read(schemas.STALLED_ORDERS), "stalled_since")
    assert [since.month for (since,) in stalled] == [1, 2, *range(4, 12)]


def test_dealer_record_touches_only_its_dimension_bucket(warehouse):
    write_landing_file(
        warehouse,
        schemas.DEALER_FEED,
        "d_20240101.csv",
        *[record(f"D{n}") for n in range(20)],
    )
    cycles.dealer_cycle(warehouse, NOW)
    write_landing_file(
        warehouse, schemas.DEALER_FEED, "d_20240201.csv", record("D7", "2024-02-01")
    )
    with (
        only_partitions_of(warehouse, schemas.DEALER_DIMENSION, {"dealer_id": "D7"}),
        only_partitions_of(warehouse, schemas.DEALER_REGISTRY, {"dealer_id": "D7"}),
    ):
        cycles.dealer_cycle(warehouse, NOW)
    assert warehouse.read(schemas.DEALER_DIMENSION).count() == 21


@pytest.fixture
def with_facts(warehouse):
    seed_table(
        stock.seed_lookups(warehouse),
        schemas.ENROLMENT_FACT,
        make_enrolment_row(1, 101),
    )
    seed_table(
        warehouse,
        schemas.REPAIR_FACT,
        (5, 1, 10, 101, stock.START, None, "COMPLETED", True),
    )
    return warehouse


@pytest.fixture
def a_campaign_a_month(warehouse):
    """Seed four monthly campaigns, each with an enrolment and a repair for the same vehicle."""
    dates = {key: day(f"2024-{key:02}-05") for key in range(1, 5)}
    enrolment_rows = [(key, key, 101, None, date) for key, date in dates.items()]
    repair_rows = [
        (key, key, 10, 101, date, None, "COMPLETED", True)
        for key, date in dates.items()
    ]
    seed_table(warehouse, schemas.ENROLMENT_FACT, *enrolment_rows)
    seed_table(warehouse, schemas.REPAIR_FACT, *repair_rows)
    return warehouse


def corrupt_data_pages(path):
    """Simulate corruption by zeroing a Parquet file's data pages, leaving the footer readable."""
    content = path.read_bytes()
    footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    path.write_bytes(content[:4] + bytes(footer_offset - 4) + content[footer_offset:])
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)


def test_lineage_filters_are_pushed_down_to_a_single_scan_per_fact(spark, with_facts):
    report_df = reporting.build_lineage_report(with_facts)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(
            report_df.filter("campaign_key = 1 AND vehicle_golden_key = 101")
        )
    for fact in ("enrolment_fact", "repair_fact"):
        (scan,) = [line for line in plan.splitlines() if f"warehouse/{fact}" in line]
        assert (
            "EqualTo(campaign_key,1)" in scan
            and "EqualTo(vehicle_golden_key,101)" in scan
        )


def test_upsert_on_integer_key_matches_existing_rows_without_shuffle(
    spark, warehouse, monkeypatch
):
    keys = [*range(-70, 200), 2**63 - 1]
    updated_keys = [-65, -64, -1, 0, 63, 64, 127, 2**63 - 1]
    table = warehouse.table(schemas.RECALL_CAMPAIGNS)
    ddl = schemas.RECALL_CAMPAIGNS.ddl
    table.replace(make_df(spark, ddl, [(key, "old") for key in keys]))
    original_upsert, merged_dfs = merge.upsert, []

    def spy_upsert(*args):
        merged_dfs.append(original_upsert(*args))
        return merged_dfs[-1]

    monkeypatch.setattr(merge, "upsert", spy_upsert)
    table.upsert(make_df(spark, ddl, [(key, "new") for key in updated_keys]))
    expected = [(key, "new" if key in updated_keys else "old") for key in keys]
    assert values(table.read(), "campaign_key", "campaign_id") == expected
    assert "hashpartitioning(campaign_key" not in physical_plan(merged_dfs[0])


def test_landing_files_and_tables_are_compressed(spark, with_facts):
    landing = with_facts.landing(schemas.REPAIR_FEED)
    df = make_df(spark, schemas.REPAIR_FEED.ddl, [("R1", "two\nlines", "")] * 1000)
    landing.write(df, "batch")
    assert values(landing.read().drop("landed_file")) == values(df)
    root = Path(with_facts.root.removeprefix("file:"))
    assert 0 < sum(path.stat().st_size for path in root.rglob("part-*.csv*")) < 5000
    assert {path.suffixes[-2] for path in root.rglob("*.parquet")} == {".zstd"}


def spy_on(monkeypatch, module, name):
    """Patch a function with a mock that records calls and delegates to the original."""
    monkeypatch.setattr(module, name, spy := Mock(wraps=getattr(module, name)))
    return spy


def test_repair_load_looks_up_order_partitions_once(warehouse, monkeypatch):
    seed_table(
        stock.seed_lookups(warehouse),
        schemas.ENROLMENT_FACT,
        make_enrolment_row(1, 101),
    )
    write_landing_file(warehouse, schemas.REPAIR_FEED, "1.csv", ORDER_CHANGES[2])
    scheduled(warehouse)
    write_landing_file(
        warehouse, schemas.REPAIR_FEED, "2.csv", change("R3", "2025-01-01")
    )
    lookup_spy = spy_on(monkeypatch, repairs, "_places_of")
    scheduled(warehouse)
    assert lookup_spy.call_count == 1
    assert values(warehouse.read(schemas.ENROLMENT_FACT), "status") == [("COMPLETED",)]


def test_load_and_assignment_check_share_deduplicated_changes(warehouse, monkeypatch):
    seed_table(
        stock.seed_lookups(warehouse),
        schemas.CAMPAIGN_DEALERS,
        ("other", "other", "other"),
    )
    latest_change = change(
        "R3", "2025-01-01", parts_cost="007.50", qc_pass_flag="maybe"
    )
    write_landing_file(
        warehouse, schemas.REPAIR_FEED, "1.csv", ORDER_CHANGES[2], latest_change
    )
    dedup_spy = spy_on(monkeypatch, repairs.repairs, "latest_per_key")
    scheduled(warehouse)
    assert dedup_spy.call_count == 1
    ((payload,),) = values(warehouse.read(schemas.DEALER_REJECTS), "raw_row_data")
    (source_row,) = make_df(
        warehouse.spark, schemas.REPAIR_FEED.ddl, [latest_change]
    ).collect()
    assert list(json.loads(payload).items()) == list(source_row.asDict().items())

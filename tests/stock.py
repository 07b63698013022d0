"""Helpers for seeding a small test warehouse and building records with valid defaults."""

from pyspark.sql.functions import lit

from recallyard import schemas
from tests.support import NOW, day, make_df

START = day("2022-03-15")


def bind(warehouse, spec, *rows):
    warehouse.bind(spec, make_df(warehouse.spark, spec.ddl, rows))


def seed_table(warehouse, spec, *rows):
    warehouse.table(spec).replace(make_df(warehouse.spark, spec.ddl, rows), NOW)


def write_landing_file(warehouse, feed, filename, *rows):
    warehouse.landing(feed).write_named(
        make_df(warehouse.spark, feed.ddl, rows), lit(filename)
    )


def seed_lookups(warehouse):
    """Bind lookups for campaign C1 (key 1), dealer D1 (key 10) and vehicles V1-V3 (101-103)."""
    campaign = {"campaign_key": 1, "campaign_id": "C1", "campaign_status": "ACTIVE"}
    vehicles = [
        {
            "vehicle_golden_key": 100 + n,
            "vehicle_id": f"V{n}",
            "recall_eligible_flag": n < 3,
        }
        for n in (1, 2, 3)
    ]
    bind(warehouse, schemas.RECALL_CAMPAIGNS, campaign)
    bind(warehouse, schemas.VEHICLE_GOLDEN, *vehicles)
    dealer = {"dealer_key": 10, "dealer_id": "D1", "is_current": True}
    bind(warehouse, schemas.DEALER_DIMENSION, dealer)
    return warehouse


def build(key, vehicle, **overrides):
    defaults = {
        "effective_from": START,
        "is_current": True,
        "recall_eligible_flag": True,
    }
    return {"vehicle_key": key, "vehicle_id": vehicle, **defaults, **overrides}


def make_ownership_row(key, vehicle, **overrides):
    defaults = {"ownership_start_date": START, "is_current_owner": True}
    return {"ownership_key": key, "vehicle_id": vehicle, **defaults, **overrides}


def make_enrolment_row(key, vehicle_key, **overrides):
    defaults = {"campaign_key": 1, "enrolment_date": START, "status": "ENROLLED"}
    return {
        "campaign_vehicle_key": key,
        "vehicle_golden_key": vehicle_key,
        **defaults,
        **overrides,
    }


def record(dealer, load_date="2024-01-01", **overrides):
    defaults = {"dealer_name": "Garage", "region_code": "N"}
    return {"dealer_id": dealer, "load_date": load_date, **defaults, **overrides}


def export(vehicle, extract_date, **overrides):
    defaults = {
        "campaign_id": "C1",
        "enrolment_status": "ENROLLED",
        "enrolment_date": "2024-02-01",
    }
    return {
        "vehicle_id": vehicle,
        "extract_date": extract_date,
        **defaults,
        **overrides,
    }


def change(order_id, modified_date, status="COMPLETED", **overrides):
    return {
        "repair_order_id": order_id,
        "campaign_id": "C1",
        "vehicle_id": "V1",
        "dealer_id": "D1",
        "repair_status": status,
        "qc_pass_flag": "Y",
        "repair_start_date": "2024-03-01",
        "repair_end_date": "2024-03-04",
        "last_modified_date": f"{modified_date}T00:00:00",
        **overrides,
    }

"""Plans for the enrolment feed and the jobs that write to the enrolment fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from recallyard.jobs import enrolments as jobs
from recallyard.jobs.cycles import enrolment_cycle
from recallyard.jobs.runs import run_logged
from recallyard.models import enrolments as models
from recallyard.plans.extracts import (
    ENROLMENT_WATERMARK,
    RUN,
    Extracts,
    SandboxWarehouse,
)
from recallyard.schemas import (
    ENROLMENT_FACT,
    ENROLMENT_FEED,
    RECALL_CAMPAIGNS,
    VEHICLE_GOLDEN,
)
from recallyard.session import run_concurrently
from recallyard.settings import ENROLMENT_WINDOW_DAYS


def _build_warehouse_with_lookups(
    spark: SparkSession, data_dir: str
) -> SandboxWarehouse:
    warehouse = SandboxWarehouse(spark, data_dir)
    warehouse.use(RECALL_CAMPAIGNS)
    warehouse.bind(VEHICLE_GOLDEN, warehouse.extracts.golden)
    return warehouse


def enrolment_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each campaign-vehicle pair across all daily exports."""
    return Extracts(spark, data_dir).enrolments


def enrolment_feed_rejoin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each newly exported enrolment to the full export history of its campaign and vehicle."""
    extracts = Extracts(spark, data_dir)
    feed = extracts[ENROLMENT_FEED]
    return models.build_export_history(
        feed, extracts.campaigns, extracts.golden, ENROLMENT_WATERMARK
    )


def enrolment_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily exports and return the resulting enrolment fact table."""
    warehouse = _build_warehouse_with_lookups(spark, data_dir)
    batch, _ = run_concurrently(
        spark,
        lambda: models.validate_exports(warehouse.deliver(ENROLMENT_FEED)),
        lambda: warehouse.copy(ENROLMENT_FACT),
    )
    jobs.load_exports(warehouse, RUN, batch, ENROLMENT_WATERMARK)
    return warehouse.read(ENROLMENT_FACT)


def enrolment_windowed_merge(
    spark: SparkSession, data_dir: str, window_days: int = ENROLMENT_WINDOW_DAYS
) -> DataFrame:
    """Return each enrolment's merge action when only target rows within `window_days` can match."""
    warehouse = _build_warehouse_with_lookups(spark, data_dir)
    warehouse.copy(ENROLMENT_FACT)
    last_key = warehouse.table(ENROLMENT_FACT).last_key
    latest_state = warehouse.extracts.enrolments.filter(
        col("extract_date") > ENROLMENT_WATERMARK
    )
    merged = jobs.merge_state(warehouse, RUN, latest_state, window_days).rows

    key = ENROLMENT_FACT.surrogate
    action = when(col(key) > last_key, "INSERTED").otherwise("UPDATED")
    return (
        warehouse.read(ENROLMENT_FACT)
        .select(
            key, *models.PAIR_KEY_COLUMNS, "customer_key", "enrolment_date", "status"
        )
        .join(merged.select(key, action.alias("merge_action")), key, "left")
        .fillna({"merge_action": "KEPT"})
    )


def enrol_eligible_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add missing enrolments for eligible vehicles in active campaigns and return the new rows."""
    warehouse = _build_warehouse_with_lookups(spark, data_dir)
    warehouse.copy(ENROLMENT_FACT)
    last_key = warehouse.table(ENROLMENT_FACT).last_key
    jobs.enrol_eligible(warehouse, RUN)
    return warehouse.read(ENROLMENT_FACT).filter(
        col(ENROLMENT_FACT.surrogate) > last_key
    )


def enrolment_completion_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync completed and passed repairs to the enrolment fact table and return the result."""
    warehouse = SandboxWarehouse(spark, data_dir)
    run_concurrently(
        spark, warehouse.build_repair_fact, lambda: warehouse.copy(ENROLMENT_FACT)
    )
    jobs.sync_completions(warehouse, RUN, restamp=True)
    return warehouse.read(ENROLMENT_FACT)


def enrolment_concurrent_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load and completion sync concurrently and return the enrolment fact table.

    The writes are serialized. In either order, the result equals running the load, then the sync.
    """
    warehouse = _build_warehouse_with_lookups(spark, data_dir)
    run_concurrently(
        spark,
        warehouse.build_repair_fact,
        lambda: warehouse.copy(ENROLMENT_FACT),
        lambda: warehouse.deliver(ENROLMENT_FEED),
    )
    run_concurrently(
        spark,
        lambda: enrolment_cycle(warehouse, RUN.now),
        lambda: run_logged(
            warehouse, "completion_sync", RUN.now, jobs.sync_completions
        ),
    )
    return warehouse.read(ENROLMENT_FACT)

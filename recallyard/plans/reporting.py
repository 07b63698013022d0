"""Plans for the lineage report, the end-to-end warehouse run and the date dimension."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from recallyard.functions.calendar import Holidays, register_sql_functions
from recallyard.jobs import reporting
from recallyard.jobs.cycles import full_run
from recallyard.jobs.enrolments import sync_completions
from recallyard.jobs.runs import Run
from recallyard.models.dealers import parents
from recallyard.models.enrolments import apply_completions
from recallyard.models.repairs import get_completions
from recallyard.plans.extracts import RUN, Extracts, SandboxWarehouse
from recallyard.schemas import (
    DATE_DIMENSION,
    DEALER_ANCESTORS,
    DEALER_DIMENSION,
    DEALER_FEED,
    ENROLMENT_FACT,
    ENROLMENT_FEED,
    LINEAGE_SNAPSHOT,
    OWNERSHIP_EXTRACT,
    RECALL_CAMPAIGNS,
    REPAIR_FACT,
    REPAIR_FEED,
    VEHICLE_GOLDEN,
    VEHICLE_MASTER,
    VEHICLE_OWNERSHIP,
)
from recallyard.session import run_concurrently
from recallyard.settings import FIRST_FISCAL_MONTH, HOLIDAYS
from recallyard.sources.scratch import materialize

SNAPSHOT_INTERVAL = timedelta(minutes=60)


def recall_lineage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each enrolment in an active campaign to its repairs, dealer and parent dealer.

    The same rows are available in SQL through the `recall_lineage` view.
    """
    warehouse = SandboxWarehouse(spark, data_dir)
    extracts = warehouse.extracts
    repairs, dealers = extracts.repair_fact_and_dealers()
    repairs = materialize(REPAIR_FACT.conform(repairs, RUN.now))
    enrolments = apply_completions(
        extracts[ENROLMENT_FACT], get_completions(repairs), RUN.now
    )

    warehouse.use(RECALL_CAMPAIGNS)
    warehouse.bind(ENROLMENT_FACT, enrolments)
    warehouse.bind(REPAIR_FACT, repairs)
    warehouse.bind(VEHICLE_GOLDEN, extracts.golden)
    warehouse.bind(DEALER_DIMENSION, dealers)
    warehouse.bind(DEALER_ANCESTORS, parents(dealers.filter("is_current")))
    return reporting.build_lineage_report(warehouse)


def recall_lineage_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage snapshot, created before repairs are loaded and refreshed afterwards."""
    warehouse = SandboxWarehouse(spark, data_dir)
    run_concurrently(
        spark, warehouse.build_lookups, lambda: warehouse.copy(ENROLMENT_FACT)
    )
    warehouse.bind(
        DEALER_ANCESTORS, parents(warehouse.read(DEALER_DIMENSION).filter("is_current"))
    )
    reporting.refresh_snapshot(warehouse, Run(RUN.now - SNAPSHOT_INTERVAL))

    warehouse.load_repairs()
    sync_completions(warehouse, RUN)
    reporting.refresh_snapshot(warehouse, RUN)
    return warehouse.read(LINEAGE_SNAPSHOT)


def warehouse_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every load in order, starting from the landed files, and return the lineage report."""
    warehouse = SandboxWarehouse(spark, data_dir)
    warehouse.use(RECALL_CAMPAIGNS, VEHICLE_MASTER, OWNERSHIP_EXTRACT)
    run_concurrently(
        spark,
        lambda: warehouse.copy(VEHICLE_OWNERSHIP),
        lambda: warehouse.copy(ENROLMENT_FACT),
        lambda: warehouse.deliver(DEALER_FEED),
        lambda: warehouse.deliver(ENROLMENT_FEED),
        lambda: warehouse.deliver(REPAIR_FEED),
    )
    full_run(warehouse, RUN.now)
    return reporting.build_lineage_report(warehouse)


def date_dimension(
    spark: SparkSession,
    data_dir: str,
    holidays: Holidays = HOLIDAYS,
    first_fiscal_month: int = FIRST_FISCAL_MONTH,
) -> DataFrame:
    """Build the date dimension, with business days and fiscal periods, over the enrolment years."""
    warehouse = SandboxWarehouse(spark, data_dir)
    warehouse.use(ENROLMENT_FACT)
    reporting.rebuild_calendar(warehouse, RUN, holidays, first_fiscal_month)
    return warehouse.read(DATE_DIMENSION).drop("loaded_at")


def business_day_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weekday enrolment and completion dates using the `is_business_day` SQL function."""
    register_sql_functions(spark)
    return Extracts(spark, data_dir)[ENROLMENT_FACT].selectExpr(
        "campaign_vehicle_key",
        "enrolment_date",
        "is_business_day(enrolment_date) AS enrolled_on_business_day",
        "repair_completion_date",
        "is_business_day(repair_completion_date) AS completed_on_business_day",
    )

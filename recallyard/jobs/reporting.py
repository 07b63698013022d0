"""Reporting jobs for dashboards and SQL users: lineage report, snapshot and date dimension."""

from pyspark.sql import DataFrame

from recallyard.functions.calendar import Holidays, register_sql_functions
from recallyard.jobs.common import in_turn
from recallyard.jobs.runs import Counts, Run
from recallyard.models import dates, lineage
from recallyard.schemas import (
    DATE_DIMENSION,
    DEALER_ANCESTORS,
    DEALER_DIMENSION,
    ENROLMENT_FACT,
    LINEAGE_SNAPSHOT,
    RECALL_CAMPAIGNS,
    REPAIR_FACT,
    TABLES,
    VEHICLE_GOLDEN,
)
from recallyard.settings import FIRST_FISCAL_MONTH, HOLIDAYS
from recallyard.sources.warehouse import Warehouse


def _build_lineage(warehouse: Warehouse) -> DataFrame:
    return lineage.build_recall_lineage(
        enrolments=warehouse.read(ENROLMENT_FACT),
        campaigns=warehouse.read(RECALL_CAMPAIGNS),
        golden=warehouse.read(VEHICLE_GOLDEN),
        repairs=warehouse.read(REPAIR_FACT),
        dealers=warehouse.read(DEALER_DIMENSION),
        ancestors=warehouse.read(DEALER_ANCESTORS),
    )


def build_lineage_report(warehouse: Warehouse) -> DataFrame:
    """Build the lineage report from the current tables and register it as a temporary view."""
    report = _build_lineage(warehouse)
    report.createOrReplaceTempView(lineage.VIEW_NAME)
    return report


@in_turn
def refresh_snapshot(warehouse: Warehouse, run: Run) -> Counts:
    """Overwrite the lineage snapshot. Readers see the previous one until the write completes."""
    result = warehouse.table(LINEAGE_SNAPSHOT).replace(
        _build_lineage(warehouse), run.now
    )
    return Counts.derived(result)


@in_turn
def rebuild_calendar(
    warehouse: Warehouse,
    run: Run,
    holidays: Holidays = HOLIDAYS,
    first_fiscal_month: int = FIRST_FISCAL_MONTH,
) -> Counts:
    """Overwrite the date dimension with the full years spanned by the enrolment dates."""
    fact = warehouse.read(ENROLMENT_FACT)
    date_dim = dates.build_date_dimension(
        fact, "enrolment_date", holidays, first_fiscal_month
    )
    result = warehouse.table(DATE_DIMENSION).replace(date_dim, run.now)
    return Counts.derived(result)


def register_sql_objects(warehouse: Warehouse) -> None:
    """Register every table, the lineage view and the SQL functions in the session."""
    warehouse.register_views(TABLES)
    build_lineage_report(warehouse)
    register_sql_functions(warehouse.spark)

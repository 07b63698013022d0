"""Campaign reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recallyard.plans.extracts import RUN, Extracts
from recallyard.reports import campaigns as reports
from recallyard.schemas import ENROLMENT_FEED


def campaign_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's funnel from enrolled to repaired vehicles."""
    extracts = Extracts(spark, data_dir)
    return reports.compute_progress(
        extracts.campaigns, extracts.enrolments, extracts.orders
    )


def campaign_completion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's cumulative completion by month for regulatory reporting."""
    extracts = Extracts(spark, data_dir)
    return reports.compute_completion_curve(
        extracts.campaigns, extracts.enrolments, extracts.orders
    )


def time_to_repair_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each campaign's vehicles still unrepaired, by days since enrolment."""
    extracts = Extracts(spark, data_dir)
    return reports.compute_survival_curve(
        extracts.enrolments, extracts.orders, RUN.today
    )


def outstanding_recalls_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current owners to notify about unrepaired vehicles in active campaigns."""
    extracts = Extracts(spark, data_dir)
    return reports.summarize_outstanding_by_owner(
        extracts.campaigns,
        extracts.enrolments,
        extracts.orders,
        extracts.golden,
        RUN.today,
    )


def repair_cost_fiscal_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up repair cost and labour by campaign, fiscal year and quarter, with subtotals."""
    extracts = Extracts(spark, data_dir)
    return reports.summarize_cost_by_fiscal_period(extracts.campaigns, extracts.orders)


def repair_backlog_daily(
    spark: SparkSession, data_dir: str, first: date = date(2024, 1, 1)
) -> DataFrame:
    """Count each campaign's in-progress repairs per day, from `first` up to the run date."""
    extracts = Extracts(spark, data_dir)
    return reports.compute_daily_backlog(
        extracts.campaigns, extracts.orders, first, RUN.days_back(1)
    )


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles in the raw export per campaign and month, with totals."""
    return reports.estimate_reach(Extracts(spark, data_dir)[ENROLMENT_FEED])

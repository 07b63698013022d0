"""Plans for ML models, trained on earlier data in the extracts and applied to later data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recallyard.learning import forecast, predictions, segments
from recallyard.plans.extracts import RUN, Extracts
from recallyard.schemas import VEHICLE_MASTER, VEHICLE_OWNERSHIP


def qc_failure_risk(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict each completed repair's risk of failing its quality check, to target inspections."""
    return predictions.predict_quality_check_risk(
        Extracts(spark, data_dir).orders, cutoff
    )


def repair_duration_estimate(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict each repair's duration in days from features available at booking time."""
    return predictions.predict_repair_duration(Extracts(spark, data_dir).orders, cutoff)


def repair_uptake_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Predict each enrolled vehicle's probability of a visit within 90 days to target reminders."""
    extracts = Extracts(spark, data_dir)
    vehicle_master = extracts[VEHICLE_MASTER]
    ownership = extracts[VEHICLE_OWNERSHIP]
    return predictions.predict_uptake_propensity(
        extracts.enrolments,
        extracts.orders,
        vehicle_master,
        ownership,
        cutoff,
        RUN.today,
    )


def dealer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dealers into five segments by repair volume, quality and speed."""
    return segments.cluster_dealers(Extracts(spark, data_dir).orders)


def repair_demand_forecast(
    spark: SparkSession, data_dir: str, first_monday: date = date(2025, 6, 2)
) -> DataFrame:
    """Forecast weekly repair starts per campaign four weeks ahead, to plan workshop capacity."""
    extracts = Extracts(spark, data_dir)
    return forecast.forecast_weekly_demand(
        extracts.campaigns, extracts.orders, first_monday
    )

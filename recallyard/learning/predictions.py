"""Per-repair and per-enrolment predictions. Each model trains only on rows before its `cutoff`."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    when,
)

from recallyard.functions.calendar import days_between
from recallyard.learning.linear import predict_amount, predict_probability
from recallyard.models.enrolments import PAIR_ID_COLUMNS, is_excluded
from recallyard.models.repairs import days_taken, is_completed
from recallyard.models.vehicles import BUILD_HISTORY, OWNER_HISTORY
from recallyard.operators.joins import join_dimension
from recallyard.sources.scratch import materialize

_DECADE_DAYS = 3652


def _clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [low, high] to limit the influence of outliers. Nulls are preserved."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def predict_quality_check_risk(orders: DataFrame, cutoff: date) -> DataFrame:
    """Predict the quality check failure probability of each completed repair from the cutoff on.

    Features are the campaign, the dealer, and labour hours and parts cost relative to the campaign
    average, because rushed work fails more often.
    """
    is_training = col("repair_start_date") < cutoff
    effort_columns = ["labour_hours", "parts_cost"]
    inspected_orders = materialize(
        orders.filter(is_completed() & col("qc_pass_flag").isNotNull()).select(
            "repair_order_id",
            "campaign_id",
            "dealer_id",
            "repair_start_date",
            (~col("qc_pass_flag")).alias("failed"),
            *[log(name).alias(name) for name in effort_columns],
        )
    )
    campaign_means = inspected_orders.groupBy("campaign_id").agg(
        *[avg(name).alias(f"usual_{name}") for name in effort_columns]
    )
    centred = join_dimension(
        inspected_orders, campaign_means, ["campaign_id"], "left"
    ).withColumns(
        {
            name: _clamp(col(name) - col(f"usual_{name}"), -1, 1)
            for name in effort_columns
        }
    )
    features = ["campaign_id", "dealer_id", *effort_columns]
    scored = predict_probability(centred, features, col("failed"), is_training)
    return scored.selectExpr(
        "repair_order_id", "campaign_id", "failed", "prediction AS risk"
    )


def predict_repair_duration(orders: DataFrame, cutoff: date) -> DataFrame:
    """Predict the days taken by each completed repair from the cutoff on, as of booking time.

    Durations are long-tailed, so campaign and dealer effects are fitted on a log scale. The
    back-transformed prediction estimates the median, which minimises absolute error.
    """
    completed_orders = orders.filter(is_completed() & (days_taken() >= 0)).select(
        "repair_order_id",
        "campaign_id",
        "dealer_id",
        "repair_start_date",
        days_taken().alias("actual_days"),
    )
    is_training = col("repair_start_date") < cutoff
    scored = predict_amount(
        completed_orders,
        ["campaign_id", "dealer_id"],
        log1p("actual_days"),
        is_training,
    )
    days = greatest(expm1("prediction"), lit(0.0))
    return scored.select(
        "repair_order_id", "campaign_id", "actual_days", days.alias("predicted_days")
    )


def predict_uptake_propensity(
    enrolments: DataFrame,
    orders: DataFrame,
    vehicle_master: DataFrame,
    ownership: DataFrame,
    cutoff: date,
    today: date,
    within_days: int = 90,
) -> DataFrame:
    """Predict the probability of a repair within `within_days` for enrolments from the cutoff on.

    `came_in` is the observed outcome, or null if the window did not end before `today`.
    """
    enrolled = enrolments.filter(~is_excluded()).select(
        *PAIR_ID_COLUMNS, "enrolment_date"
    )
    repair_starts = orders.select(*PAIR_ID_COLUMNS, "repair_start_date").distinct()
    is_in_window = days_between("enrolment_date", "repair_start_date").between(
        0, within_days
    )
    is_window_closed = col("enrolment_date") < today - timedelta(days=within_days)
    outcomes = (
        enrolled.join(repair_starts, PAIR_ID_COLUMNS, "left")
        .groupBy(*enrolled.columns)
        .agg(when(is_window_closed, count_if(is_in_window) > 0).alias("came_in"))
    )

    build_columns = ["make", "engine_type"]
    owner_columns = ["owner_type", "registration_country"]
    builds = BUILD_HISTORY.latest(
        vehicle_master.select(
            "vehicle_id",
            BUILD_HISTORY.key,
            BUILD_HISTORY.start,
            "build_date",
            *build_columns,
        )
    )
    owners = OWNER_HISTORY.latest(
        ownership.select(
            "vehicle_id", OWNER_HISTORY.key, OWNER_HISTORY.start, *owner_columns
        )
    )
    vehicles = builds.join(owners, "vehicle_id", "full")
    derived_features = {
        "decades_old": _clamp(
            days_between("build_date", "enrolment_date") / _DECADE_DAYS, 0, 3
        ),
        "age_unknown": col("build_date").isNull(),
        "owner_unknown": col(OWNER_HISTORY.key).isNull(),
    }
    enriched = join_dimension(outcomes, vehicles, ["vehicle_id"], "left").withColumns(
        derived_features
    )
    features = [*build_columns, *owner_columns, *derived_features]
    scored = predict_probability(
        enriched.select(*outcomes.columns, *features),
        ["campaign_id", *features],
        col("came_in"),
        col("enrolment_date") < cutoff,
    )
    return scored.selectExpr(*outcomes.columns, "prediction AS propensity")

"""Repair order reports covering durations, costs and anomalies that need review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    lit,
    percentile_approx,
    struct,
    when,
)

from recallyard.functions.calendar import Holidays, days_between, working_days_between
from recallyard.functions.text import first_matching_label
from recallyard.functions.times import seconds_between
from recallyard.models.enrolments import PAIR_ID_COLUMNS, is_excluded
from recallyard.models.repairs import (
    CHANGE_ORDER,
    days_taken,
    is_completed,
    is_passed,
    latest_state,
)
from recallyard.operators.histograms import exact_quantile
from recallyard.operators.joins import join_dimension, clear_partitioning
from recallyard.operators.latest import latest_per_key
from recallyard.operators.ordered import add_running_aggregates
from recallyard.operators.sampling import stratified_sample
from recallyard.schemas import MONEY_TYPE
from recallyard.settings import HOLIDAYS
from recallyard.sources.scratch import materialize

# Wide enough for any feed value. Arithmetic on the stored type would lose the last decimal place.
_FEED_MONEY_TYPE = "decimal(21,9)"
# Maximum relative rank error of the approximate quantiles.
_RANK_ERROR = 0.001


def compute_durations(orders: DataFrame, holidays: Holidays = HOLIDAYS) -> DataFrame:
    """Compute order durations in calendar days and business days (excluding weekends and holidays)."""
    start = col("repair_start_date")
    end = col("repair_end_date")
    return orders.select(
        "repair_order_id",
        start,
        end,
        days_taken().alias("calendar_days"),
        working_days_between(start, end, holidays).alias("business_days"),
    )


def find_reversals(changes: DataFrame) -> DataFrame:
    """Find orders whose pass was later reversed, so their enrolment may wrongly show as completed.

    `covered_elsewhere` indicates whether another order for the same recall and vehicle has passed.
    """
    last_passed_at = F.max(when(is_passed(), col("last_modified_date")))
    columns = ["repair_order_id", *PAIR_ID_COLUMNS, "last_passed_at"]
    columns += ["repair_status", "qc_pass_flag", "last_modified_date"]
    orders = latest_state(changes, last_passed_at=last_passed_at).select(*columns)
    ever_passed = materialize(orders.filter("last_passed_at IS NOT NULL"))
    passed_pairs = (
        ever_passed.filter(is_passed())
        .selectExpr(*PAIR_ID_COLUMNS, "true AS covered")
        .distinct()
    )
    return join_dimension(
        ever_passed.filter(~is_passed()), passed_pairs, PAIR_ID_COLUMNS, "left"
    ).selectExpr(*columns, "covered IS NOT NULL AS covered_elsewhere")


def find_orders_without_enrolment(
    orders: DataFrame, enrolments: DataFrame
) -> DataFrame:
    """Find completed orders billed to a campaign that did not cover the vehicle at repair start."""
    finding_conditions = {
        "NOT_ENROLLED": col("enrolment_date").isNull(),
        "EXCLUDED": is_excluded(),
        "BEFORE_ENROLMENT": col("repair_start_date") < col("enrolment_date"),
    }
    return (
        join_dimension(
            orders.filter(is_completed()), enrolments, PAIR_ID_COLUMNS, "left"
        )
        .withColumn("finding", first_matching_label(finding_conditions))
        .filter("finding IS NOT NULL")
        .select(
            "repair_order_id",
            *PAIR_ID_COLUMNS,
            "dealer_id",
            "repair_start_date",
            "parts_cost",
            "enrolment_date",
            "finding",
        )
    )


def find_repeat_visits(orders: DataFrame) -> DataFrame:
    """Find completed orders that follow an earlier one for the same recall and vehicle."""
    order_by = ["repair_start_date", "repair_order_id"]
    visit_columns = [*order_by, "repair_end_date", "qc_pass_flag", "dealer_id"]
    visits = add_running_aggregates(
        orders.filter(is_completed())
        .dropna(subset=PAIR_ID_COLUMNS)
        .select(*PAIR_ID_COLUMNS, *visit_columns),
        PAIR_ID_COLUMNS,
        order_by,
        sums={"earlier_visits": lit(1)},
        maxima={"previous": struct(*visit_columns)},
    )
    return visits.filter("earlier_visits > 0").select(
        "repair_order_id",
        *PAIR_ID_COLUMNS,
        expr("earlier_visits + 1 AS visit_number"),
        expr("previous.repair_order_id AS previous_order_id"),
        expr("previous.qc_pass_flag AS previous_passed"),
        days_between("previous.repair_end_date", "repair_start_date").alias(
            "days_since_previous"
        ),
        expr("previous.dealer_id = dealer_id AS same_dealer"),
    )


def summarize_status_transitions(changes: DataFrame) -> DataFrame:
    """Summarize how often each status transition occurs and the time spent in the prior status."""
    change_key = ["repair_order_id", "last_modified_date"]

    def add_previous_status(df: DataFrame) -> DataFrame:
        previous = {"previous": struct("last_modified_date", "repair_status")}
        statuses = df.select(*change_key, "repair_status")
        return add_running_aggregates(
            statuses, ["repair_order_id"], ["last_modified_date"], maxima=previous
        )

    status_starts = add_previous_status(
        latest_per_key(changes, change_key, CHANGE_ORDER)
    ).filter(
        "previous IS NULL OR previous.repair_status IS DISTINCT FROM repair_status"
    )
    transitions = (
        add_previous_status(status_starts)
        .filter("previous IS NOT NULL")
        .select(
            "repair_order_id",
            expr("previous.repair_status AS from_status"),
            expr("repair_status AS to_status"),
            seconds_between("previous.last_modified_date", "last_modified_date").alias(
                "seconds"
            ),
        )
    )
    return transitions.groupBy("from_status", "to_status").agg(
        count("*").alias("moves"),
        count_distinct("repair_order_id").alias("order_count"),
        avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def find_cost_outliers(
    orders: DataFrame, mad_threshold: int = 6, min_orders: int = 10
) -> DataFrame:
    """Find cost outliers among completed orders using the median absolute deviation (MAD).

    An outlier is more than `mad_threshold` MADs from its campaign's median cost. Campaigns with
    fewer than `min_orders` non-null costs have no reliable baseline and are excluded.
    """
    order_costs = materialize(
        orders.filter(is_completed())
        .dropna(subset=["campaign_id", "parts_cost"])
        .select(
            "repair_order_id",
            "campaign_id",
            "dealer_id",
            col("parts_cost").cast(_FEED_MONEY_TYPE),
        )
    )
    group_keys = ["campaign_id"]
    medians = exact_quantile(order_costs, group_keys, "parts_cost", 50, "median_cost")
    medians = materialize(
        medians.filter(col("value_count") >= min_orders).drop("value_count")
    )
    deviations = join_dimension(order_costs, medians, group_keys).withColumn(
        "deviation", expr("abs(parts_cost - median_cost)")
    )
    median_deviations = exact_quantile(
        deviations, group_keys, "deviation", 50, "median_deviation"
    )
    money_columns = [
        col(name).cast(MONEY_TYPE)
        for name in ("parts_cost", "median_cost", "median_deviation")
    ]
    return (
        join_dimension(
            clear_partitioning(deviations, group_keys), median_deviations, group_keys
        )
        .filter(col("deviation") > col("median_deviation") * mad_threshold)
        .select("repair_order_id", "campaign_id", "dealer_id", *money_columns)
    )


def estimate_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of cost, labour and duration for each campaign's completed repairs."""
    measures = ["parts_cost", "labour_hours", "calendar_days"]
    quantiles = percentile_approx("value", [0.5, 0.9, 0.99], int(1 / _RANK_ERROR))
    return (
        orders.filter(is_completed())
        .withColumn("calendar_days", days_taken())
        .select("campaign_id", *[col(name).cast("double") for name in measures])
        .unpivot("campaign_id", measures, "measure_name", "value")
        .dropna()
        .groupBy("campaign_id", "measure_name")
        .agg(count("*").alias("value_count"), quantiles.alias("at"))
        .selectExpr("* EXCEPT (at)", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99")
    )


def draw_audit_sample(
    orders: DataFrame, one_in_n: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible stratified sample of completed repairs, with at least one per dealer."""
    columns = ["repair_order_id", "dealer_id", "campaign_id", "parts_cost"]
    completed_orders = orders.filter(
        is_completed() & col("dealer_id").isNotNull()
    ).select(*columns)
    sample = stratified_sample(
        completed_orders, "dealer_id", "repair_order_id", one_in_n, seed
    )
    return sample.selectExpr(
        *columns, "stratum_size AS dealer_repairs", "sample_weight"
    )

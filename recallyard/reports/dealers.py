"""Dealer and dealer group performance reports. `dealers` holds one current version per dealer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    struct,
    trunc,
    try_divide,
    when,
)

from recallyard.functions.calendar import Holidays, working_days_between
from recallyard.functions.text import email_key, phone_key
from recallyard.models.dealers import DEALER_HISTORY, find_dealer_ancestors
from recallyard.models.repairs import days_taken, is_completed, is_passed
from recallyard.operators.components import find_connected_components
from recallyard.operators.histograms import (
    add_cumulative_counts,
    median,
    quantile,
    rank_by_count,
)
from recallyard.operators.joins import join_dimension
from recallyard.session import run_concurrently
from recallyard.settings import HOLIDAYS
from recallyard.sources.scratch import materialize


def build_scorecard(dealers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each dealer's volume, quality, speed, cost and regional rank by passed repairs."""
    aggregations = {
        "order_count": count("*"),
        "completed": count_if(is_completed()),
        "passed": count_if(is_passed()),
        "parts_cost": F.sum(when(is_completed(), col("parts_cost"))),
    }
    by_duration = orders.groupBy(
        "dealer_id", when(is_completed(), days_taken()).alias("days")
    ).agg(*[agg_expr.alias(name) for name, agg_expr in aggregations.items()])
    metrics = (
        add_cumulative_counts(by_duration, ["dealer_id"], "days", count="completed")
        .groupBy("dealer_id")
        .agg(
            median("days").alias("median_days"),
            *[F.sum(name).alias(name) for name in aggregations]
        )
    )
    scores = (
        dealers.join(metrics, "dealer_id", "left")
        .fillna(0, list(aggregations))
        .select(
            "dealer_id",
            "region_code",
            "order_count",
            "completed",
            "passed",
            try_divide("passed", "completed").alias("pass_rate"),
            "median_days",
            "parts_cost",
        )
    )
    return rank_by_count(scores, ["region_code"], "passed", "region_rank")


def join_version_at_repair(orders: DataFrame, dealer_dim: DataFrame) -> DataFrame:
    """Join each order of a known dealer to the dealer version as of its repair start date.

    `reassigned` indicates whether the dealer has since moved to another region or parent.
    """
    placement_columns = ["region_code", "parent_dealer_id"]
    current_dealers = dealer_dim.filter(DEALER_HISTORY.flag).select(
        "dealer_id",
        col("dealer_key").alias("current_dealer_key"),
        struct(*placement_columns).alias("current_placement"),
    )
    order_starts = orders.select("repair_order_id", "dealer_id", "repair_start_date")
    with_version = DEALER_HISTORY.as_of(
        order_starts, "repair_start_date", dealer_dim, placement_columns
    )
    is_reassigned = when(
        col("covering_rows") > 0, struct(*placement_columns) != col("current_placement")
    )
    return join_dimension(with_version, current_dealers, ["dealer_id"]).select(
        *order_starts.columns,
        "dealer_key",
        *placement_columns,
        "current_dealer_key",
        is_reassigned.alias("reassigned")
    )


def summarize_turnaround_by_region(
    dealers: DataFrame,
    orders: DataFrame,
    target_days: int = 5,
    holidays: Holidays = HOLIDAYS,
) -> DataFrame:
    """Summarize business days per completed repair and SLA compliance by dealer region and month."""
    start = col("repair_start_date")
    end = col("repair_end_date")
    durations = orders.filter(is_completed() & (end >= start)).select(
        "dealer_id",
        trunc(end, "month").alias("month_start"),
        working_days_between(start, end, holidays).alias("days"),
    )
    group_keys = ["region_code", "month_start"]
    with_region = join_dimension(
        durations, dealers.select("dealer_id", "region_code"), ["dealer_id"]
    )
    within_target_count = F.sum(
        when(col("days") <= target_days, col("count")).otherwise(0)
    )
    return (
        add_cumulative_counts(
            with_region.groupBy(*group_keys, "days").count(), group_keys, "days"
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("repairs"),
            quantile("days", 50).alias("p50_days"),
            quantile("days", 90).alias("p90_days"),
            (within_target_count / F.sum("count")).alias("within_target_share"),
        )
    )


def build_network_rollup(dealers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate completed repairs for each dealer and its network (itself and all descendants)."""

    def build_memberships() -> DataFrame:
        hierarchy = materialize(dealers.select("dealer_id", "parent_dealer_id"))
        self_pairs = hierarchy.selectExpr("dealer_id", "dealer_id AS ancestor_id")
        return find_dealer_ancestors(hierarchy).drop("depth").unionByName(self_pairs)

    def aggregate_by_vehicle() -> DataFrame:
        grouped_orders = orders.filter(is_completed()).groupBy(
            "dealer_id", "vehicle_id"
        )
        return materialize(
            grouped_orders.agg(
                count("*").alias("repairs"), F.sum("parts_cost").alias("cost")
            )
        )

    memberships, vehicle_totals = run_concurrently(
        dealers.sparkSession, build_memberships, aggregate_by_vehicle
    )
    # Pre-aggregate sums per dealer before the rollup. Only the distinct count needs vehicle-level rows.
    dealer_totals = vehicle_totals.groupBy("dealer_id").agg(
        F.sum("repairs").alias("repairs"), F.sum("cost").alias("cost")
    )
    is_self = col("dealer_id") == col("ancestor_id")
    network_totals = (
        memberships.join(dealer_totals, "dealer_id", "left")
        .groupBy("ancestor_id")
        .agg(
            bool_or(is_self).alias("is_dealer"),
            count("*").alias("network_dealers"),
            F.sum(when(is_self, col("repairs"))).alias("own_repairs"),
            F.sum("repairs").alias("network_repairs"),
            F.sum("cost").alias("network_parts_cost"),
        )
        .filter("is_dealer")
    )
    vehicle_counts = (
        join_dimension(vehicle_totals, memberships, ["dealer_id"])
        .groupBy("ancestor_id")
        .agg(count_distinct("vehicle_id").alias("network_vehicles"))
    )
    return (
        network_totals.join(vehicle_counts, "ancestor_id", "left")
        .fillna(0)
        .selectExpr(
            "ancestor_id AS dealer_id",
            "network_dealers",
            "own_repairs",
            "network_repairs",
            "network_vehicles",
            "network_parts_cost",
        )
    )


def find_duplicate_groups(staged_dealers: DataFrame) -> DataFrame:
    """Group dealer ids that are transitively linked by shared phone numbers or email addresses."""
    # Email keys contain an @ and phone keys contain only digits, so the two never collide.
    contact_key = explode(array(phone_key(col("phone")), email_key(col("email"))))
    dealer_contacts = staged_dealers.select(
        col("dealer_id").alias("node"), contact_key.alias("token")
    )
    components = find_connected_components(dealer_contacts)
    component_sizes = components.groupBy("component").count()
    return join_dimension(components, component_sizes, ["component"]).selectExpr(
        "node AS dealer_id", "component AS group_id", "count AS group_size"
    )

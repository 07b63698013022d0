"""Reports on recall campaign progress, costs and outstanding repairs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    product,
    sequence,
    sort_array,
    trunc,
    try_divide,
    when,
)

from recallyard.functions import calendar
from recallyard.functions.text import strict_date
from recallyard.models.campaigns import filter_active, filter_by_campaigns
from recallyard.models.enrolments import PAIR_ID_COLUMNS, is_excluded
from recallyard.models.repairs import is_completed, is_passed
from recallyard.operators.histograms import aggregate_with_subtotals
from recallyard.operators.sketches import approx_distinct_subtotals


def compute_progress(
    campaigns: DataFrame, enrolments: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute each campaign's funnel: vehicles excluded, enrolled, seen by a workshop, repaired."""
    visits = orders.groupBy(*PAIR_ID_COLUMNS).agg(bool_or(is_passed()).alias("passed"))
    stages = {
        "excluded": is_excluded(),
        "enrolled": ~is_excluded(),
        "visited": ~is_excluded() & col("passed").isNotNull(),
        "completed": ~is_excluded() & col("passed"),
    }
    funnel = (
        enrolments.join(visits, PAIR_ID_COLUMNS, "left")
        .groupBy("campaign_id")
        .agg(*[count_if(condition).alias(name) for name, condition in stages.items()])
    )
    return (
        campaigns.select("campaign_id", "campaign_status")
        .join(funnel, "campaign_id", "left")
        .fillna(0, list(stages))
        .withColumn("completion_rate", try_divide("completed", "enrolled"))
    )


def _with_first_repair(enrolments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return non-excluded enrolments with the date of their first passed repair as `repaired_on`.

    If the repair ended before the enrolment, the enrolment date is used instead.
    """
    passed_orders = orders.filter(is_passed())
    first_repairs = passed_orders.groupBy(*PAIR_ID_COLUMNS).agg(
        F.min("repair_end_date").alias("end")
    )
    repaired_on = when(col("end").isNotNull(), greatest("end", "enrolment_date"))
    return (
        enrolments.filter(~is_excluded())
        .join(first_repairs, PAIR_ID_COLUMNS, "left")
        .select("campaign_id", "enrolment_date", repaired_on.alias("repaired_on"))
    )


def compute_completion_curve(
    campaigns: DataFrame, enrolments: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute gap-filled monthly enrolments and completions per campaign, with running totals."""
    events = _with_first_repair(
        filter_by_campaigns(enrolments, campaigns), orders
    ).selectExpr(
        "campaign_id",
        "stack(2, enrolment_date, 1, 0, repaired_on, 0, 1) AS (day, joins, done)",
    )
    monthly_counts = (
        events.filter("day IS NOT NULL")
        .groupBy("campaign_id", calendar.month_number(col("day")).alias("month"))
        .agg(F.sum("joins").alias("joins"), F.sum("done").alias("done"))
    )
    month_window = Window.partitionBy("campaign_id").orderBy("month")
    running_totals = monthly_counts.withColumns(
        {
            "total_enrolled": F.sum("joins").over(month_window),
            "total_completed": F.sum("done").over(month_window),
            "quiet_until": coalesce(lead("month").over(month_window) - 1, "month"),
        }
    )
    return running_totals.withColumn(
        "shown", explode(sequence("month", "quiet_until"))
    ).select(
        "campaign_id",
        calendar.month_start(col("shown")).alias("month_start"),
        expr("if(shown = month, joins, 0) AS enrolled"),
        expr("if(shown = month, done, 0) AS completed"),
        "total_enrolled",
        "total_completed",
        try_divide("total_completed", "total_enrolled").alias("completion_rate"),
    )


def compute_survival_curve(
    enrolments: DataFrame, orders: DataFrame, today: date
) -> DataFrame:
    """Compute each campaign's Kaplan-Meier unrepaired share by days since enrolment.

    Vehicles still unrepaired as of `today` are right-censored at that date.
    """
    is_repaired = col("repaired_on") <= today
    duration = calendar.days_between("enrolment_date", least("repaired_on", lit(today)))
    duration_counts = (
        _with_first_repair(enrolments.filter(col("enrolment_date") <= today), orders)
        .groupBy("campaign_id", duration.alias("days_elapsed"))
        .agg(count("*").alias("leaving"), count_if(is_repaired).alias("repaired"))
    )
    campaign_window = Window.partitionBy("campaign_id")
    at_risk = F.sum("leaving").over(campaign_window.orderBy(desc("days_elapsed")))
    survival_probability = product(expr("1 - repaired / at_risk")).over(
        campaign_window.orderBy("days_elapsed")
    )
    return (
        duration_counts.select(
            "campaign_id", "days_elapsed", at_risk.alias("at_risk"), "repaired"
        )
        .filter("repaired > 0")
        .withColumn("unrepaired_share", survival_probability)
    )


def summarize_outstanding_by_owner(
    campaigns: DataFrame,
    enrolments: DataFrame,
    orders: DataFrame,
    golden_vehicles: DataFrame,
    today: date,
) -> DataFrame:
    """Summarize unrepaired vehicles in active campaigns by owner, for recall notifications."""
    repaired_pairs = orders.filter(is_passed()).select(*PAIR_ID_COLUMNS).distinct()
    outstanding_by_vehicle = (
        filter_by_campaigns(enrolments.filter(~is_excluded()), filter_active(campaigns))
        .join(repaired_pairs, PAIR_ID_COLUMNS, "left_anti")
        .groupBy("vehicle_id")
        .agg(
            collect_set("campaign_id").alias("campaigns"),
            F.min("enrolment_date").alias("since"),
        )
    )
    owners = golden_vehicles.selectExpr(
        "vehicle_id", "current_owner_customer_key AS customer_key"
    ).dropna()
    # Both collected sets hold only active campaigns, so they stay small even for the largest fleet.
    campaign_ids = array_join(sort_array(collect_set("campaign_id")), ",")
    return (
        outstanding_by_vehicle.join(owners, "vehicle_id")
        .select(
            "customer_key", "since", posexplode("campaigns").alias("nth", "campaign_id")
        )
        .groupBy("customer_key")
        .agg(
            count("*").alias("open_recalls"),
            count_if(col("nth") == 0).alias("vehicles"),
            campaign_ids.alias("campaign_ids"),
            F.min("since").alias("oldest_enrolment_date"),
        )
        .withColumn(
            "days_waiting", calendar.days_between("oldest_enrolment_date", lit(today))
        )
    )


def summarize_cost_by_fiscal_period(
    campaigns: DataFrame, orders: DataFrame
) -> DataFrame:
    """Roll up parts cost and labour of completed repairs by campaign, fiscal year and quarter."""
    end_date = col("repair_end_date")
    completed_orders = filter_by_campaigns(
        orders.filter(is_completed() & end_date.isNotNull()), campaigns
    ).withColumns(
        {
            "fiscal_year": calendar.fiscal_year(end_date),
            "fiscal_quarter": calendar.fiscal_quarter(end_date),
        }
    )
    return aggregate_with_subtotals(
        completed_orders,
        ["campaign_id", "fiscal_year", "fiscal_quarter"],
        repairs=count("*"),
        uncosted=count_if(col("parts_cost").isNull()),
        parts_cost=coalesce(F.sum("parts_cost"), lit(0)),
        labour_hours=coalesce(F.sum("labour_hours"), lit(0)),
    )


def compute_daily_backlog(
    campaigns: DataFrame, orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count repairs started, finished and in progress at end of day, per campaign and day."""
    ends_before_start = (col("repair_end_date") < col("repair_start_date")).eqNullSafe(
        True
    )
    valid_orders = orders.filter(
        ~col("repair_status").eqNullSafe("CANCELLED") & ~ends_before_start
    )
    events = filter_by_campaigns(valid_orders, campaigns).selectExpr(
        "campaign_id",
        "stack(2, repair_start_date, 1, 0, repair_end_date, 0, 1) AS (day, started, finished)",
    )
    date_spine = campaigns.select(
        "campaign_id", explode(sequence(lit(start_date), lit(end_date))).alias("day")
    ).selectExpr("*", "0 AS started", "0 AS finished")

    # Clamp earlier events to the day before `start_date` so they form the opening backlog.
    backlog_date = greatest("day", lit(start_date - timedelta(days=1)))
    day_window = Window.partitionBy("campaign_id").orderBy("backlog_date")
    return (
        events.filter(col("day") <= end_date)
        .unionByName(date_spine)
        .groupBy("campaign_id", backlog_date.alias("backlog_date"))
        .agg(F.sum("started").alias("started"), F.sum("finished").alias("finished"))
        .withColumn("backlog", F.sum(expr("started - finished")).over(day_window))
        .filter(col("backlog_date") >= start_date)
    )


def estimate_reach(enrolment_feed: DataFrame) -> DataFrame:
    """Estimate distinct vehicle counts in the raw export by campaign and month, with subtotals."""
    month = trunc(strict_date(col("enrolment_date")), "month")
    exports = enrolment_feed.select(
        *PAIR_ID_COLUMNS, month.alias("month_start")
    ).dropna()
    reach = approx_distinct_subtotals(
        exports, ["campaign_id", "month_start"], "vehicle_id"
    )
    return reach.withColumnRenamed("estimate", "vehicles_estimate")

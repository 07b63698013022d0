"""Vehicle population and ownership history reports."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    last_day,
    least,
    lit,
)

from recallyard.functions.calendar import month_number, month_start
from recallyard.models.vehicles import OWNER_HISTORY
from recallyard.operators.histograms import aggregate_with_subtotals
from recallyard.operators.latest import latest_per_key

# A bitmask of five years of month ends fits in one bigint.
_BLOCK_MONTHS = 60


def summarize_population(golden_vehicles: DataFrame) -> DataFrame:
    """Count golden vehicle records and their owners by make, model and model year, with subtotals."""
    return aggregate_with_subtotals(
        golden_vehicles,
        ["make", "model", "model_year"],
        vehicles=count("*"),
        eligible_vehicles=count_if("recall_eligible_flag"),
        owners=count_distinct("current_owner_customer_key"),
    )


def join_owner_at_repair(orders: DataFrame, ownership: DataFrame) -> DataFrame:
    """Join each order to the vehicle's owner as of its start date (the buyer, if sold that day)."""
    order_starts = orders.select("repair_order_id", "vehicle_id", "repair_start_date")
    owners = ownership.withColumnRenamed("current_owner_customer_key", "customer_key")
    with_owner = OWNER_HISTORY.as_of(
        order_starts, "repair_start_date", owners, ["customer_key", "owner_type"]
    )
    return with_owner.select(
        *order_starts.columns,
        "covering_rows",
        OWNER_HISTORY.key,
        "customer_key",
        "owner_type",
    )


def count_vehicles_at_month_end(
    ownership: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count vehicles registered at each month end, by country and owner type.

    Covers the months from `start_date` to `end_date` inclusive. Where intervals overlap, the one
    with the latest start takes precedence. Each interval's month ends are encoded as a bitmask,
    so those covered by later intervals are masked out in one operation. Matching rows are
    aggregated before being exploded into months.
    """
    group_keys = ["registration_country", "owner_type"]
    start_month = month_number(col(OWNER_HISTORY.start))
    intervals = ownership.select(
        OWNER_HISTORY.entity,
        OWNER_HISTORY.start,
        OWNER_HISTORY.key,
        *group_keys,
        greatest(start_month, month_number(lit(start_date))).alias("since"),
        least(
            month_number(col(OWNER_HISTORY.end)), month_number(lit(end_date)) + 1
        ).alias("until"),
    ).filter("since < until")
    # Deduplicate by month range to bound the window partition size, however often a vehicle was sold.
    intervals = latest_per_key(
        intervals,
        [OWNER_HISTORY.entity, "since", "until"],
        [OWNER_HISTORY.start, OWNER_HISTORY.key],
    )

    def month_bit_sql(month_column: str) -> str:
        return f"shiftleft(1L, int(least(greatest({month_column} - block, 0), {_BLOCK_MONTHS})))"

    blocks = intervals.selectExpr(
        "*",
        f"explode(sequence(since - since % {_BLOCK_MONTHS}, until - 1, {_BLOCK_MONTHS})) block",
    ).selectExpr("*", f"{month_bit_sql('until')} - {month_bit_sql('since')} AS covered")
    later_intervals_window = (
        Window.partitionBy(OWNER_HISTORY.entity, "block")
        .orderBy(desc(OWNER_HISTORY.start), desc(OWNER_HISTORY.key))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    superseded_mask = coalesce(bit_or("covered").over(later_intervals_window), lit(0))
    counts_by_mask = (
        blocks.withColumn(
            "counted", col("covered").bitwiseAND(bitwise_not(superseded_mask))
        )
        .groupBy(*group_keys, "block", "counted", start_month.alias("started"))
        .count()
    )
    return (
        counts_by_mask.selectExpr(
            "*", f"explode(sequence(block, block + {_BLOCK_MONTHS - 1})) AS month"
        )
        .filter("getbit(counted, month - block) = 1")
        .groupBy(last_day(month_start(col("month"))).alias("month_end"), *group_keys)
        .agg(
            F.sum("count").alias("vehicles"),
            F.sum(expr("if(started = month, count, 0)")).alias("newly_owned"),
        )
    )

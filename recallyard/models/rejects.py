"""Builders for the reject records written to quarantine tables."""

from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, create_map, expr, lit

from recallyard.functions.payload import encode_payload
from recallyard.functions.text import first_matching_label
from recallyard.models import repairs
from recallyard.models.campaigns import with_campaign_key
from recallyard.models.vehicles import is_complete
from recallyard.operators.joins import join_dimension, clear_partitioning
from recallyard.schemas import OWNERSHIP_EXTRACT

ASSIGNMENT_PROBLEMS = {
    "INVALID_DEALER": "The dealer has no current version in the dealer dimension.",
    "DEALER_NOT_ENROLLED": "The dealer is not listed for the campaign.",
    "REGION_MISMATCH": "The dealer is listed for the campaign, but not for its own region.",
}


def build_orphan_rejects(reconciled: DataFrame) -> DataFrame:
    """Build one reject per vehicle with a current build record or a current owner, but not both."""
    reason = concat_ws(" — ", "vehicle_id", "completeness_state")
    payload = encode_payload(["vehicle_id", "vehicle_key", "ownership_key"])
    orphans = reconciled.filter(~is_complete())
    return orphans.select(reason.alias("reject_reason"), payload.alias("raw_row_data"))


def build_late_correction_rejects(
    late_corrections: DataFrame, cutoff_date: date
) -> DataFrame:
    """Build one reject per ownership correction that falls outside the merge window."""
    reason = lit(
        f"The stored interval started before {cutoff_date} and can no longer be corrected"
    )
    payload = encode_payload([f"incoming.{name}" for name in OWNERSHIP_EXTRACT.columns])
    return late_corrections.select(
        reason.alias("reject_reason"), payload.alias("raw_row_data")
    ).distinct()


def flag_assignment_problems(
    orders: DataFrame,
    dealers: DataFrame,
    listings: DataFrame,
    only_failing: bool = False,
) -> DataFrame:
    """Add the first of `ASSIGNMENT_PROBLEMS` that applies as `reject_code`, or null if none does.

    `dealers` holds current dealer versions, and `listings` maps dealers to campaigns and regions.
    With `only_failing`, orders with a valid assignment are filtered out after the first join.
    """
    dealer_regions = dealers.selectExpr(
        "dealer_id", "region_code AS _own_region", "true AS _known"
    )
    campaign_dealers = (
        clear_partitioning(
            join_dimension(listings, dealer_regions, ["dealer_id"]), ["dealer_id"]
        )
        .groupBy("campaign_id", "dealer_id")
        .agg(expr("count_if(region_code = _own_region) > 0").alias("_in_region"))
    )
    flagged = join_dimension(
        orders, campaign_dealers, ["campaign_id", "dealer_id"], "left"
    )
    if only_failing:
        flagged = flagged.filter("_in_region IS NOT TRUE")
    flagged = join_dimension(
        flagged, dealer_regions.drop("_own_region"), ["dealer_id"], "left"
    )
    conditions = (
        col("_known").isNull(),
        col("_in_region").isNull(),
        ~col("_in_region"),
    )
    reject_code = first_matching_label(dict(zip(ASSIGNMENT_PROBLEMS, conditions)))
    return flagged.withColumn("reject_code", reject_code).drop("_known", "_in_region")


def build_assignment_rejects(
    orders: DataFrame,
    dealers: DataFrame,
    listings: DataFrame,
    campaigns: DataFrame,
    golden: DataFrame,
) -> DataFrame:
    """Build one dealer reject per order whose latest change has an invalid dealer assignment.

    `orders` holds the latest change per order, converted with `repairs.convert_reversibly`. Each
    reject's payload contains the original raw values.
    """
    invalid_orders = flag_assignment_problems(
        orders, dealers, listings, only_failing=True
    )
    invalid_orders = with_campaign_key(invalid_orders, campaigns, "left")
    vehicles = golden.select("vehicle_id", "vehicle_golden_key")
    descriptions = create_map(*map(lit, chain(*ASSIGNMENT_PROBLEMS.items())))
    return join_dimension(invalid_orders, vehicles, ["vehicle_id"], "left").withColumns(
        {
            "reject_description": descriptions[col("reject_code")],
            "raw_row_data": encode_payload(repairs.raw_column_names()),
        }
    )


def is_open() -> Column:
    """Return whether a reject is still waiting to be reprocessed."""
    return ~col("reprocessed_flag").eqNullSafe(True)

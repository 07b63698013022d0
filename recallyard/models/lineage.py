"""The lineage report: campaign, vehicle, repair, dealer and parent dealer in one row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from recallyard.models.campaigns import filter_active
from recallyard.models.enrolments import PAIR_KEY_COLUMNS
from recallyard.operators.joins import repeat_rows
from recallyard.schemas import LINEAGE_SNAPSHOT

VIEW_NAME = "recall_lineage"
LINEAGE_COLUMNS = [name for name in LINEAGE_SNAPSHOT.columns if name != "refreshed_at"]


def build_recall_lineage(
    enrolments: DataFrame,
    campaigns: DataFrame,
    golden: DataFrame,
    repairs: DataFrame,
    dealers: DataFrame,
    ancestors: DataFrame,
) -> DataFrame:
    """Build one row per enrolment and repair for golden vehicles in active campaigns.

    Repairs of any status are included. An enrolment with no repairs produces one row with null
    dealer columns. `root_dealer_id` holds the dealer's direct parent for compatibility with
    existing dashboards; use `models.dealers.find_dealer_roots` for the actual root.
    """
    active_campaigns = filter_active(campaigns)
    vehicles = golden.select(
        "vehicle_golden_key", "vehicle_id", "make", "model", "model_year"
    )
    parents = ancestors.filter("depth = 1").selectExpr(
        "dealer_id", "depth AS dealer_hierarchy_depth", "ancestor_id AS root_dealer_id"
    )
    dealer_details = dealers.select(
        "dealer_key", "dealer_id", "dealer_name", "region_code", "country_code"
    ).join(parents, "dealer_id", "left")

    # Spark cannot split skewed partitions on the right side of a left join, so pre-aggregate
    # repairs to one row per enrolment and dealer, then expand them after the join.
    repair_counts = (
        repairs.join(active_campaigns, "campaign_key", "left_semi")
        .groupBy(*PAIR_KEY_COLUMNS, "dealer_key")
        .agg(count("*").alias("copies"))
        .join(dealer_details, "dealer_key", "left")
    )
    enrolment_columns = (
        "status AS enrolment_status",
        "enrolment_date",
        "appointment_key",
        "days_to_repair",
    )
    enrolment_repairs = (
        enrolments.selectExpr(*PAIR_KEY_COLUMNS, *enrolment_columns)
        .join(active_campaigns, "campaign_key", "left_semi")
        .join(repair_counts, PAIR_KEY_COLUMNS, "left")
        .fillna(1, ["copies"])
    )
    # Join vehicle and campaign attributes last to avoid shuffling their strings with each row.
    enriched = repeat_rows(enrolment_repairs, "copies").join(
        vehicles, "vehicle_golden_key"
    )
    return enriched.join(active_campaigns, "campaign_key").select(*LINEAGE_COLUMNS)

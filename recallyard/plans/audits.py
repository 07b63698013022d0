"""Data quality checks on the inputs. Violations are returned as rows, never raised."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from recallyard.models.vehicles import BUILD_HISTORY, OWNER_HISTORY, get_new_intervals
from recallyard.operators.checks import (
    count_field_violations,
    profile_key,
    find_multiple_current_rows,
)
from recallyard.operators.joins import union_by_name
from recallyard.operators.sketches import find_heavy_hitters
from recallyard.plans.extracts import (
    OWNERSHIP_WATERMARK,
    REPAIR_WATERMARK,
    RUN,
    Extracts,
)
from recallyard.reports import feeds as reports
from recallyard.schemas import (
    DEALER_FEED,
    DEALER_STAGING,
    ENROLMENT_FACT,
    ENROLMENT_FEED,
    OWNERSHIP_EXTRACT,
    REPAIR_FACT,
    REPAIR_FEED,
    VEHICLE_MASTER,
    VEHICLE_OWNERSHIP,
)
from recallyard.settings import OWNERSHIP_WINDOW_DAYS

_KEY_COLUMNS = (
    ("vehicle_master", VEHICLE_MASTER, "vehicle_key"),
    ("vehicle_master", VEHICLE_MASTER, "vehicle_id"),
    ("vehicle_ownership", VEHICLE_OWNERSHIP, "ownership_key"),
    ("prior_enrolments", ENROLMENT_FACT, "campaign_vehicle_key"),
    ("dealer_feed", DEALER_FEED, "dealer_id"),
    ("repair_feed", REPAIR_FEED, "repair_order_id"),
)
_HISTORIES = ((VEHICLE_MASTER, BUILD_HISTORY), (VEHICLE_OWNERSHIP, OWNER_HISTORY))
_SOURCE_TARGET_PAIRS = (
    (DEALER_FEED, DEALER_STAGING),
    (OWNERSHIP_EXTRACT, VEHICLE_OWNERSHIP),
    (REPAIR_FEED, REPAIR_FACT),
)


def _prepend_labels(df: DataFrame, **labels: str) -> DataFrame:
    return df.select(*[lit(label).alias(name) for name, label in labels.items()], "*")


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each key column uniquely identifies the rows of its table."""
    extracts = Extracts(spark, data_dir)
    return union_by_name(
        _prepend_labels(
            profile_key(extracts[spec], [column]), table_name=name, column_name=column
        )
        for name, spec, column in _KEY_COLUMNS
    )


def single_current_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles with more than one current owner or more than one current build version."""
    extracts = Extracts(spark, data_dir)
    return union_by_name(
        _prepend_labels(
            find_multiple_current_rows(
                extracts[spec], history.entity, history.flag, history.start
            ),
            table_name=spec.name,
        )
        for spec, history in _HISTORIES
    )


def history_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps, unclosed rows and wrong flags in the vehicle and ownership histories."""
    extracts = Extracts(spark, data_dir)
    return union_by_name(
        _prepend_labels(history.faults(extracts[spec]), table_name=spec.name)
        for spec, history in _HISTORIES
    )


def column_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed values that violate the target table's required-value and length constraints."""
    extracts = Extracts(spark, data_dir)
    return union_by_name(
        _prepend_labels(
            count_field_violations(extracts[feed], target.fields), table_name=feed.name
        )
        for feed, target in _SOURCE_TARGET_PAIRS
    )


def feed_lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaign, vehicle and dealer ids whose failed lookups cause fact loads to drop rows."""
    extracts = Extracts(spark, data_dir)
    feeds = {feed.name: extracts[feed] for feed in (ENROLMENT_FEED, REPAIR_FEED)}
    dimensions = {
        "campaign_id": extracts.campaigns,
        "vehicle_id": extracts.golden,
        "dealer_id": extracts.dealer_versions,
    }
    return reports.find_lookup_misses(feeds, dimensions)


def late_repair_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repair changes that the four-hourly load skips because they are behind its watermark."""
    return reports.find_late_changes(
        Extracts(spark, data_dir).changes, REPAIR_WATERMARK
    )


def ownership_window_misses(
    spark: SparkSession, data_dir: str, window_days: int = OWNERSHIP_WINDOW_DAYS
) -> DataFrame:
    """Find resent ownership intervals that a merge with a `window_days` lookback would duplicate."""
    extracts = Extracts(spark, data_dir)
    intervals = get_new_intervals(extracts[OWNERSHIP_EXTRACT], OWNERSHIP_WATERMARK)
    window_start = RUN.days_back(window_days)
    return reports.find_ownership_window_misses(
        extracts[VEHICLE_OWNERSHIP], intervals, window_start
    )


def stale_enrolment_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enrolments missing from reports because their golden key changed or no longer exists."""
    extracts = Extracts(spark, data_dir)
    return reports.find_stale_enrolment_keys(
        extracts[ENROLMENT_FACT], extracts[VEHICLE_MASTER], extracts.golden
    )


def enrolment_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaign-vehicle pairs that differ between the enrolment fact and its source export."""
    extracts = Extracts(spark, data_dir)
    return reports.find_source_differences(
        extracts[ENROLMENT_FACT],
        extracts.enrolments,
        extracts.campaigns,
        extracts[VEHICLE_MASTER],
    )


def approx_heavy_feed_keys(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Estimate hot keys in the repair change feed: dealers, campaigns and placeholder vehicles."""
    feed = Extracts(spark, data_dir)[REPAIR_FEED]
    return find_heavy_hitters(feed, ["dealer_id", "campaign_id", "vehicle_id"], share)

"""Enrolments: which vehicle is in which recall campaign."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, nullif

from recallyard.functions.text import join_matching_labels, strict_date
from recallyard.functions.times import utc_midnight
from recallyard.models.campaigns import filter_active, with_campaign_key
from recallyard.operators.joins import join_dimension, find_missing_pairs, repeat_rows
from recallyard.operators.latest import latest_per_key
from recallyard.operators.merge import update_matched
from recallyard.operators.ordered import number_rows
from recallyard.operators.screening import ValidatedBatch, validate_batch
from recallyard.schemas import ENROLMENT_FEED
from recallyard.settings import Provenance

# An enrolment's natural key (used in feeds) and surrogate keys (used in fact tables).
PAIR_ID_COLUMNS = ["campaign_id", "vehicle_id"]
PAIR_KEY_COLUMNS = ["campaign_key", "vehicle_golden_key"]

# Sort order for selecting the latest export per campaign-vehicle pair; the highest is kept.
EXPORT_ORDER = (
    "extract_date",
    "enrolment_status",
    "enrolment_date",
    "exclusion_reason",
    "source_system",
)

_DATE_COLUMNS = ("enrolment_date", "extract_date")


def _status_or_pending() -> Column:
    return coalesce("enrolment_status", lit("PENDING")).alias("status")


def _reject_reason() -> Column:
    violations = {name: col(name).isNull() for name in ("vehicle_id", "campaign_id")}
    violations |= {name: strict_date(col(name)).isNull() for name in _DATE_COLUMNS}
    return join_matching_labels(violations)


def validate_exports(feed: DataFrame) -> ValidatedBatch:
    """Reject exports with a missing id or a missing or invalid date, and track the extract date."""
    extracted_at = utc_midnight(col("extract_date").try_cast("date"))
    return validate_batch(feed, nullif(_reject_reason(), lit("")), extracted_at)


def cast_export_dates(accepted: DataFrame) -> DataFrame:
    """Select the feed columns of validated exports and cast the date strings to dates."""
    date_casts = {name: col(name).try_cast("date") for name in _DATE_COLUMNS}
    return accepted.select(*ENROLMENT_FEED.columns).withColumns(date_casts)


def get_valid_exports(feed: DataFrame) -> DataFrame:
    """Validate and cast exports lazily, for callers that do not need the rejected rows."""
    return cast_export_dates(feed.filter(_reject_reason() == ""))


def exports_to_state(latest_exports: DataFrame) -> DataFrame:
    """Map exports to enrolment state rows, defaulting a null status to PENDING."""
    return latest_exports.select(
        *PAIR_ID_COLUMNS,
        _status_or_pending(),
        "enrolment_date",
        "exclusion_reason",
        "source_system",
        "extract_date",
    )


def get_latest_state(exports: DataFrame) -> DataFrame:
    """Return the current state of each campaign-vehicle pair from its latest export."""
    return exports_to_state(latest_per_key(exports, PAIR_ID_COLUMNS, EXPORT_ORDER))


def is_excluded() -> Column:
    """Return whether the vehicle is excluded from the campaign."""
    return col("status") == "EXCLUDED"


def _resolve_keys(df: DataFrame, campaigns: DataFrame, golden: DataFrame) -> DataFrame:
    vehicles = golden.selectExpr(
        "vehicle_id", "vehicle_golden_key", "current_owner_customer_key AS customer_key"
    )
    return join_dimension(with_campaign_key(df, campaigns), vehicles, ["vehicle_id"])


def build_fact_rows(
    state: DataFrame, campaigns: DataFrame, golden: DataFrame
) -> DataFrame:
    """Build fact rows for pairs with a known campaign and vehicle, without assigning a fact key."""
    source_system = lit(Provenance.ENROLMENT_EXPORT).alias("source_system")
    return _resolve_keys(state, campaigns, golden).select(
        *PAIR_KEY_COLUMNS, "customer_key", "enrolment_date", "status", source_system
    )


def build_missing_enrolments(
    fact: DataFrame, campaigns: DataFrame, golden: DataFrame, last_key: int, today: date
) -> DataFrame:
    """Build a row for each eligible golden vehicle and active campaign pair missing from `fact`."""
    eligible = golden.filter("recall_eligible_flag").select("vehicle_golden_key")
    missing = find_missing_pairs(
        eligible, filter_active(campaigns).select("campaign_key"), fact
    )
    keyed = number_rows(missing, "campaign_vehicle_key", PAIR_KEY_COLUMNS, last_key)
    return keyed.withColumn("enrolment_date", lit(today))


def apply_completions(
    fact: DataFrame,
    completions: DataFrame,
    now: datetime,
    *,
    keep_unmatched: bool = True
) -> DataFrame:
    """Update each enrolment with its latest completion record; see `update_matched`."""
    latest = latest_per_key(
        completions, PAIR_KEY_COLUMNS, ["repair_completion_date", "appointment_key"]
    )
    updates = latest.withColumn("last_modified_at", lit(now))
    return update_matched(
        fact, updates, PAIR_KEY_COLUMNS, keep_unmatched=keep_unmatched
    )


def build_export_history(
    feed: DataFrame, campaigns: DataFrame, golden: DataFrame, mark: date
) -> DataFrame:
    """Join each export after the watermark to all exports of the same pair, including invalid ones.

    The output is quadratic in the number of exports per pair, which is why the fact load uses only
    the latest. Duplicates are pre-aggregated so that a history row matches at most one row per
    extract date in the join, then expanded again across all tasks.
    """
    history = feed.groupBy(
        *PAIR_ID_COLUMNS, _status_or_pending(), "enrolment_date", "extract_date"
    ).count()
    extract_date = strict_date(col("extract_date"))
    new_exports = (
        feed.filter(extract_date > mark)
        .groupBy(*PAIR_ID_COLUMNS, extract_date.alias("new_extract_date"))
        .agg(count("*").alias("new_count"))
    )
    joined = join_dimension(
        history, _resolve_keys(new_exports, campaigns, golden), PAIR_ID_COLUMNS
    ).selectExpr(
        *PAIR_KEY_COLUMNS,
        "new_extract_date",
        "status",
        "enrolment_date",
        "extract_date",
        "count * new_count AS copies",
    )
    return repeat_rows(joined, "copies")

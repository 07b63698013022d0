"""Repair orders: transform the string-typed change feed into fact rows and completion records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif, struct, when, xxhash64

from recallyard.functions.calendar import days_between
from recallyard.functions.text import (
    join_matching_labels,
    strict_date,
    strict_number,
    strict_time,
    parse_utc_timestamp,
)
from recallyard.models.campaigns import with_campaign_key
from recallyard.operators.joins import join_dimension
from recallyard.operators.latest import latest_per_key
from recallyard.operators.merge import build_new_registry_rows
from recallyard.operators.screening import ValidatedBatch, validate_batch
from recallyard.schemas import MONEY_TYPE, REPAIR_FEED
from recallyard.settings import REPAIR_KEY_FLOOR

_REQUIRED_COLUMNS = ("repair_order_id", "repair_start_date", "last_modified_date")
_COLUMN_PARSERS = {
    "repair_start_date": strict_date,
    "repair_end_date": strict_date,
    "parts_cost": strict_number,
    "labour_hours": strict_number,
    "last_modified_date": strict_time,
    "extract_timestamp": strict_time,
}
_CONVERTED_COLUMNS = ("qc_pass_flag", *_COLUMN_PARSERS)

# Sort order for selecting the latest change per repair order; the highest is kept. All remaining
# columns act as tie-breakers, so the result does not depend on arrival order.
CHANGE_ORDER = tuple(
    dict.fromkeys(["last_modified_date", "extract_timestamp", *REPAIR_FEED.columns[1:]])
)


def _reject_reason() -> Column:
    """Build a reject reason listing the missing or malformed columns, in feed order."""
    violations = {}
    for name in REPAIR_FEED.columns:
        raw = col(name)
        parsed = _COLUMN_PARSERS[name](raw) if name in _COLUMN_PARSERS else raw
        if name in _REQUIRED_COLUMNS:
            violations[name] = parsed.isNull()
        elif name in _COLUMN_PARSERS:
            violations[name] = raw.isNotNull() & parsed.isNull()
    return join_matching_labels(violations)


def validate_changes(feed: DataFrame) -> ValidatedBatch:
    """Reject changes with a missing or malformed value, and track the last-modified timestamp."""
    reason = nullif(_reject_reason(), lit(""))
    return validate_batch(feed, reason, parse_utc_timestamp(col("last_modified_date")))


def convert(accepted: DataFrame, *kept: str) -> DataFrame:
    """Cast validated changes to their target types, passing the `kept` columns through."""
    return accepted.select(*REPAIR_FEED.columns, *kept).withColumns(
        {
            "qc_pass_flag": col("qc_pass_flag") == "Y",
            "repair_start_date": col("repair_start_date").try_cast("date"),
            "repair_end_date": col("repair_end_date").try_cast("date"),
            "parts_cost": col("parts_cost").try_cast(MONEY_TYPE),
            "labour_hours": col("labour_hours").try_cast("double"),
            "last_modified_date": parse_utc_timestamp(col("last_modified_date")),
            "extract_timestamp": parse_utc_timestamp(col("extract_timestamp")),
        }
    )


def convert_reversibly(accepted: DataFrame) -> DataFrame:
    """Apply `convert`, keeping the raw strings in a `delivered` struct; see `raw_column_names`."""
    return convert(
        accepted.withColumn("delivered", struct(*_CONVERTED_COLUMNS)), "delivered"
    )


def raw_column_names() -> list[str]:
    """Return the `convert_reversibly` output columns that hold the raw values, in feed order."""
    return [
        f"delivered.{name}" if name in _CONVERTED_COLUMNS else name
        for name in REPAIR_FEED.columns
    ]


def convert_leniently(changes: DataFrame) -> DataFrame:
    """Cast unvalidated changes, setting malformed values to null, and add a `well_formed` flag."""
    cleaned_columns = {
        name: when(parser(col(name)).isNotNull(), col(name))
        for name, parser in _COLUMN_PARSERS.items()
    }
    flagged = changes.withColumn("well_formed", _reject_reason() == "").withColumns(
        cleaned_columns
    )
    return convert(
        flagged, *[name for name in flagged.columns if name not in REPAIR_FEED.columns]
    )


def well_formed(feed: DataFrame) -> DataFrame:
    """Return the changes that pass validation, without casting them."""
    return feed.filter(_reject_reason() == "")


def get_valid_changes(feed: DataFrame) -> DataFrame:
    """Validate and cast changes lazily, for callers that do not need the rejected rows."""
    return convert(well_formed(feed))


def latest_state(changes: DataFrame, **aggregations: Column) -> DataFrame:
    """Return the latest change per order, with optional aggregations over all of its changes."""
    return latest_per_key(changes, ["repair_order_id"], CHANGE_ORDER, **aggregations)


def is_completed() -> Column:
    """Return whether the repair is completed, regardless of its quality check result."""
    return col("repair_status").eqNullSafe("COMPLETED")


def is_passed() -> Column:
    """Return whether the repair is completed and has passed its quality check."""
    return is_completed() & col("qc_pass_flag").eqNullSafe(True)


def days_taken() -> Column:
    """Return the repair duration in calendar days; null without an end date, and may be negative."""
    return days_between("repair_start_date", "repair_end_date")


def new_order_keys(feed: DataFrame, registry: DataFrame, last_key: int) -> DataFrame:
    """Build registry rows for new orders in the raw feed, assigning keys by earliest start date."""
    start_date = strict_date(col("repair_start_date")).alias("repair_start_date")
    return build_new_registry_rows(
        feed.select("repair_order_id", start_date),
        registry,
        natural="repair_order_id",
        seen="repair_start_date",
        surrogate="repair_order_key",
        after=max(last_key, REPAIR_KEY_FLOOR),
    )


def with_keys(orders: DataFrame, registry: DataFrame) -> DataFrame:
    """Add `repair_order_key` from the registry, dropping unregistered orders."""
    return orders.join(
        registry.select("repair_order_id", "repair_order_key"), "repair_order_id"
    )


def get_latest_with_keys(
    changes: DataFrame, registry: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return the latest change per order with its key. A left join keeps unregistered orders.

    Spark speeds up sorting by comparing the first eight bytes of the sort key, which are nearly
    identical across order ids. Putting a hash of the id first makes that prefix selective.
    """
    id_hash = xxhash64("repair_order_id").alias("_id_hash")
    join_keys = ["_id_hash", "repair_order_id"]
    latest = latest_per_key(changes.select("*", id_hash), join_keys, CHANGE_ORDER)
    key_lookup = registry.select(id_hash, "repair_order_id", "repair_order_key")
    return latest.join(key_lookup, join_keys, how).drop("_id_hash")


def build_fact_rows(
    orders: DataFrame, campaigns: DataFrame, dealers: DataFrame, golden: DataFrame
) -> DataFrame:
    """Add dimension keys, dropping orders with no campaign, current dealer or golden vehicle.

    `business_days_taken` has always held calendar days, and reports rely on that. Use
    `functions.calendar.working_days_between` for actual business days.
    """
    keyed = with_campaign_key(orders, campaigns)
    current_dealers = dealers.filter("is_current").select("dealer_id", "dealer_key")
    keyed = join_dimension(keyed, current_dealers, ["dealer_id"])
    keyed = join_dimension(
        keyed, golden.select("vehicle_id", "vehicle_golden_key"), ["vehicle_id"]
    )
    return keyed.withColumn("business_days_taken", days_taken())


def get_completions(fact: DataFrame) -> DataFrame:
    """Return an enrolment update for each completed repair that passed its quality check."""
    return fact.filter(is_passed()).select(
        "campaign_key",
        "vehicle_golden_key",
        lit("COMPLETED").alias("status"),
        col("repair_order_key").alias("appointment_key"),
        days_taken().alias("days_to_repair"),
        col("repair_end_date").alias("repair_completion_date"),
    )

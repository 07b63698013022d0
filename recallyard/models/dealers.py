"""Dealer transformations: raw file records to staging to an SCD Type 2 dimension with a hierarchy.

In this module, `feed_df` holds the dealer feed's string columns plus each record's `source_file`.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, count, expr, lit, to_json, when

from recallyard.functions.text import has_content, matching_labels, strict_date
from recallyard.functions.times import utc_midnight
from recallyard.operators import hierarchy
from recallyard.operators.history import HistorySpec
from recallyard.operators.latest import latest_per_key
from recallyard.operators.merge import build_new_registry_rows
from recallyard.operators.ordered import add_running_aggregates
from recallyard.operators.screening import ValidatedBatch, validate_batch
from recallyard.schemas import DEALER_DIMENSION, DEALER_FEED
from recallyard.settings import DEALER_KEY_FLOOR
from recallyard.sources.landing import delivery_date, delivery_name

DEALER_HISTORY = HistorySpec("dealer_key", "dealer_id")

# Attributes tracked in the dimension.
TRACKED_COLUMNS = (
    "dealer_name",
    "dealer_type",
    "region_code",
    "country_code",
    "parent_dealer_id",
)

# Staging deduplicates by dealer and load date, keeping the record that sorts last by RECORD_ORDER.
RECORD_KEY = ("load_date", "dealer_id")
RECORD_ORDER = (
    "source_file",
    *(name for name in DEALER_FEED.columns if name not in RECORD_KEY),
)

_HIERARCHY_COLUMN_MAP = {
    "node": "dealer_id",
    "ancestor": "ancestor_id",
    "parent": "parent_dealer_id",
}


def with_source_file(landed: DataFrame) -> DataFrame:
    """Add `source_file`, the original name of the file each landed record was delivered in."""
    return landed.withColumn("source_file", delivery_name(col("landed_file")))


def file_date() -> Column:
    """Return the date parsed from the source file name, or null."""
    return delivery_date(col("source_file"))


def filter_files_after(feed_df: DataFrame, mark: date) -> DataFrame:
    """Return records from files dated after the watermark. Undated files are excluded."""
    return feed_df.filter(file_date() > mark)


def is_valid() -> Column:
    return has_content(col("dealer_id")) & strict_date(col("load_date")).isNotNull()


def _validation_errors() -> Column:
    """Return a record's validation errors as a JSON array. Name and region checks only warn."""
    rules = {
        "DEALER_ID is null": col("dealer_id").isNull(),
        "DEALER_NAME is empty": col("dealer_name") == "",
        "REGION_CODE missing": col("region_code").isNull(),
        "LOAD_DATE unreadable": strict_date(col("load_date")).isNull(),
    }
    return to_json(matching_labels(rules))


def validate_records(feed_df: DataFrame) -> ValidatedBatch:
    """Reject records with a blank id or an unparseable load date, and track the file date."""
    reject_reason = concat(
        coalesce("dealer_id", lit("<null>")), lit(": "), _validation_errors()
    )
    return validate_batch(
        feed_df, when(~is_valid(), reject_reason), utc_midnight(file_date())
    )


def _get_valid_records(feed_df: DataFrame) -> DataFrame:
    return feed_df.filter(is_valid()).withColumns(
        {
            "validation_errors": _validation_errors(),
            "load_date": col("load_date").try_cast("date"),
        }
    )


def build_staging_records(feed_df: DataFrame) -> DataFrame:
    """Return valid records with their warnings, deduplicated by dealer and load date."""
    return _get_valid_records(latest_per_key(feed_df, RECORD_KEY, RECORD_ORDER))


def build_staging_records_with_ids(feed_df: DataFrame) -> DataFrame:
    """Like `build_staging_records`, plus `stg_id`: the inclusive running count of all feed records."""
    deduped_df = latest_per_key(feed_df, RECORD_KEY, RECORD_ORDER, _copies=count("*"))
    running_counts_df = add_running_aggregates(
        deduped_df, [], RECORD_KEY, sums={"_before": col("_copies")}
    )
    numbered_df = running_counts_df.withColumn(
        "stg_id", expr("_before + _copies")
    ).drop("_before", "_copies")
    return _get_valid_records(numbered_df)


def assign_new_dealer_keys(
    staging_df: DataFrame, registry_df: DataFrame, last_key: int
) -> DataFrame:
    """Build registry rows for new dealers, assigning surrogate keys in order of first appearance."""
    dealer_dates_df = staging_df.selectExpr("dealer_id", "load_date AS first_seen_date")
    key_offset = max(last_key, DEALER_KEY_FLOOR)
    return build_new_registry_rows(
        dealer_dates_df,
        registry_df,
        "dealer_id",
        "first_seen_date",
        "dealer_key",
        key_offset,
    )


def build_incoming_versions(staging_df: DataFrame, mark: date) -> DataFrame:
    """Build one version per staging record loaded after the watermark, even if nothing changed."""
    return staging_df.filter(col("load_date") > mark).selectExpr(
        "dealer_id",
        *TRACKED_COLUMNS,
        "parent_dealer_id IS NULL AS is_root",
        "load_date AS effective_from"
    )


def get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return each dealer's latest `build_incoming_versions` row, avoiding the cost of assigning keys."""
    latest_df = latest_per_key(
        versions_df, [DEALER_HISTORY.entity], [DEALER_HISTORY.start]
    )
    return latest_df.withColumn(DEALER_HISTORY.flag, lit(True))


def compute_dimension_changes(
    dimension_df: DataFrame, versions_df: DataFrame, last_key: int, now: datetime
) -> DataFrame:
    """Return the dimension rows changed by merging in the output of `build_incoming_versions`."""
    return DEALER_HISTORY.merge_versions(
        dimension_df, DEALER_DIMENSION.with_defaults(versions_df, now), last_key
    )


def _to_hierarchy_nodes(current_df: DataFrame) -> DataFrame:
    return current_df.selectExpr("dealer_id AS node", "parent_dealer_id AS parent")


def parents(current_df: DataFrame) -> DataFrame:
    """Return the depth-1 rows of `find_dealer_ancestors` without traversing the hierarchy."""
    return hierarchy.get_parent_links(
        _to_hierarchy_nodes(current_df)
    ).withColumnsRenamed(_HIERARCHY_COLUMN_MAP)


def find_dealer_ancestors(current_df: DataFrame) -> DataFrame:
    """Return every ancestor of each current dealer with its depth. The direct parent has depth 1."""
    return hierarchy.build_ancestor_closure(
        _to_hierarchy_nodes(current_df)
    ).withColumnsRenamed(_HIERARCHY_COLUMN_MAP)


def find_dealer_roots(current_df: DataFrame) -> DataFrame:
    """Return each current dealer's root, depth and chain state (rooted, dangling or cyclic)."""
    chain_state = when(col("dangling"), "DANGLING").when(~col("dangling"), "ROOTED")
    return hierarchy.find_roots(_to_hierarchy_nodes(current_df)).select(
        col("node").alias("dealer_id"),
        col("top").alias("root_dealer_id"),
        col("hops").alias("depth"),
        chain_state.otherwise("CYCLIC").alias("chain_state"),
    )


def find_dealer_cycles(current_df: DataFrame) -> DataFrame:
    """Return the current dealers that cannot reach a root because of a cycle in the hierarchy."""
    return hierarchy.find_cycles(_to_hierarchy_nodes(current_df)).withColumnsRenamed(
        _HIERARCHY_COLUMN_MAP
    )

"""Schema definitions for all warehouse feeds and tables."""

from dataclasses import replace

from recallyard.settings import Provenance
from recallyard.sources.specs import RUN_TIME_DEFAULT, FeedSpec, Field, TableSpec

MONEY_TYPE = "decimal(38,9)"


def _key_field(name: str) -> Field:
    return Field(name, "bigint", required=True)


def _audit_timestamp_field(name: str) -> Field:
    return Field(name, "timestamp", default=RUN_TIME_DEFAULT)


def _source_system_field(source_system: str) -> Field:
    return Field("source_system", max_length=50, default=source_system)


# Feeds

DEALER_FEED = FeedSpec(
    "dealer_feed",
    (
        "dealer_id",
        "dealer_name",
        "dealer_type",
        "region_code",
        "country_code",
        "parent_dealer_id",
        "address_line_1",
        "address_line_2",
        "city",
        "postal_code",
        "phone",
        "email",
        "load_date",
    ),
)

ENROLMENT_FEED = FeedSpec(
    "enrolment_feed",
    (
        "vehicle_id",
        "campaign_id",
        "enrolment_status",
        "enrolment_date",
        "exclusion_reason",
        "source_system",
        "extract_date",
    ),
)

REPAIR_FEED = FeedSpec(
    "repair_feed",
    (
        "repair_order_id",
        "campaign_id",
        "vehicle_id",
        "dealer_id",
        "technician_id",
        "repair_status",
        "qc_pass_flag",
        "repair_start_date",
        "repair_end_date",
        "parts_cost",
        "labour_hours",
        "last_modified_date",
        "extract_timestamp",
    ),
)

# Vehicles

# Staged build records to be merged into the vehicle master.
VEHICLE_CHANGES = TableSpec(
    "vehicle_changes",
    (
        Field("vehicle_id"),
        Field("make"),
        Field("model"),
        Field("model_year", "bigint"),
        Field("engine_type"),
        Field("transmission_type"),
        Field("build_date", "date"),
        Field("recall_eligible_flag", "boolean"),
        Field("effective_from", "date"),
        Field("extracted_at", "timestamp"),
    ),
    layer="staging",
)

# SCD Type 2: one row per vehicle and build record version.
VEHICLE_MASTER = TableSpec(
    "vehicle_master",
    (
        _key_field("vehicle_key"),
        Field("vehicle_id", required=True, max_length=50),
        Field("make", max_length=100),
        Field("model", max_length=100),
        Field("model_year", "bigint"),
        Field("engine_type", max_length=50),
        Field("transmission_type", max_length=50),
        Field("build_date", "date"),
        Field("recall_eligible_flag", "boolean", default=False),
        Field("effective_from", "date", required=True),
        Field("effective_to", "date"),
        Field("is_current", "boolean", default=True),
        _source_system_field(Provenance.VEHICLE_MASTER),
        _audit_timestamp_field("loaded_at"),
    ),
    key=("vehicle_key",),
    dated_by="build_date",
    grain="year",
    cluster_by=("vehicle_id",),
)

# New or corrected ownership intervals, staged for merging.
OWNERSHIP_EXTRACT = TableSpec(
    "ownership_extract",
    (
        Field("vehicle_id"),
        Field("customer_key", "bigint"),
        Field("owner_type"),
        Field("transfer_reason"),
        Field("ownership_start_date", "date"),
        Field("ownership_end_date", "date"),
        Field("registration_number"),
        Field("registration_country"),
    ),
    layer="staging",
)

# One row per vehicle and ownership start date; the customer is the owner during that interval.
VEHICLE_OWNERSHIP = TableSpec(
    "vehicle_ownership",
    (
        _key_field("ownership_key"),
        Field("vehicle_id", required=True, max_length=50),
        Field("current_owner_customer_key", "bigint"),
        Field("owner_type", max_length=20),
        Field("transfer_reason", max_length=100),
        Field("ownership_start_date", "date", required=True),
        Field("ownership_end_date", "date"),
        Field("is_current_owner", "boolean", default=True),
        Field("registration_number", max_length=20),
        Field("registration_country", max_length=5),
        _source_system_field(Provenance.OWNERSHIP),
        _audit_timestamp_field("loaded_at"),
    ),
    key=("ownership_key",),
    dated_by="ownership_start_date",
    grain="year",
    cluster_by=("vehicle_id",),
)

# One row per vehicle that has both a current build record and a current owner.
VEHICLE_GOLDEN = TableSpec(
    "vehicle_golden",
    (
        _key_field("vehicle_golden_key"),
        Field("vehicle_id", required=True),
        Field("make"),
        Field("model"),
        Field("model_year", "bigint"),
        Field("engine_type"),
        Field("build_date", "date"),
        Field("recall_eligible_flag", "boolean"),
        Field("current_owner_customer_key", "bigint"),
        Field("ownership_start_date", "date"),
        Field("transfer_reason"),
        Field("owner_type"),
        Field("completeness_state"),
        _audit_timestamp_field("refreshed_at"),
    ),
    key=("vehicle_id",),
)

# All build versions reconciled with all owners. The golden key is not unique in this table.
VEHICLE_PROFILE = TableSpec(
    "vehicle_profile",
    tuple(field for field in VEHICLE_GOLDEN.fields if field.name != "owner_type"),
    cluster_by=("vehicle_id", "vehicle_golden_key", "ownership_start_date"),
)

# Dealers

# One valid record per dealer and load date. `stg_id` is the row number within a load.
DEALER_STAGING = TableSpec(
    "dealer_staging",
    (
        _key_field("stg_id"),
        Field("batch_id", "bigint"),
        Field("dealer_id", required=True, max_length=50),
        Field("dealer_name", max_length=200),
        Field("dealer_type", max_length=50),
        Field("region_code", max_length=20),
        Field("country_code", max_length=5),
        Field("parent_dealer_id", max_length=50),
        Field("address_line_1", max_length=200),
        Field("city", max_length=100),
        Field("postal_code", max_length=20),
        Field("phone", max_length=30),
        Field("email", max_length=200),
        Field("load_date", "date", required=True),
        Field("is_valid", "boolean", default=True),
        Field("validation_errors"),
        Field("source_file"),
        _audit_timestamp_field("loaded_at"),
        # Stored only as a tie-breaker between a staged record and a late-arriving duplicate.
        Field("address_line_2"),
    ),
    key=("dealer_id", "load_date"),
    layer="staging",
    dated_by="load_date",
    grain="year",
)

# Each dealer's durable key. Facts use the dimension's per-version surrogate key instead.
DEALER_REGISTRY = TableSpec(
    "dealer_registry",
    (
        _key_field("dealer_key"),
        Field("dealer_id", required=True),
        Field("first_seen_date", "date"),
        _audit_timestamp_field("generated_at"),
    ),
    key=("dealer_key",),
    hashed_by="dealer_id",
)

# SCD Type 2: one row per dealer and version.
DEALER_DIMENSION = TableSpec(
    "dealer_dimension",
    (
        _key_field("dealer_key"),
        Field("dealer_id", required=True, max_length=50),
        Field("dealer_name", max_length=200),
        Field("dealer_type", max_length=50),
        Field("region_code", max_length=20),
        Field("country_code", max_length=5),
        Field("parent_dealer_id", max_length=50),
        Field("is_root", "boolean", default=False),
        Field("effective_from", "date", required=True),
        Field("effective_to", "date"),
        Field("is_current", "boolean", default=True),
        _source_system_field(Provenance.DEALER_DIMENSION),
        _audit_timestamp_field("loaded_at"),
    ),
    key=("dealer_key",),
    hashed_by="dealer_id",
    cluster_by=("region_code",),
)

# Hierarchy closure table: one row per current dealer and ancestor.
DEALER_ANCESTORS = TableSpec(
    "dealer_ancestors",
    (
        Field("dealer_id", required=True, max_length=50),
        Field("ancestor_id", required=True, max_length=50),
        Field("depth", "bigint", required=True),
        _audit_timestamp_field("loaded_at"),
    ),
    key=("dealer_id", "ancestor_id"),
)

# Campaigns and enrolments

RECALL_CAMPAIGNS = TableSpec(
    "recall_campaigns",
    (
        _key_field("campaign_key"),
        Field("campaign_id", required=True),
        Field("campaign_code"),
        Field("campaign_description"),
        Field("recall_type"),
        Field("campaign_status"),
    ),
    key=("campaign_key",),
)

# Dealer assignments by campaign and region.
CAMPAIGN_DEALERS = TableSpec(
    "campaign_dealers", (Field("campaign_id"), Field("dealer_id"), Field("region_code"))
)

# One row per campaign and golden vehicle.
ENROLMENT_FACT = TableSpec(
    "enrolment_fact",
    (
        _key_field("campaign_vehicle_key"),
        _key_field("campaign_key"),
        _key_field("vehicle_golden_key"),
        Field("customer_key", "bigint"),
        Field("enrolment_date", "date", required=True),
        Field("status", max_length=50, default="PENDING"),
        Field("appointment_key", "bigint"),
        Field("days_to_repair", "double"),
        Field("repair_completion_date", "date"),
        _source_system_field(Provenance.WAREHOUSE),
        _audit_timestamp_field("loaded_at"),
        _audit_timestamp_field("last_modified_at"),
    ),
    key=("campaign_vehicle_key",),
    dated_by="enrolment_date",
    cluster_by=("campaign_key", "vehicle_golden_key"),
)

_EXPORT_FIELDS = (
    Field("vehicle_id", required=True),
    Field("campaign_id", required=True),
    Field("enrolment_status"),
    Field("enrolment_date", "date", required=True),
    Field("exclusion_reason"),
    Field("source_system"),
    Field("extract_date", "date", required=True),
)

# Valid exports from all loads, used to check whether a late or recovered export is superseded.
EXPORT_HISTORY = TableSpec(
    "export_history", _EXPORT_FIELDS, layer="staging", hashed_by="vehicle_id"
)

# Exports recovered from quarantine, staged for the next enrolment load.
RECOVERED_EXPORTS = TableSpec(
    "recovered_exports",
    (_key_field("reject_id"), *_EXPORT_FIELDS),
    key=("reject_id",),
    layer="staging",
)

# Repairs

# One row per repair order ever seen in the feed, whether or not it was loaded.
REPAIR_REGISTRY = TableSpec(
    "repair_registry",
    (
        _key_field("repair_order_key"),
        Field("repair_order_id", required=True),
        Field("repair_start_date", "date"),
        _audit_timestamp_field("generated_at"),
    ),
    key=("repair_order_key",),
    hashed_by="repair_order_id",
)

# One row per repair order, reflecting its latest loaded change.
REPAIR_FACT = TableSpec(
    "repair_fact",
    (
        _key_field("repair_order_key"),
        _key_field("campaign_key"),
        _key_field("dealer_key"),
        _key_field("vehicle_golden_key"),
        Field("repair_start_date", "date", required=True),
        Field("repair_end_date", "date"),
        Field("repair_status", max_length=50, default="OPEN"),
        Field("qc_pass_flag", "boolean", default=False),
        Field("technician_id", max_length=50),
        Field("parts_cost", MONEY_TYPE),
        Field("labour_hours", "double"),
        Field("business_days_taken", "bigint"),
        _source_system_field(Provenance.REPAIR_CHANGES),
        _audit_timestamp_field("loaded_at"),
        _audit_timestamp_field("last_modified_at"),
    ),
    key=("repair_order_key",),
    dated_by="repair_start_date",
    cluster_by=("campaign_key", "dealer_key"),
)

# Index of every start date and enrolment an order has had in the fact, used to prune monthly
# partitions. Keys increase over time, so a batch's orders fall in the last few key ranges.
ORDER_PLACES = TableSpec(
    "order_places",
    (
        _key_field("repair_order_key"),
        Field("repair_start_date", "date", required=True),
        _key_field("campaign_key"),
        _key_field("vehicle_golden_key"),
    ),
    layer="staging",
    ranged_by="repair_order_key",
)

_CHANGE_FIELDS = (
    Field("repair_order_id", required=True),
    Field("campaign_id"),
    Field("vehicle_id"),
    Field("dealer_id"),
    Field("technician_id"),
    Field("repair_status"),
    Field("qc_pass_flag", "boolean"),
    Field("repair_start_date", "date", required=True),
    Field("repair_end_date", "date"),
    Field("parts_cost", MONEY_TYPE),
    Field("labour_hours", "double"),
    Field("last_modified_date", "timestamp", required=True),
    Field("extract_timestamp", "timestamp"),
)

# The latest change per order. The fact stores load times, not event times, so a streaming load
# needs this table to detect out-of-order changes.
LATEST_CHANGES = TableSpec(
    "latest_changes",
    (_key_field("repair_order_key"), *_CHANGE_FIELDS),
    key=("repair_order_key",),
    layer="staging",
    ranged_by="repair_order_key",
)

# The latest change per order recovered from quarantine into the fact, with its reject ID.
RECOVERED_CHANGES = TableSpec(
    "recovered_changes",
    (_key_field("reject_id"), *_CHANGE_FIELDS),
    key=("repair_order_id",),
    layer="staging",
    hashed_by="repair_order_id",
)

# Reporting

LINEAGE_SNAPSHOT = TableSpec(
    "lineage_snapshot",
    (
        _key_field("campaign_key"),
        Field("campaign_code"),
        Field("campaign_description"),
        Field("recall_type"),
        _key_field("vehicle_golden_key"),
        Field("vehicle_id"),
        Field("make"),
        Field("model"),
        Field("model_year", "bigint"),
        Field("enrolment_status"),
        Field("enrolment_date", "date"),
        Field("appointment_key", "bigint"),
        Field("days_to_repair", "double"),
        Field("dealer_key", "bigint"),
        Field("dealer_id"),
        Field("dealer_name"),
        Field("region_code"),
        Field("country_code"),
        Field("dealer_hierarchy_depth", "bigint"),
        Field("root_dealer_id"),
        _audit_timestamp_field("refreshed_at"),
    ),
    cluster_by=("campaign_key", "vehicle_golden_key"),
)

DATE_DIMENSION = TableSpec(
    "date_dimension",
    (
        _key_field("date_key"),
        Field("full_date", "date", required=True),
        Field("day_of_week", max_length=10),
        Field("is_business_day", "boolean", default=False),
        Field("fiscal_year", "bigint"),
        Field("fiscal_quarter", "bigint"),
        Field("fiscal_month", "bigint"),
        Field("month_name", max_length=10),
        Field("year_month", max_length=7),
        _audit_timestamp_field("loaded_at"),
    ),
    key=("date_key",),
)

# Tables maintained by the monitoring streams

_CHANGE_COLUMNS = tuple(
    column for column in REPAIR_FEED.columns if column != "extract_timestamp"
)

# Deduplicated repair changes, stored as raw strings.
CHANGE_HISTORY = TableSpec(
    "change_history",
    (*map(Field, _CHANGE_COLUMNS), Field("changed_at", "timestamp", required=True)),
    dated_by="changed_at",
    cluster_by=_CHANGE_COLUMNS,
)

# One row per four-hour window and campaign.
REPAIR_ACTIVITY = TableSpec(
    "repair_activity",
    (
        Field("period_start", "timestamp", required=True),
        Field("campaign_id"),
        Field("changes", "bigint"),
        Field("opened", "bigint"),
        Field("completed", "bigint"),
        Field("cancelled", "bigint"),
        Field("failed_checks", "bigint"),
        Field("max_delay_seconds", "bigint"),
        # Non-null form of the campaign ID, since null keys never match in a join.
        Field("campaign_group", required=True),
    ),
    key=("period_start", "campaign_group"),
    dated_by="period_start",
)

# The first change timestamp and the full latest change record, per order and 14-day window.
# The table is append-only, so a window may have one row from each batch that updated it.
ORDER_SPANS = TableSpec(
    "order_spans",
    (
        Field("repair_order_id", required=True),
        Field("span_start", "timestamp", required=True),
        Field("first_changed_at", "timestamp", required=True),
        *_CHANGE_FIELDS[1:],
    ),
    layer="staging",
    hashed_by="repair_order_id",
)

# One alert per unfinished order and inactivity gap that exceeds the stall threshold.
STALLED_ORDERS = TableSpec(
    "stalled_orders",
    (
        Field("repair_order_id", required=True),
        Field("stalled_since", "timestamp", required=True),
        Field("dealer_id"),
        Field("repair_status"),
        Field("resumed_at", "timestamp"),
    ),
    key=("repair_order_id", "stalled_since"),
    dated_by="stalled_since",
)

# Inactivity gaps that were still below the stall threshold when their order last changed.
ORDER_SILENCES = replace(STALLED_ORDERS, name="order_silences", layer="staging")

# Enrolments (null order ID) and QC-passed repairs processed by the matching stream.
RECALL_EVENTS = TableSpec(
    "recall_events",
    (
        Field("campaign_id", required=True),
        Field("vehicle_id", required=True),
        Field("event_date", "date", required=True),
        Field("repair_order_id"),
    ),
    layer="staging",
    dated_by="event_date",
    cluster_by=("campaign_id", "vehicle_id", "repair_order_id"),
)

RECALL_MATCHES = TableSpec(
    "recall_matches",
    (
        Field("campaign_id", required=True),
        Field("vehicle_id", required=True),
        Field("enrolment_date", "date", required=True),
        Field("repair_order_id", required=True),
        Field("repair_end_date", "date", required=True),
        Field("days_after_enrolment", "bigint"),
    ),
    key=(
        "campaign_id",
        "vehicle_id",
        "enrolment_date",
        "repair_order_id",
        "repair_end_date",
    ),
    dated_by="repair_end_date",
)

# Quarantine and control tables

# One row per rejected record, stored in `raw_row_data` as UTF-8 JSON.
REJECT_LOG = TableSpec(
    "reject_log",
    (
        _key_field("reject_id"),
        Field("batch_id", "bigint"),
        Field("source_system", required=True, max_length=100),
        Field("source_table", required=True, max_length=200),
        Field("reject_reason", max_length=500),
        Field("raw_row_data", "binary"),
        Field("rejected_at", "timestamp", required=True, default=RUN_TIME_DEFAULT),
        Field("reprocessed_flag", "boolean", default=False),
        Field("reprocessed_at", "timestamp"),
        _audit_timestamp_field("loaded_at"),
        Field("landed_file"),
    ),
    key=("reject_id",),
    dated_by="rejected_at",
    grain="day",
    retention_days=180,
)

# One row per run and repair order whose dealer failed the assignment check.
DEALER_REJECTS = TableSpec(
    "dealer_rejects",
    (
        _key_field("reject_id"),
        Field("batch_id", "bigint"),
        Field("repair_order_id"),
        Field("campaign_key", "bigint"),
        Field("vehicle_golden_key", "bigint"),
        Field("dealer_id", max_length=50),
        Field("reject_code", max_length=50),
        Field("reject_description", max_length=500),
        Field("raw_row_data", "binary"),
        Field("rejected_at", "timestamp", required=True, default=RUN_TIME_DEFAULT),
        Field("reprocessed_flag", "boolean", default=False),
        Field("reprocessed_at", "timestamp"),
        Field("source_pipeline", max_length=100),
        _audit_timestamp_field("loaded_at"),
    ),
    key=("reject_id",),
    dated_by="rejected_at",
    grain="day",
    retention_days=180,
)

# One row per job attempt.
BATCH_LOG = TableSpec(
    "batch_log",
    (
        _key_field("batch_id"),
        Field("batch_name", required=True, max_length=200),
        Field("source_system", max_length=100),
        Field("start_time", "timestamp", required=True),
        Field("end_time", "timestamp"),
        Field("status", max_length=20),
        Field("rows_extracted", "bigint"),
        Field("rows_loaded", "bigint"),
        Field("rows_rejected", "bigint"),
        Field("error_message"),
        Field("run_date", "date", required=True),
        _audit_timestamp_field("loaded_at"),
    ),
    key=("batch_id",),
    dated_by="run_date",
    grain="day",
    retention_days=365,
    own_turn=True,
)

FEED_MARKS = TableSpec(
    "feed_marks",
    (
        Field("feed_name", required=True),
        Field("mark", "timestamp", required=True),
        _audit_timestamp_field("advanced_at"),
    ),
    key=("feed_name",),
    own_turn=True,
)

# Fully processed files, which later incremental loads can skip.
LOADED_FILES = TableSpec(
    "loaded_files",
    (
        Field("feed_name", required=True),
        Field("landed_file", required=True),
        _audit_timestamp_field("loaded_at"),
    ),
    key=("feed_name", "landed_file"),
    layer="staging",
)

# Files and check dates, recorded before a check quarantines their records.
CHECKED_FILES = TableSpec(
    "checked_files",
    (Field("check_name"), Field("landed_file"), Field("checked_on", "date")),
    layer="staging",
    own_turn=True,
)

FEEDS = (DEALER_FEED, ENROLMENT_FEED, REPAIR_FEED)

TABLES = (
    VEHICLE_CHANGES,
    VEHICLE_MASTER,
    OWNERSHIP_EXTRACT,
    VEHICLE_OWNERSHIP,
    VEHICLE_GOLDEN,
    VEHICLE_PROFILE,
    DEALER_STAGING,
    DEALER_REGISTRY,
    DEALER_DIMENSION,
    DEALER_ANCESTORS,
    RECALL_CAMPAIGNS,
    CAMPAIGN_DEALERS,
    ENROLMENT_FACT,
    EXPORT_HISTORY,
    RECOVERED_EXPORTS,
    REPAIR_REGISTRY,
    REPAIR_FACT,
    ORDER_PLACES,
    LATEST_CHANGES,
    RECOVERED_CHANGES,
    LINEAGE_SNAPSHOT,
    DATE_DIMENSION,
    CHANGE_HISTORY,
    REPAIR_ACTIVITY,
    ORDER_SPANS,
    STALLED_ORDERS,
    ORDER_SILENCES,
    RECALL_EVENTS,
    RECALL_MATCHES,
    REJECT_LOG,
    DEALER_REJECTS,
    BATCH_LOG,
    FEED_MARKS,
    LOADED_FILES,
    CHECKED_FILES,
)

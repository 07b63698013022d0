"""Plans for quarantined records, the batch log and watermarks."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from recallyard.functions.payload import decode_payload
from recallyard.jobs import dealers, enrolments, marks, quarantine, recovery, repairs
from recallyard.jobs.cycles import repair_cycle
from recallyard.jobs.runs import Counts, Run, run_logged, with_rows_skipped
from recallyard.models.enrolments import validate_exports
from recallyard.models.repairs import validate_changes, well_formed
from recallyard.operators.joins import union_by_name
from recallyard.plans.extracts import (
    DEALER_FILE_WATERMARK,
    ENROLMENT_WATERMARK,
    REPAIR_WATERMARK,
    RUN,
    Extracts,
    SandboxWarehouse,
)
from recallyard.plans.repairs import RUN_TIMES, delivery_time, read_fact_with_order_id
from recallyard.reports import operations as reports
from recallyard.schemas import (
    BATCH_LOG,
    CAMPAIGN_DEALERS,
    DEALER_DIMENSION,
    DEALER_FEED,
    DEALER_REJECTS,
    DEALER_STAGING,
    ENROLMENT_FACT,
    ENROLMENT_FEED,
    FEEDS,
    OWNERSHIP_EXTRACT,
    RECALL_CAMPAIGNS,
    RECOVERED_CHANGES,
    REJECT_LOG,
    REPAIR_FEED,
    VEHICLE_GOLDEN,
    VEHICLE_MASTER,
)
from recallyard.session import run_concurrently
from recallyard.settings import Provenance
from recallyard.sources.scratch import materialize
from recallyard.sources.specs import TableSpec


def repair_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed repair changes and return each with its invalid columns and raw row."""
    warehouse = SandboxWarehouse(spark, data_dir)
    feed = warehouse.extracts[REPAIR_FEED].withColumn(
        "landed_file", col("_metadata.file_name")
    )
    repairs.quarantine_malformed(warehouse, RUN, validate_changes(feed))
    rejects = _read_parsed_rejects(warehouse, ["repair_order_id", "last_modified_date"])
    return rejects.select(
        "reject_id", "batch_id", "raw.*", "reject_reason", "raw_row_data"
    )


def enrolment_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows from the enrolment CSV files and return them as stored for replay."""
    warehouse = SandboxWarehouse(spark, data_dir)
    validated_exports = validate_exports(warehouse.deliver(ENROLMENT_FEED))
    enrolments.quarantine_unusable(warehouse, RUN, validated_exports)
    return _read_parsed_rejects(warehouse, ENROLMENT_FEED.columns).select(
        "raw.*", "reject_reason"
    )


def _read_parsed_rejects(
    warehouse: SandboxWarehouse, fields: Sequence[str]
) -> DataFrame:
    payload = decode_payload(col("raw_row_data"), fields)
    return warehouse.read(REJECT_LOG).withColumn("raw", payload)


def _check_all_assignments(warehouse: SandboxWarehouse) -> None:
    warehouse.use(RECALL_CAMPAIGNS, CAMPAIGN_DEALERS)
    repairs.check_assignments(
        warehouse, RUN, well_formed(warehouse.extracts[REPAIR_FEED])
    )


def dealer_assignment_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return orders whose dealer is unknown, unlisted or out of region."""
    warehouse = SandboxWarehouse(spark, data_dir)
    warehouse.bind(DEALER_DIMENSION, warehouse.extracts.current_dealers)
    warehouse.bind(VEHICLE_GOLDEN, warehouse.extracts.golden)
    _check_all_assignments(warehouse)
    return warehouse.read(DEALER_REJECTS).select(
        "reject_id",
        "repair_order_id",
        "campaign_key",
        "vehicle_golden_key",
        "dealer_id",
        "reject_code",
        "reject_description",
        "rejected_at",
        "reprocessed_flag",
    )


def dealer_quarantine_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dealer quarantine after three repair loads add rejects and apply retention."""
    warehouse = SandboxWarehouse(spark, data_dir)
    warehouse.use(CAMPAIGN_DEALERS)
    run_concurrently(
        spark, warehouse.build_lookups, lambda: warehouse.copy(DEALER_REJECTS)
    )
    for _ in warehouse.deliver_in_turns(REPAIR_FEED, delivery_time(), RUN_TIMES[:-1]):
        repair_cycle(warehouse, RUN.now)
    return warehouse.read(DEALER_REJECTS).selectExpr(
        "reject_id",
        "batch_id AS run_number",
        "repair_order_id",
        "campaign_key",
        "vehicle_golden_key",
        "dealer_id",
        "reject_code",
        "rejected_at",
        "reprocessed_flag",
        "reprocessed_at",
    )


def dealer_reject_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload orders from the dealer quarantine that are now valid and return the repair fact."""
    warehouse = SandboxWarehouse(spark, data_dir)
    warehouse.use(CAMPAIGN_DEALERS)
    run_concurrently(
        spark, warehouse.build_lookups, lambda: warehouse.copy(DEALER_REJECTS)
    )
    warehouse.load_repairs()
    recovery.reload_assignments(warehouse, RUN, warehouse.extracts.orders)
    source_rejects = warehouse.read(RECOVERED_CHANGES).select(
        "repair_order_id", "reject_id"
    )
    fact = read_fact_with_order_id(warehouse).drop("last_modified_at")
    return fact.join(source_rejects, "repair_order_id", "left")


def feed_reject_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay open rejects from the repair and dealer feeds and return the outcome of each.

    Covers both the rejects already in the log and the rows rejected while loading the feeds.
    """
    warehouse = SandboxWarehouse(spark, data_dir)
    extracts = warehouse.extracts
    warehouse.use(RECALL_CAMPAIGNS)
    golden_vehicles, latest_orders, validated_changes, dealer_records, _ = (
        run_concurrently(
            spark,
            lambda: materialize(extracts.golden),
            lambda: materialize(extracts.orders),
            lambda: validate_changes(warehouse.deliver(REPAIR_FEED)),
            lambda: dealers.screen_new_files(
                warehouse.deliver(DEALER_FEED), DEALER_FILE_WATERMARK
            ),
            lambda: warehouse.copy(REJECT_LOG),
        )
    )
    warehouse.bind(VEHICLE_GOLDEN, golden_vehicles)
    last_stored_id = warehouse.table(REJECT_LOG).last_key

    dealers.stage_records(warehouse, RUN, dealer_records)
    dealers.publish_staged(warehouse, RUN, warehouse.read(DEALER_STAGING))
    repairs.register_delivery(warehouse, RUN, validated_changes)
    repairs.load_changes(warehouse, RUN, validated_changes, REPAIR_WATERMARK)
    return recovery.replay_feed_rejects(warehouse, RUN, latest_orders).selectExpr(
        f"if(reject_id <= {last_stored_id}, reject_id, NULL) AS stored_reject_id",
        "source_table",
        "record_id",
        "record_date",
        "outcome",
        "reprocessed_flag <=> true AS reprocessed_flag",
    )


def dealer_reject_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry new dealer rejects with normalized ids, load the valid ones and return all outcomes."""
    warehouse = SandboxWarehouse(spark, data_dir)
    warehouse.build_lookups()
    warehouse.load_repairs()
    _check_all_assignments(warehouse)
    return recovery.reload_assignments(
        warehouse, RUN, warehouse.extracts.orders
    ).select(
        "repair_order_id",
        "campaign_id",
        "dealer_id",
        "outcome",
        "reprocessed_flag",
        "reprocessed_at",
    )


def reject_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode, normalize and revalidate open enrolment rejects and return the outcome of each."""
    warehouse = SandboxWarehouse(spark, data_dir)
    warehouse.use(RECALL_CAMPAIGNS, VEHICLE_MASTER)
    warehouse.copy(REJECT_LOG)
    return recovery.reprocess_exports(warehouse, RUN).select(
        "reject_id",
        "vehicle_id",
        "campaign_id",
        "enrolment_date",
        "outcome",
        "reprocessed_flag",
        "reprocessed_at",
    )


def batch_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three feed loads and return their log entries, which account for every input row."""
    warehouse = SandboxWarehouse(spark, data_dir)
    raw_dealers, raw_exports, raw_changes, *_ = run_concurrently(
        spark,
        *[partial(warehouse.deliver, feed) for feed in FEEDS],
        warehouse.build_lookups,
        lambda: warehouse.copy(ENROLMENT_FACT),
        lambda: warehouse.copy(BATCH_LOG),
    )
    last_batch_id = warehouse.table(BATCH_LOG).last_key

    def load_exports(warehouse: SandboxWarehouse, run: Run) -> Counts:
        return enrolments.load_exports(
            warehouse, run, validate_exports(raw_exports), ENROLMENT_WATERMARK
        )

    def load_changes(warehouse: SandboxWarehouse, run: Run) -> Counts:
        validated_changes = validate_changes(raw_changes)
        repairs.register_delivery(warehouse, run, validated_changes)
        return repairs.load_changes(warehouse, run, validated_changes, REPAIR_WATERMARK)

    stage_dealers = partial(
        dealers.stage_files, landed=raw_dealers, mark=DEALER_FILE_WATERMARK
    )
    run_logged(
        warehouse,
        "dealer_staging_load",
        RUN.now,
        stage_dealers,
        Provenance.DEALER_FILES,
    )
    run_logged(
        warehouse,
        "enrolment_fact_load",
        RUN.now,
        load_exports,
        Provenance.ENROLMENT_EXPORT,
    )
    run_logged(
        warehouse, "repair_fact_load", RUN.now, load_changes, Provenance.REPAIR_CHANGES
    )

    log_entries = (
        warehouse.table(BATCH_LOG)
        .read(since=RUN.today)
        .filter(col("batch_id") > last_batch_id)
    )
    return with_rows_skipped(log_entries).select(
        "batch_id",
        "batch_name",
        "start_time",
        "end_time",
        "status",
        "rows_extracted",
        "rows_loaded",
        "rows_rejected",
        "rows_skipped",
        "error_message",
        "run_date",
    )


def log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention to the reject and batch logs and return daily row counts before and after."""
    warehouse = SandboxWarehouse(spark, data_dir)

    def count_rows_by_day(spec: TableSpec, count_column: str) -> DataFrame:
        grouped = warehouse.read(spec).groupBy(spec.day().alias("log_date"))
        return grouped.agg(count("*").alias(count_column))

    def apply_retention(spec: TableSpec) -> DataFrame:
        warehouse.copy(spec)
        counts_before = materialize(count_rows_by_day(spec, "rows_before"))
        quarantine.expire_log_partitions(warehouse, RUN, spec)
        counts = counts_before.join(
            count_rows_by_day(spec, "rows_after"), "log_date", "left"
        ).fillna(0)
        return counts.select(lit(spec.name).alias("log_name"), "*")

    return union_by_name(
        run_concurrently(
            spark,
            partial(apply_retention, REJECT_LOG),
            partial(apply_retention, BATCH_LOG),
        )
    )


def feed_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance and store each feed's watermark and return the old and new values."""
    warehouse = SandboxWarehouse(spark, data_dir)
    feeds = {
        spec.name: warehouse.extracts[spec] for spec in (OWNERSHIP_EXTRACT, *FEEDS)
    }
    return marks.catch_up_marks(warehouse, RUN.now, feeds)


def batch_reject_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's logged row counts with each other and with its quarantined rows."""
    extracts = Extracts(spark, data_dir)
    return reports.reconcile_counts(extracts[BATCH_LOG], extracts[REJECT_LOG])


def batch_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures, failure streaks, durations and overlapping runs by load job and month."""
    return reports.summarize_run_health(Extracts(spark, data_dir)[BATCH_LOG])


def reject_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank reject causes by open backlog, with their age and time to reprocess."""
    return reports.rank_reject_causes(Extracts(spark, data_dir)[REJECT_LOG], RUN.now)

"""Plans for the repair change feed, the repair fact and repair-level reports."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, lit, when

from recallyard.functions.text import strict_time
from recallyard.jobs import repairs as jobs
from recallyard.jobs.cycles import repair_cycle
from recallyard.jobs.runs import Counts, Run
from recallyard.models import repairs as models
from recallyard.plans.extracts import REPAIR_WATERMARK, RUN, Extracts, SandboxWarehouse
from recallyard.reports import repairs as reports
from recallyard.schemas import ENROLMENT_FACT, REPAIR_FACT, REPAIR_FEED, REPAIR_REGISTRY
from recallyard.session import run_concurrently
from recallyard.settings import REPAIR_WINDOW_DAYS
from recallyard.sources.warehouse import Warehouse

# Run times for simulated incremental repair loads. Each run sees the data delivered by then.
RUN_TIMES = (
    datetime(2024, 7, 1, tzinfo=UTC),
    datetime(2025, 1, 1, tzinfo=UTC),
    RUN.now,
)


class SimulatedFailure(Exception):
    """Raised to abort a run deliberately and show that a restart is enough to recover."""


def delivery_time() -> Column:
    """Return the delivery timestamp of a raw change, or null if it cannot be parsed."""
    return strict_time(col("extract_timestamp"))


def read_fact_with_order_id(warehouse: Warehouse) -> DataFrame:
    """Read the repair fact with the order id first and no audit columns but `last_modified_at`."""
    order_ids = warehouse.read(REPAIR_REGISTRY).select(
        "repair_order_key", "repair_order_id"
    )
    fact = warehouse.read(REPAIR_FACT).drop("source_system", "loaded_at")
    return fact.join(order_ids, "repair_order_key").select(
        "repair_order_id", *fact.columns
    )


def _run_number(timestamp_column: str, run_times: Sequence[datetime]) -> Column:
    return array_position(array(*map(lit, run_times)), col(timestamp_column))


def repair_feed_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid changes from the repair CSV files as typed rows and quarantine the rest."""
    warehouse = SandboxWarehouse(spark, data_dir)
    validated_changes = models.validate_changes(warehouse.deliver(REPAIR_FEED))
    jobs.quarantine_malformed(warehouse, RUN, validated_changes)
    return models.convert(validated_changes.accepted)


def repair_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each repair order, taken from its latest valid change."""
    return Extracts(spark, data_dir).orders


def repair_key_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to all orders in the change feed, ordered by start date."""
    warehouse = SandboxWarehouse(spark, data_dir)
    jobs.register_orders(warehouse, RUN, warehouse.extracts[REPAIR_FEED], rebuild=True)
    return warehouse.read(REPAIR_REGISTRY)


def repair_key_registry_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key registry after a second run appends orders without changing existing keys."""
    warehouse = SandboxWarehouse(spark, data_dir)
    feed = warehouse.extracts[REPAIR_FEED]
    first_run_time, second_run_time = RUN_TIMES[-2:]
    jobs.register_orders(
        warehouse, Run(first_run_time), feed.filter(delivery_time() < first_run_time)
    )
    jobs.register_orders(warehouse, Run(second_run_time), feed)
    run_number = _run_number("generated_at", [first_run_time, second_run_time])
    return (
        warehouse.read(REPAIR_REGISTRY)
        .withColumn("run_number", run_number)
        .drop("generated_at")
    )


def repair_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the change feed from its CSV files and return the repair fact."""
    warehouse = SandboxWarehouse(spark, data_dir)
    validated_changes, _ = run_concurrently(
        spark,
        lambda: models.validate_changes(warehouse.deliver(REPAIR_FEED)),
        warehouse.build_lookups,
    )
    jobs.register_delivery(warehouse, RUN, validated_changes)
    jobs.load_changes(warehouse, RUN, validated_changes, REPAIR_WATERMARK)
    return warehouse.read(REPAIR_FACT)


def repair_windowed_merge(
    spark: SparkSession, data_dir: str, window_days: int = REPAIR_WINDOW_DAYS
) -> DataFrame:
    """Return the repair fact after two loads 30 days apart, the second using a lookback window.

    Each load merges the changes delivered since the previous one. `merge_action` records the effect
    of the second: KEPT, UPDATED, INSERTED or DUPLICATED. Orders that started before the window are
    not matched, so their new row is inserted alongside the existing one. These duplicates are why
    the scheduled load does not use a window.
    """
    warehouse = SandboxWarehouse(spark, data_dir)
    feed = warehouse.extracts[REPAIR_FEED]
    run_concurrently(
        spark,
        warehouse.build_lookups,
        lambda: jobs.register_orders(warehouse, RUN, feed),
    )

    first_run = Run(RUN.now - timedelta(days=30))
    changes = warehouse.extracts.changes.filter(
        col("last_modified_date") > REPAIR_WATERMARK
    )
    in_first_batch = (col("extract_timestamp") < first_run.now).eqNullSafe(True)
    first_batch = jobs.with_order_keys(warehouse, changes.filter(in_first_batch))
    second_batch = jobs.with_order_keys(warehouse, changes.filter(~in_first_batch))
    existing_rows = jobs.merge_orders(warehouse, first_run, first_batch).rows
    jobs.merge_orders(warehouse, RUN, second_batch, window_days)

    merge_action = (
        when(col("last_modified_at") == first_run.now, "KEPT")
        .when(col("stored_start").isNull(), "INSERTED")
        .when(col("stored_start") >= RUN.days_back(window_days), "UPDATED")
        .otherwise("DUPLICATED")
    )
    fact = read_fact_with_order_id(warehouse)
    start_dates = existing_rows.selectExpr(
        "repair_order_key", "repair_start_date AS stored_start"
    )
    labelled_fact = fact.join(start_dates, "repair_order_key", "left").withColumn(
        "merge_action", merge_action
    )
    return labelled_fact.select(*fact.columns, "merge_action").drop("last_modified_at")


def repair_cycle_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repair fact after three incremental runs, with the run that last wrote each row.

    To exercise recovery, the second run fails after writing its data but before advancing its
    watermark, and is then restarted.
    """
    warehouse = SandboxWarehouse(spark, data_dir)
    run_concurrently(
        spark, warehouse.build_lookups, lambda: warehouse.copy(ENROLMENT_FACT)
    )

    def inject_failure(counts: Counts) -> None:
        raise SimulatedFailure(f"stopped after loading {counts.loaded} orders")

    for batch_index in warehouse.deliver_in_turns(
        REPAIR_FEED, delivery_time(), RUN_TIMES[:-1]
    ):
        if batch_index == 1:
            with suppress(SimulatedFailure):
                repair_cycle(warehouse, RUN_TIMES[batch_index], gate=inject_failure)
        repair_cycle(warehouse, RUN_TIMES[batch_index])
    run_number = _run_number("last_modified_at", RUN_TIMES)
    return (
        read_fact_with_order_id(warehouse)
        .withColumn("run_number", run_number)
        .drop("last_modified_at")
    )


def repair_completion_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a completion record for each completed repair that passed its quality check."""
    fact, _ = Extracts(spark, data_dir).repair_fact_and_dealers()
    return models.get_completions(fact).withColumn("last_modified_at", lit(RUN.now))


def repair_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repair's duration in calendar days and actual business days."""
    return reports.compute_durations(Extracts(spark, data_dir).orders)


def completion_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repairs that passed but were later cancelled or failed."""
    return reports.find_reversals(Extracts(spark, data_dir).changes)


def repairs_without_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed repairs billed to a campaign that did not cover the vehicle."""
    extracts = Extracts(spark, data_dir)
    return reports.find_orders_without_enrolment(extracts.orders, extracts.enrolments)


def repeat_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeat visits for the same vehicle and recall, with the time since the prior repair."""
    return reports.find_repeat_visits(Extracts(spark, data_dir).orders)


def repair_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize repair status transitions and how long orders wait before each."""
    return reports.summarize_status_transitions(Extracts(spark, data_dir).changes)


def parts_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed repairs whose parts cost is an outlier for their campaign."""
    return reports.find_cost_outliers(Extracts(spark, data_dir).orders)


def approx_repair_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of repair cost, labour and duration per campaign."""
    return reports.estimate_quantiles(Extracts(spark, data_dir).orders)


def repair_audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a 5% random sample of completed repairs, stratified by dealer, for a quality audit."""
    return reports.draw_audit_sample(Extracts(spark, data_dir).orders, seed=seed)

"""Jobs that reprocess quarantined rows. Each returns the outcome for every reject it evaluated.

Rejects are closed only after their rows are loaded, so a failure in between loses no data.
`feed_state` is each order's latest change in the feed, which a recovered change never overwrites.
"""

from pyspark.sql import DataFrame

from recallyard.jobs import dealers as dealer_jobs
from recallyard.jobs import repairs as repair_jobs
from recallyard.jobs.common import in_turn, union_with_existing_rows
from recallyard.jobs.runs import Run
from recallyard.models import dealers, recovery, repairs
from recallyard.operators.latest import latest_per_key
from recallyard.operators.merge import update_matched
from recallyard.schemas import (
    CAMPAIGN_DEALERS,
    DEALER_DIMENSION,
    DEALER_FEED,
    DEALER_REJECTS,
    DEALER_STAGING,
    RECALL_CAMPAIGNS,
    RECOVERED_CHANGES,
    RECOVERED_EXPORTS,
    REJECT_LOG,
    REPAIR_FACT,
    VEHICLE_GOLDEN,
    VEHICLE_MASTER,
)
from recallyard.session import run_concurrently
from recallyard.sources.scratch import materialize
from recallyard.sources.tables import Table
from recallyard.sources.warehouse import Warehouse

_ORDER_ID_COLUMNS = ["repair_order_id"]


@in_turn
def reprocess_exports(warehouse: Warehouse, run: Run) -> DataFrame:
    """Revalidate open enrolment rejects and stage the valid ones for the next load."""
    log = warehouse.table(REJECT_LOG)
    master = warehouse.read(VEHICLE_MASTER)
    campaigns = warehouse.read(RECALL_CAMPAIGNS)
    outcomes = materialize(
        recovery.recheck_exports(log.read(), master, campaigns, run.now)
    )
    warehouse.table(RECOVERED_EXPORTS).upsert(outcomes.filter(recovery.is_recovered()))
    _close(log, outcomes)
    return outcomes


@in_turn
def reload_assignments(
    warehouse: Warehouse, run: Run, feed_state: DataFrame
) -> DataFrame:
    """Revalidate open, unexpired dealer rejects and load the valid ones."""
    log = warehouse.table(DEALER_REJECTS)
    unexpired = log.read(since=run.days_back(DEALER_REJECTS.retention_days - 1))
    campaign_dealers = warehouse.read(CAMPAIGN_DEALERS)
    outcomes = materialize(
        recovery.recheck_assignments(
            unexpired, _read_known_ids(warehouse), campaign_dealers, run.now
        )
    )
    _load_recovered_changes(
        warehouse, run, outcomes.filter(recovery.is_recovered()), feed_state
    )
    _close(log, outcomes)
    return outcomes


@in_turn
def replay_feed_rejects(
    warehouse: Warehouse, run: Run, feed_state: DataFrame
) -> DataFrame:
    """Correct open rejects from the repair and dealer feeds and load those that are now valid.

    Rejects that have since been corrected in their source feed are closed without being loaded.
    """
    log = warehouse.table(REJECT_LOG)
    rejects = log.read()
    known_ids = _read_known_ids(warehouse)
    staged = warehouse.read(DEALER_STAGING)

    def replay_repair_changes() -> DataFrame:
        outcomes = materialize(
            recovery.recheck_changes(rejects, feed_state, known_ids, run.now)
        )
        _load_recovered_changes(
            warehouse, run, outcomes.filter(recovery.is_recovered()), feed_state
        )
        column_mapping = {
            "repair_order_id": "record_id",
            "repair_start_date": "record_date",
        }
        return outcomes.withColumnsRenamed(column_mapping)

    def replay_dealer_records() -> DataFrame:
        outcomes = materialize(recovery.recheck_records(rejects, staged, run.now))
        _load_recovered_records(
            warehouse, run, outcomes.filter(recovery.is_recovered())
        )
        return outcomes.withColumnsRenamed(
            {"dealer_id": "record_id", "load_day": "record_date"}
        )

    columns = [*recovery.OUTCOME_COLUMNS, "source_table", "record_id", "record_date"]
    changes, records = run_concurrently(
        warehouse.spark, replay_repair_changes, replay_dealer_records
    )
    outcomes = changes.select(*columns).union(records.select(*columns))
    _close(log, outcomes)
    return outcomes


def _read_known_ids(warehouse: Warehouse) -> recovery.KnownIds:
    return recovery.KnownIds(
        warehouse.read(RECALL_CAMPAIGNS),
        warehouse.read(DEALER_DIMENSION).filter("is_current"),
        warehouse.read(VEHICLE_GOLDEN),
    )


def _close(log: Table, outcomes: DataFrame) -> None:
    """Close resolved rejects, updating only `reprocessed_flag` and `reprocessed_at`."""
    closed = outcomes.filter("reprocessed_flag")
    updates = closed.select("reject_id", "reprocessed_flag", "reprocessed_at")
    merged = update_matched(
        log.read_alongside(closed), updates, ["reject_id"], keep_unmatched=False
    )
    log.upsert(merged, elsewhere=())


def _load_recovered_changes(
    warehouse: Warehouse, run: Run, recovered: DataFrame, feed_state: DataFrame
) -> None:
    """Load each order's latest recovered change unless a newer one exists, ignoring the watermark.

    If its timestamp ties with a feed change, it is loaded only if the order is missing from the
    fact table.
    """
    recovered_table = warehouse.table(RECOVERED_CHANGES)
    combined = union_with_existing_rows(
        recovered_table, RECOVERED_CHANGES.conform(recovered), _ORDER_ID_COLUMNS
    )
    latest = latest_per_key(
        combined, _ORDER_ID_COLUMNS, [*repairs.CHANGE_ORDER, "reject_id"]
    )
    feed_timestamps = feed_state.selectExpr(
        *_ORDER_ID_COLUMNS, "last_modified_date AS fed_at"
    )
    candidates = materialize(
        latest.join(recovered, "reject_id", "left_semi")
        .join(
            feed_timestamps.join(recovered, _ORDER_ID_COLUMNS, "left_semi"),
            _ORDER_ID_COLUMNS,
            "left",
        )
        .filter("fed_at IS NULL OR fed_at <= last_modified_date")
    )
    start_dates = candidates.selectExpr(
        *_ORDER_ID_COLUMNS, "string(repair_start_date) AS repair_start_date"
    )
    repair_jobs.register_orders(warehouse, run, start_dates)

    orders = materialize(repair_jobs.with_order_keys(warehouse, candidates))
    existing = repair_jobs.read_existing_fact_rows(warehouse, orders)
    existing_keys = existing.selectExpr("repair_order_key", "true AS in_fact")
    updates = materialize(
        orders.join(existing_keys, "repair_order_key", "left")
        .filter("in_fact IS NULL OR NOT fed_at <=> last_modified_date")
        .distinct()
    )
    repair_jobs.merge_orders(warehouse, run, updates)
    recovered_table.upsert(updates, elsewhere=())


def _load_recovered_records(
    warehouse: Warehouse, run: Run, recovered: DataFrame
) -> None:
    """Publish recovered dealer records, then write them to staging.

    Staging is written last because a staged record is treated as already corrected by its feed.
    """
    records = recovered.selectExpr(*DEALER_FEED.columns, "string(NULL) AS source_file")
    dealer_jobs.publish_staged(
        warehouse, run, materialize(dealers.build_staging_records(records))
    )
    dealer_jobs.stage_valid(warehouse, run, records)

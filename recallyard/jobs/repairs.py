"""Jobs that load the repair change feed into the key registry, fact table and dealer quarantine."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from recallyard.jobs import enrolments
from recallyard.jobs.common import in_turn, register
from recallyard.jobs.quarantine import (
    register_attempt,
    quarantine_findings,
    quarantine_refused,
)
from recallyard.jobs.runs import Counts, Run
from recallyard.models import rejects, repairs
from recallyard.models.enrolments import PAIR_KEY_COLUMNS
from recallyard.operators.joins import union_by_name
from recallyard.operators.screening import ValidatedBatch
from recallyard.schemas import (
    CAMPAIGN_DEALERS,
    DEALER_DIMENSION,
    DEALER_REJECTS,
    ENROLMENT_FACT,
    ORDER_PLACES,
    RECALL_CAMPAIGNS,
    REPAIR_FACT,
    REPAIR_FEED,
    REPAIR_REGISTRY,
    VEHICLE_GOLDEN,
)
from recallyard.session import run_concurrently
from recallyard.settings import Provenance
from recallyard.sources.scratch import materialize
from recallyard.sources.tables import WriteResult
from recallyard.sources.warehouse import Warehouse


def quarantine_malformed(
    warehouse: Warehouse, run: Run, delivery: ValidatedBatch
) -> None:
    """Quarantine a batch's malformed change records with their invalid columns and raw values."""
    quarantine_refused(warehouse, run, delivery, REPAIR_FEED, Provenance.REPAIR_CHANGES)


@in_turn
def register_orders(
    warehouse: Warehouse, run: Run, feed: DataFrame, rebuild: bool = False
) -> Counts:
    """Assign a stable surrogate key to each new order in the raw feed, including late arrivals.

    `rebuild` reassigns all keys instead, which invalidates the keys in an existing fact table.
    """
    registry = warehouse.table(REPAIR_REGISTRY)
    return Counts.derived(
        register(registry, run, feed, repairs.new_order_keys, rebuild)
    )


def register_delivery(
    warehouse: Warehouse, run: Run, delivery: ValidatedBatch
) -> Counts:
    """Register a batch's orders, including those whose change records are all malformed."""
    return Counts(delivery.total, register_orders(warehouse, run, delivery.rows).loaded)


def with_order_keys(
    warehouse: Warehouse, changes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return the latest change for each registered order, with its surrogate key.

    Set `how` to "left" to include unregistered orders.
    """
    registry = warehouse.table(REPAIR_REGISTRY).read_alongside(changes)
    return repairs.get_latest_with_keys(changes, registry, how)


def _places_of(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Look up every start date and enrolment these orders have had in the fact table."""
    order_index = warehouse.table(ORDER_PLACES).read_alongside(orders)
    return order_index.join(
        orders.select("repair_order_key"), "repair_order_key", "left_semi"
    )


def read_existing_fact_rows(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Read these orders' fact rows, pruning to the monthly partitions that have held them."""
    fact = warehouse.table(REPAIR_FACT)
    is_imported = warehouse.table(ORDER_PLACES).is_empty
    rows = (
        fact.read()
        if is_imported
        else fact.read_alongside(_places_of(warehouse, orders))
    )
    return rows.join(orders.select("repair_order_key"), "repair_order_key", "left_semi")


@in_turn
def store_fact_rows(
    warehouse: Warehouse,
    run: Run,
    rows: DataFrame,
    instead_of: DataFrame | None = None,
    since: date | None = None,
    known: DataFrame | None = None,
) -> WriteResult:
    """Upsert fact rows, reading only their orders' current and previous monthly partitions.

    `instead_of` holds orders whose existing rows are always deleted, including those in `rows`.
    `known` holds the existing `ORDER_PLACES` index entries for all of them, if already looked up.
    """
    fact = warehouse.table(REPAIR_FACT)
    order_index = warehouse.table(ORDER_PLACES)
    staged, months = fact.stage(rows, run.now), None
    if order_index.is_empty:
        # An imported fact table has no index entries yet, so backfill them.
        order_index.append(fact.read().union(staged.rows))
    else:
        if known is None:
            known = _places_of(
                warehouse, staged.rows if instead_of is None else instead_of
            )
        months, _ = run_concurrently(
            warehouse.spark,
            lambda: fact.partitions_of(known),
            lambda: order_index.append(
                staged.rows.join(known, ORDER_PLACES.columns, "left_anti")
            ),
        )
    return fact.upsert(staged, delete=instead_of, since=since, elsewhere=months)


@in_turn
def merge_orders(
    warehouse: Warehouse,
    run: Run,
    orders: DataFrame,
    window_days: int | None = None,
    drop_unresolved: bool = False,
    known: DataFrame | None = None,
) -> WriteResult:
    """Upsert the latest order state, as returned by `with_order_keys`, into the fact table.

    If an order's campaign, dealer or vehicle is unknown, its existing row is kept unless
    `drop_unresolved` is set. `window_days` limits matching to rows that started within the lookback
    window, so an older order is inserted as a duplicate. For `known`, see `store_fact_rows`.
    """
    lookups = (RECALL_CAMPAIGNS, DEALER_DIMENSION, VEHICLE_GOLDEN)
    rows = repairs.build_fact_rows(orders, *map(warehouse.read, lookups))
    orders_to_delete = orders if drop_unresolved else None
    return store_fact_rows(
        warehouse, run, rows, orders_to_delete, run.days_back(window_days), known
    )


@in_turn
def merge_and_sync(
    warehouse: Warehouse, run: Run, orders: DataFrame, drop_unresolved: bool = False
) -> WriteResult:
    """Run `merge_orders`, then sync completions for the orders' current and previous enrolments."""
    is_first_load = warehouse.table(ORDER_PLACES).is_empty
    existing_entries = (
        None if is_first_load else materialize(_places_of(warehouse, orders))
    )
    result = merge_orders(
        warehouse, run, orders, drop_unresolved=drop_unresolved, known=existing_entries
    )
    if warehouse.has(ENROLMENT_FACT):
        entries = (
            _places_of(warehouse, orders)
            if is_first_load
            else union_by_name([existing_entries, result.rows])
        )
        enrolments.sync_completions(warehouse, run, entries.select(*PAIR_KEY_COLUMNS))
    return result


def filter_changes_after(delivery: ValidatedBatch, mark: datetime) -> DataFrame:
    """Return a batch's valid changes after the watermark, with columns still as strings."""
    return delivery.accepted_after(mark)


@in_turn
def load_changes(
    warehouse: Warehouse,
    run: Run,
    delivery: ValidatedBatch,
    mark: datetime,
    sync: bool = False,
) -> Counts:
    """Load each registered order's latest change after the watermark; see `quarantine_delivery`.

    With `sync`, also update completions for the affected enrolments only.
    """
    should_validate = warehouse.has(CAMPAIGN_DEALERS)
    convert = repairs.convert_reversibly if should_validate else repairs.convert
    latest = with_order_keys(
        warehouse, convert(filter_changes_after(delivery, mark)), "left"
    )
    if sync or should_validate:
        latest = materialize(latest)
    orders = latest.filter("repair_order_key IS NOT NULL")
    result, _ = run_concurrently(
        warehouse.spark,
        lambda: (merge_and_sync if sync else merge_orders)(warehouse, run, orders),
        lambda: quarantine_delivery(warehouse, run, delivery, mark, latest),
    )
    return Counts(delivery.total, result.count, delivery.refusals)


@in_turn
def quarantine_delivery(
    warehouse: Warehouse,
    run: Run,
    delivery: ValidatedBatch,
    mark: datetime,
    latest: DataFrame | None = None,
) -> None:
    """Quarantine malformed changes, and validate assignments if campaign dealers are loaded.

    Pass each order's `latest` change after the watermark to avoid recomputing it.
    """
    quarantine_malformed(warehouse, run, delivery)
    if warehouse.has(CAMPAIGN_DEALERS) and delivery.total:
        attempted = register_attempt(warehouse, run, DEALER_REJECTS.name, delivery.rows)
        if latest is None:
            check_assignments(
                warehouse, run, filter_changes_after(delivery, mark), attempted
            )
        else:
            _validate_orders(warehouse, run, latest, attempted)


@in_turn
def check_assignments(
    warehouse: Warehouse, run: Run, changes: DataFrame, attempted: date | None = None
) -> Counts:
    """Quarantine orders whose latest change has an invalid dealer assignment.

    `changes` holds valid records, still as strings. Flagged orders can still enter the fact table.
    """
    orders = repairs.latest_state(repairs.convert_reversibly(changes))
    return _validate_orders(warehouse, run, orders, attempted)


def _validate_orders(
    warehouse: Warehouse, run: Run, orders: DataFrame, attempted: date | None
) -> Counts:
    invalid_orders = rejects.build_assignment_rejects(
        orders,
        warehouse.read(DEALER_DIMENSION).filter("is_current"),
        warehouse.read(CAMPAIGN_DEALERS),
        warehouse.read(RECALL_CAMPAIGNS),
        warehouse.read(VEHICLE_GOLDEN),
    )
    count = quarantine_findings(
        warehouse,
        run,
        DEALER_REJECTS,
        invalid_orders,
        attempted,
        source_pipeline=Provenance.ASSIGNMENTS,
    ).count
    return Counts(extracted=count, loaded=0, rejected=count)

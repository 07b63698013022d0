"""Streaming feed monitors: change history, activity counts, alerts and recall matches."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lead,
    lit,
    timestamp_micros,
    to_json,
    unix_date,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from recallyard.functions.calendar import days_between
from recallyard.functions.text import strict_date, strict_time
from recallyard.functions.times import (
    EPOCH,
    from_micros,
    period_number,
    period_start,
    seconds_between,
    to_micros,
)
from recallyard.jobs.common import in_turn, union_with_existing_rows
from recallyard.jobs.marks import advance_marks, current_marks
from recallyard.jobs.runs import Run
from recallyard.models import repairs
from recallyard.models.enrolments import PAIR_ID_COLUMNS
from recallyard.operators.joins import join_null_safe, join_dimension
from recallyard.operators.latest import latest_per_key
from recallyard.schemas import (
    CHANGE_HISTORY,
    ENROLMENT_FEED,
    ORDER_SILENCES,
    ORDER_SPANS,
    RECALL_EVENTS,
    RECALL_MATCHES,
    REPAIR_ACTIVITY,
    REPAIR_FEED,
    STALLED_ORDERS,
)
from recallyard.session import run_concurrently
from recallyard.sources.scratch import materialize, materialize_measuring
from recallyard.sources.tables import Table
from recallyard.sources.warehouse import Warehouse
from recallyard.streaming.runner import Pace, arrivals, start, with_state_partitions

ACTIVITY_PERIOD = timedelta(hours=4)
MAX_INACTIVITY = timedelta(days=14)
MATCH_DAYS = 90


def _start_of_period(timestamp_column: str, duration: timedelta) -> Column:
    return period_start(period_number(col(timestamp_column), duration), duration)


def _exclude_existing_rows(table: Table, df: DataFrame) -> DataFrame:
    """Return distinct rows not already in the table, scanning only their target partitions."""
    df = materialize(table.spec.conform(df).distinct())
    return join_null_safe(df, table.read_alongside(df), df.columns, "left_anti")


def _clamp_epoch_days_to_date(days: int) -> date:
    """Convert days since the epoch to a date, clamped to the supported date range."""
    return date.fromordinal(min(max(EPOCH.toordinal() + days, 1), date.max.toordinal()))


def keep_change_history(warehouse: Warehouse, pace: Pace = Pace()) -> StreamingQuery:
    """Append each distinct repair change exactly once, even if it is duplicated or arrives late."""
    changes = (
        arrivals(warehouse, REPAIR_FEED, pace)
        .withColumn("changed_at", strict_time(col("last_modified_date")))
        .dropna(subset=["repair_order_id", "changed_at"])
    )
    return start(warehouse, "change_history", changes, _append_new_changes, pace)


@in_turn
def _append_new_changes(warehouse: Warehouse, run: Run, changes: DataFrame) -> None:
    history = warehouse.table(CHANGE_HISTORY)
    history.append(_exclude_existing_rows(history, changes), run.now)


def count_activity(
    warehouse: Warehouse, pace: Pace = Pace(), state_partitions: int = 4
) -> StreamingQuery:
    """Maintain counts of repair changes per campaign and four-hour event-time window.

    The running counts are small enough for the state store: one entry per window and campaign.
    Each micro-batch upserts the updated totals, so a replay cannot double-count.
    `state_partitions` sets the number of state store partitions and is fixed at the first start.
    """
    status = col("repair_status")
    source = with_state_partitions(warehouse, state_partitions)
    counts = (
        repairs.get_valid_changes(arrivals(source, REPAIR_FEED, pace))
        .withColumn(
            "period_start", _start_of_period("last_modified_date", ACTIVITY_PERIOD)
        )
        .groupBy("period_start", "campaign_id")
        .agg(
            count("*").alias("changes"),
            count_if(status == "OPEN").alias("opened"),
            count_if(repairs.is_completed()).alias("completed"),
            count_if(status == "CANCELLED").alias("cancelled"),
            count_if(repairs.is_completed() & ~col("qc_pass_flag")).alias(
                "failed_checks"
            ),
            F.max(seconds_between("last_modified_date", "extract_timestamp")).alias(
                "max_delay_seconds"
            ),
        )
        .withColumn("campaign_group", to_json(array("campaign_id")))
    )
    return start(warehouse, "repair_activity", counts, _upsert_counts, pace, "update")


@in_turn
def _upsert_counts(warehouse: Warehouse, run: Run, counts: DataFrame) -> None:
    warehouse.table(REPAIR_ACTIVITY).upsert(counts, run.now, elsewhere=())


def watch_stalled_orders(warehouse: Warehouse, pace: Pace = Pace()) -> StreamingQuery:
    """Maintain an alert for each inactivity gap of more than 14 days on an unfinished order.

    Changes are grouped into 14-day tumbling windows (spans). No such gap fits within one span, so
    only the timestamp of an order's first change and its latest record are needed for each span.
    This gives at most 27 spans per order per year and still lets a late change retract an alert.
    """
    changes = repairs.get_valid_changes(arrivals(warehouse, REPAIR_FEED, pace))
    return start(warehouse, "stalled_orders", changes, _update_alerts, pace)


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    keys = ["repair_order_id", "span_start"]
    df = latest_per_key(
        spans_df, keys, repairs.CHANGE_ORDER, earliest=F.min("first_changed_at")
    )
    return df.drop("first_changed_at").withColumnRenamed("earliest", "first_changed_at")


def _exceeds_max_inactivity(until: Column) -> Column:
    return seconds_between("stalled_since", until) > MAX_INACTIVITY.total_seconds()


def _find_inactivity_gaps(spans_df: DataFrame) -> DataFrame:
    """Find gaps that are ongoing or exceed `MAX_INACTIVITY`. Requires all spans of each order."""
    order_window = Window.partitionBy("repair_order_id").orderBy("span_start")
    return (
        spans_df.withColumn("resumed_at", lead("first_changed_at").over(order_window))
        .withColumnRenamed("last_modified_date", "stalled_since")
        .filter(col("repair_status").isin("OPEN", "IN_PROGRESS"))
        .filter(col("resumed_at").isNull() | _exceeds_max_inactivity(col("resumed_at")))
    )


@in_turn
def _update_alerts(warehouse: Warehouse, run: Run, changes: DataFrame) -> None:
    change_spans_df = changes.withColumns(
        {
            "span_start": _start_of_period("last_modified_date", MAX_INACTIVITY),
            "first_changed_at": col("last_modified_date"),
        }
    )
    batch_df, metrics = materialize_measuring(
        _merge_spans(change_spans_df), newest=unix_micros(F.max("last_modified_date"))
    )
    if metrics["newest"] is None:
        return
    prev_watermark = current_marks(warehouse).get(STALLED_ORDERS.name)
    watermark = max(filter(None, [prev_watermark, from_micros(metrics["newest"])]))
    is_alert = _exceeds_max_inactivity(
        coalesce("resumed_at", timestamp_micros(lit(to_micros(watermark))))
    )

    spans, gaps, alerts = map(
        warehouse.table, (ORDER_SPANS, ORDER_SILENCES, STALLED_ORDERS)
    )
    order_spans_df = materialize(
        union_with_existing_rows(spans, batch_df, ["repair_order_id"])
    )
    # Every stored gap for these orders starts at one of their known changes.
    gap_keys_df = order_spans_df.selectExpr(
        "repair_order_id", "last_modified_date AS stalled_since"
    )
    current_gaps_df, partitions = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            STALLED_ORDERS.conform(_find_inactivity_gaps(_merge_spans(order_spans_df)))
        ),
        lambda: alerts.partitions_of(gap_keys_df),
    )
    alerts_df = current_gaps_df.filter(is_alert)
    if prev_watermark:
        pending_df = gaps.read(
            since=_clamp_epoch_days_to_date(
                (prev_watermark - EPOCH - MAX_INACTIVITY).days
            )
        )
        overdue_df = pending_df.filter(
            is_alert
            & ~_exceeds_max_inactivity(timestamp_micros(lit(to_micros(prev_watermark))))
        )
        alerts_df = alerts_df.unionByName(
            overdue_df.join(batch_df, "repair_order_id", "left_anti")
        )
    run_concurrently(
        warehouse.spark,
        lambda: alerts.upsert(alerts_df, delete=gap_keys_df, elsewhere=partitions),
        lambda: spans.append(batch_df),
    )
    gaps.upsert(
        current_gaps_df.filter(~is_alert), delete=gap_keys_df, elsewhere=partitions
    )
    advance_marks(warehouse, run.now, {STALLED_ORDERS.name: watermark})


def match_enrolments_to_repairs(
    warehouse: Warehouse, pace: Pace = Pace()
) -> StreamingQuery:
    """Append a match whenever a passed repair ends within 90 days after an enrolment.

    Either side may arrive first. A later exclusion or cancellation does not retract a match.
    """
    enrolments_df = (
        arrivals(warehouse, ENROLMENT_FEED, pace)
        .filter(~col("enrolment_status").eqNullSafe("EXCLUDED"))
        .select(
            *PAIR_ID_COLUMNS, strict_date(col("enrolment_date")).alias("event_date")
        )
    )
    repairs_df = (
        repairs.get_valid_changes(arrivals(warehouse, REPAIR_FEED, pace))
        .filter(repairs.is_passed())
        .selectExpr(
            *PAIR_ID_COLUMNS, "repair_end_date AS event_date", "repair_order_id"
        )
    )
    events_df = enrolments_df.unionByName(repairs_df, allowMissingColumns=True)
    valid_df = events_df.dropna(subset=[*PAIR_ID_COLUMNS, "event_date"])
    return start(warehouse, "recall_matches", valid_df, _append_matches, pace)


def _match_repairs_to_enrolments(
    enrolment_events: DataFrame, repair_events: DataFrame
) -> DataFrame:
    """Range-join repairs to enrolments, comparing only the same and the previous 90-day bucket."""
    date_bucket = floor(unix_date("event_date") / MATCH_DAYS)
    enrolments_df = enrolment_events.filter("repair_order_id IS NULL").select(
        *PAIR_ID_COLUMNS,
        explode(array(date_bucket, date_bucket + 1)).alias("block"),
        col("event_date").alias("enrolment_date"),
    )
    repairs_df = (
        repair_events.filter("repair_order_id IS NOT NULL")
        .withColumn("block", date_bucket)
        .withColumnRenamed("event_date", "repair_end_date")
    )
    return (
        join_dimension(repairs_df, enrolments_df, [*PAIR_ID_COLUMNS, "block"])
        .withColumn(
            "days_after_enrolment", days_between("enrolment_date", "repair_end_date")
        )
        .filter(col("days_after_enrolment").between(0, MATCH_DAYS))
    )


@in_turn
def _append_matches(warehouse: Warehouse, run: Run, batch: DataFrame) -> None:
    events = warehouse.table(RECALL_EVENTS)
    matches = warehouse.table(RECALL_MATCHES)
    epoch_day = unix_date("event_date")
    new_df, metrics = materialize_measuring(
        _exclude_existing_rows(events, batch),
        first=F.min(epoch_day),
        last=F.max(epoch_day),
    )
    if metrics["first"] is None:
        return
    since, until = map(
        _clamp_epoch_days_to_date,
        (metrics["first"] - MATCH_DAYS, metrics["last"] + MATCH_DAYS),
    )
    existing_df = events.read(since, until)
    matches_df = _match_repairs_to_enrolments(
        new_df, existing_df.unionByName(new_df)
    ).unionByName(_match_repairs_to_enrolments(existing_df, new_df))
    # Write events last so a replay after a failure still treats them as new and finds their matches.
    matches.append(_exclude_existing_rows(matches, matches_df), run.now)
    events.append(new_df, run.now)

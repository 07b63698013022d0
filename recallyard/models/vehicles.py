"""Vehicle build records, ownership history, and the golden record that joins the two."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, unix_date, when

from recallyard.operators.checks import DataQualityError
from recallyard.operators.history import HistorySpec
from recallyard.operators.joins import join_dimension, union_by_name
from recallyard.operators.latest import latest_per_key
from recallyard.operators.merge import fill_missing_keys
from recallyard.operators.ordered import number_rows
from recallyard.schemas import (
    OWNERSHIP_EXTRACT,
    VEHICLE_CHANGES,
    VEHICLE_MASTER,
    VEHICLE_OWNERSHIP,
)
from recallyard.sources.scratch import materialize_measuring

BUILD_HISTORY = HistorySpec("vehicle_key", "vehicle_id")
OWNER_HISTORY = HistorySpec(
    "ownership_key",
    "vehicle_id",
    "ownership_start_date",
    "ownership_end_date",
    "is_current_owner",
)

# Columns that each source contributes to the golden record.
_BUILD_COLUMNS = (
    "make",
    "model",
    "model_year",
    "engine_type",
    "build_date",
    "recall_eligible_flag",
)
_OWNER_COLUMNS = ("current_owner_customer_key", "transfer_reason", "owner_type")


def _select_build_columns(master: DataFrame) -> DataFrame:
    return master.select(
        "vehicle_id",
        BUILD_HISTORY.key,
        BUILD_HISTORY.start,
        BUILD_HISTORY.flag,
        *_BUILD_COLUMNS,
    )


def _select_owner_columns(ownership: DataFrame) -> DataFrame:
    return ownership.select(
        "vehicle_id",
        OWNER_HISTORY.key,
        OWNER_HISTORY.start,
        OWNER_HISTORY.flag,
        *_OWNER_COLUMNS,
    )


def _add_golden_key_and_state(joined: DataFrame) -> DataFrame:
    """Add the golden key and a `completeness_state` indicating which sources are present."""
    completeness_state = (
        when(col(BUILD_HISTORY.key).isNull(), "OWNERSHIP_ONLY")
        .when(col(OWNER_HISTORY.key).isNull(), "MASTER_ONLY")
        .otherwise("COMPLETE")
    )
    return joined.withColumns(
        {
            "vehicle_golden_key": coalesce(BUILD_HISTORY.key, OWNER_HISTORY.key),
            "completeness_state": completeness_state,
        }
    )


def is_complete() -> Column:
    """Return whether a reconciled vehicle has both a build record and an owner."""
    return col("completeness_state") == "COMPLETE"


def reconcile_current(
    master: DataFrame, ownership: DataFrame, how: str = "full"
) -> DataFrame:
    """Join current build records to current owners, keeping unmatched vehicles by default."""
    builds = BUILD_HISTORY.current(_select_build_columns(master))
    owners = OWNER_HISTORY.current(_select_owner_columns(ownership))
    return _add_golden_key_and_state(builds.join(owners, "vehicle_id", how))


def build_golden_vehicles(master: DataFrame, ownership: DataFrame) -> DataFrame:
    """Build golden records for vehicles with both a current build record and a current owner.

    The golden key is the build record's surrogate key, so it changes with each new vehicle version.
    """
    return reconcile_current(master, ownership, "inner")


def reconcile_as_of(
    master: DataFrame, ownership: DataFrame, as_of_date: date
) -> DataFrame:
    """Like `reconcile_current`, but use the rows valid on `as_of_date`, ignoring current flags."""
    builds = BUILD_HISTORY.latest(
        _select_build_columns(master.filter(BUILD_HISTORY.covers(lit(as_of_date))))
    )
    owners = OWNER_HISTORY.latest(
        _select_owner_columns(ownership.filter(OWNER_HISTORY.covers(lit(as_of_date))))
    )
    return _add_golden_key_and_state(builds.join(owners, "vehicle_id", "full"))


def reconcile_history(master: DataFrame, ownership: DataFrame) -> DataFrame:
    """Join current build records to the full ownership history, keeping all unmatched rows.

    The full outer join is built as a union of three parts because Spark can split a skewed key (a
    vehicle with many owners) across tasks in a left join but not in a full outer join.
    """
    builds = _select_build_columns(master)
    owners = _select_owner_columns(ownership)
    is_current = col(BUILD_HISTORY.flag).eqNullSafe(True)
    current_builds = builds.filter(is_current)
    owned_vehicle_ids = owners.select("vehicle_id").distinct()
    parts = [
        join_dimension(owners, current_builds, ["vehicle_id"], "left"),
        join_dimension(current_builds, owned_vehicle_ids, ["vehicle_id"], "left_anti"),
        builds.filter(~is_current),
    ]
    return _add_golden_key_and_state(union_by_name(parts))


def get_new_intervals(extract: DataFrame, mark: date) -> DataFrame:
    """Return intervals that start after the watermark, deduplicated by vehicle and start date."""
    natural_key = [OWNER_HISTORY.entity, OWNER_HISTORY.start]
    new_intervals = extract.filter(
        col(OWNER_HISTORY.entity).isNotNull() & (col(OWNER_HISTORY.start) > mark)
    )
    order_by = [name for name in OWNERSHIP_EXTRACT.columns if name not in natural_key]
    return latest_per_key(new_intervals, natural_key, order_by)


def compute_ownership_changes(
    existing: DataFrame,
    intervals: DataFrame,
    last_key: int,
    now: datetime,
    cutoff_date: date | None = None,
) -> DataFrame:
    """Return the ownership rows matched or changed by upserting the output of `get_new_intervals`.

    Rows are matched on vehicle and start date, and `merge_action` is one of:

    - INSERTED: the interval has no existing row.
    - UPDATED: the interval matches an existing row. A null incoming end date preserves the
      existing one, so a resent row never reopens a closed interval.
    - REFUSED: the matched row started before `cutoff_date`. The interval is not applied and
      remains in `incoming`.
    - KEPT: the existing row has no incoming interval.

    After the merge, every open row, including KEPT rows, is closed at the start of the vehicle's
    next open row, if any. Current flags are then recomputed from the end dates.

    Raises `DataQualityError` if a vehicle would have multiple current owners.
    """
    natural_key = [OWNER_HISTORY.entity, OWNER_HISTORY.start]
    end_date = col(OWNER_HISTORY.end)
    is_existing = col(OWNER_HISTORY.key).isNotNull()
    merge_action = (
        when(col("incoming").isNull(), "KEPT")
        .when(~is_existing, "INSERTED")
        .when(col(OWNER_HISTORY.start) < lit(cutoff_date), "REFUSED")
        .otherwise("UPDATED")
    )
    updates = {
        name: col(f"incoming.{name}")
        for name in intervals.columns
        if name not in natural_key
    }
    updates["current_owner_customer_key"] = updates.pop("customer_key")
    updates[OWNER_HISTORY.end] = coalesce(updates[OWNER_HISTORY.end], end_date)
    for name in ("source_system", "loaded_at"):
        updates[name] = VEHICLE_OWNERSHIP.field(name).default_value(now)
    is_upserted = col("merge_action").isin("INSERTED", "UPDATED")
    has_incoming = col("merge_action") != "KEPT"
    # A closed row flagged as not current can change only if an incoming interval matches it.
    merged = (
        existing.join(
            intervals.select(*natural_key, struct("*").alias("incoming")),
            natural_key,
            "full",
        )
        .withColumn("merge_action", merge_action)
        .filter(
            has_incoming
            | end_date.isNull()
            | ~col(OWNER_HISTORY.flag).eqNullSafe(False)
        )
        .withColumns(
            {
                name: when(is_upserted, updates[name]).otherwise(col(name))
                for name in updates
            }
        )
    )

    vehicle_window = Window.partitionBy(OWNER_HISTORY.entity).orderBy(
        unix_date(OWNER_HISTORY.start).desc()
    )
    later_rows_window = vehicle_window.rangeBetween(Window.unboundedPreceding, -1)
    new_end_date = coalesce(
        end_date,
        F.min(when(end_date.isNull(), col(OWNER_HISTORY.start))).over(
            later_rows_window
        ),
    )
    validity = struct(OWNER_HISTORY.end, OWNER_HISTORY.flag)
    end_dated = merged.withColumns(
        {
            "_before": validity,
            "_open_rows": count_if(end_date.isNull()).over(vehicle_window),
            OWNER_HISTORY.end: new_end_date,
            OWNER_HISTORY.flag: new_end_date.isNull(),
        }
    )
    has_owner_conflict = col(OWNER_HISTORY.flag) & (col("_open_rows") > 1)
    changes, metrics = materialize_measuring(
        end_dated.filter(
            has_incoming | has_owner_conflict | ~validity.eqNullSafe(col("_before"))
        ).drop("_before"),
        contested=F.min(when(has_owner_conflict, col(OWNER_HISTORY.entity))),
    )
    if metrics["contested"] is not None:
        raise DataQualityError(
            f"Vehicle {metrics['contested']!r} would have several current owners"
        )
    return fill_missing_keys(
        changes.drop("_open_rows"), OWNER_HISTORY.key, natural_key, last_key
    )


def _deduplicate_changes(changes: DataFrame, keys: list[str]) -> DataFrame:
    valid_changes = changes.dropna(subset=[BUILD_HISTORY.entity, BUILD_HISTORY.start])
    order_by = dict.fromkeys(
        [BUILD_HISTORY.start, "extracted_at", *VEHICLE_CHANGES.columns]
    )
    return latest_per_key(
        valid_changes, keys, [name for name in order_by if name not in keys]
    )


def compute_master_changes(
    existing: DataFrame, changes: DataFrame, last_key: int, now: datetime
) -> DataFrame:
    """Return the build versions changed by merging new, corrected or back-dated records."""
    versions = _deduplicate_changes(
        changes, [BUILD_HISTORY.entity, BUILD_HISTORY.start]
    )
    return BUILD_HISTORY.merge_versions(
        existing, VEHICLE_MASTER.with_defaults(versions, now), last_key
    )


def compute_master_replacements(changes: DataFrame, last_key: int) -> DataFrame:
    """Return each changed vehicle's latest record with a new key, to replace all its versions."""
    latest = _deduplicate_changes(changes, [BUILD_HISTORY.entity])
    return number_rows(latest, BUILD_HISTORY.key, [BUILD_HISTORY.entity], last_key)

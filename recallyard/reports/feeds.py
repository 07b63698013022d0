"""Data quality audits for records that the loads would silently drop or load incorrectly."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from recallyard.functions.calendar import days_between
from recallyard.functions.text import first_matching_label, tidy_id
from recallyard.functions.times import period_number, period_start, seconds_between
from recallyard.models.enrolments import PAIR_ID_COLUMNS, PAIR_KEY_COLUMNS
from recallyard.models.vehicles import OWNER_HISTORY
from recallyard.operators.joins import join_dimension, union_by_name
from recallyard.operators.latest import latest_per_key
from recallyard.operators.ordered import add_running_aggregates
from recallyard.sources.scratch import materialize


def find_lookup_misses(
    feeds: Mapping[str, DataFrame], dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Find ids in each feed that are missing from their dimension, with a row count per id.

    `dimensions` maps each id column to its table. `fixable` indicates whether the id would match
    after normalization.
    """
    dimension_ids = materialize(
        union_by_name(
            dimension.select(
                lit(column).alias("column_name"), col(column).alias("id")
            ).distinct()
            for column, dimension in dimensions.items()
        )
    )

    def unpivot_ids(name: str, feed: DataFrame) -> DataFrame:
        id_columns = [column for column in dimensions if column in feed.columns]
        return feed.unpivot([], id_columns, "column_name", "id").withColumn(
            "feed_name", lit(name)
        )

    missing_ids = (
        union_by_name(unpivot_ids(name, feed) for name, feed in feeds.items())
        .groupBy("feed_name", "column_name", "id")
        .agg(count("*").alias("row_count"))
        .join(dimension_ids, ["column_name", "id"], "left_anti")
        .withColumns({"missing_id": col("id"), "id": tidy_id(col("id"))})
    )
    with_match_flag = missing_ids.join(
        dimension_ids.withColumn("found", lit(True)), ["column_name", "id"], "left"
    )
    return with_match_flag.selectExpr(
        "feed_name",
        "column_name",
        "missing_id",
        "row_count",
        "found IS NOT NULL AS fixable",
    )


def find_late_changes(
    changes: DataFrame,
    first_mark: datetime,
    run_interval: timedelta = timedelta(hours=4),
) -> DataFrame:
    """Find late-arriving changes that an incremental load running every `run_interval` would skip.

    A change is late if it is at or behind the watermark on first delivery; redeliveries don't count.
    """
    modified_at = col("last_modified_date")
    next_run = period_start(
        period_number(col("extract_timestamp"), run_interval) + 1, run_interval
    )
    extracted_changes = changes.filter(
        col("extract_timestamp").isNotNull() & (modified_at > first_mark)
    )
    deliveries = materialize(
        extracted_changes.select(
            "repair_order_id", modified_at, next_run.alias("run_time")
        )
    )
    latest_per_run = deliveries.groupBy("run_time").agg(
        F.max(modified_at).alias("newest")
    )
    watermarks = add_running_aggregates(
        latest_per_run, [], ["run_time"], maxima={"mark": col("newest")}
    )
    first_deliveries = deliveries.groupBy("repair_order_id", modified_at).agg(
        F.min("run_time").alias("run_time")
    )
    return (
        join_dimension(first_deliveries, watermarks, ["run_time"])
        .filter(modified_at <= col("mark"))
        .select("repair_order_id", modified_at, "run_time", "mark")
        .withColumn("seconds_behind", seconds_between(modified_at, "mark"))
    )


def find_ownership_window_misses(
    stored: DataFrame, incoming: DataFrame, lookback_start: date
) -> DataFrame:
    """Find incoming intervals that a merge looking back only to `lookback_start` would duplicate.

    `both_open` flags intervals where neither copy has an end date: unless the vehicle has been
    sold since, it would have two current owners.
    """
    natural_key = [OWNER_HISTORY.entity, OWNER_HISTORY.start]
    outside_window = stored.filter(col(OWNER_HISTORY.start) < lookback_start).select(
        *natural_key, OWNER_HISTORY.key, col(OWNER_HISTORY.end).alias("stored_end")
    )
    return outside_window.join(incoming, natural_key).select(
        OWNER_HISTORY.key,
        *natural_key,
        days_between(OWNER_HISTORY.start, lit(lookback_start)).alias(
            "days_outside_window"
        ),
        coalesce("stored_end", OWNER_HISTORY.end).isNull().alias("both_open"),
    )


def find_stale_enrolment_keys(
    fact: DataFrame, vehicle_master: DataFrame, golden_vehicles: DataFrame
) -> DataFrame:
    """Find enrolments whose vehicle key is no longer a golden key, along with the replacement key."""
    current_keys = golden_vehicles.selectExpr(
        "vehicle_id", "vehicle_golden_key AS current_golden_key"
    )
    versions = vehicle_master.selectExpr(
        "vehicle_key AS vehicle_golden_key", "vehicle_id"
    )
    versions = join_dimension(versions, current_keys, ["vehicle_id"], "left")
    key_columns = ["campaign_vehicle_key", *PAIR_KEY_COLUMNS]
    stale = join_dimension(
        fact.select(*key_columns), versions, ["vehicle_golden_key"], "left"
    ).filter("current_golden_key IS DISTINCT FROM vehicle_golden_key")
    enrolled_pairs = fact.selectExpr(
        "campaign_key", "vehicle_golden_key AS current_golden_key", "true AS found"
    ).distinct()
    cause_conditions = {
        "UNKNOWN_KEY": col("vehicle_id").isNull(),
        "NOT_GOLDEN": col("current_golden_key").isNull(),
        "SUPERSEDED": lit(True),
    }
    return join_dimension(
        stale, enrolled_pairs, ["campaign_key", "current_golden_key"], "left"
    ).select(
        *key_columns,
        "vehicle_id",
        "current_golden_key",
        first_matching_label(cause_conditions).alias("cause"),
        col("found").isNotNull().alias("enrolled_again"),
    )


def find_source_differences(
    fact: DataFrame,
    enrolments: DataFrame,
    campaigns: DataFrame,
    vehicle_master: DataFrame,
) -> DataFrame:
    """Find campaign-vehicle pairs that differ between the enrolment fact table and its source export.

    Completions are never sent back to the source, so a stored COMPLETED matches any source status.
    """
    versions = vehicle_master.selectExpr(
        "vehicle_key AS vehicle_golden_key", "vehicle_id"
    )
    with_ids = join_dimension(
        fact.join(campaigns, "campaign_key"), versions, ["vehicle_golden_key"]
    )
    stored = with_ids.selectExpr(
        *PAIR_ID_COLUMNS,
        "campaign_vehicle_key",
        "status AS stored_status",
        "enrolment_date AS stored_date",
    )
    latest_stored = latest_per_key(stored, PAIR_ID_COLUMNS, ["campaign_vehicle_key"])
    source = enrolments.selectExpr(
        *PAIR_ID_COLUMNS, "status AS source_status", "enrolment_date AS source_date"
    )
    difference_conditions = {
        "STORED_ONLY": col("source_date").isNull(),
        "SOURCE_ONLY": col("stored_date").isNull(),
        "STATUS_DIFFERS": expr(
            "(stored_status IN ('COMPLETED', source_status)) IS NOT TRUE"
        ),
        "DATE_DIFFERS": col("stored_date") != col("source_date"),
    }
    return (
        latest_stored.join(source, PAIR_ID_COLUMNS, "full")
        .withColumn("difference", first_matching_label(difference_conditions))
        .filter("difference IS NOT NULL")
        .select(
            *PAIR_ID_COLUMNS,
            "difference",
            "stored_status",
            "source_status",
            "stored_date",
            "source_date",
        )
    )

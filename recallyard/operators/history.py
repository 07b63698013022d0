"""SCD Type 2 histories: rows valid from an inclusive start date to an exclusive end date.

Windows are partitioned by entity and contain at most one row per start date, so their size is
bounded by the date range regardless of data volume.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    struct,
    trunc,
    when,
)

from recallyard.functions.text import matching_labels, join_matching_labels
from recallyard.operators.joins import join_dimension
from recallyard.operators.latest import latest_per_key
from recallyard.operators.merge import with_surrogate_keys
from recallyard.sources.scratch import materialize_measuring


@dataclass(frozen=True)
class HistorySpec:
    """Column names and operations for an SCD Type 2 history table."""

    key: str
    entity: str
    start: str = "effective_from"
    end: str = "effective_to"
    flag: str = "is_current"

    def covers(self, as_of_date: Column) -> Column:
        """Return a predicate for rows that are effective on `as_of_date`."""
        end = col(self.end)
        return (col(self.start) <= as_of_date) & (end.isNull() | (end > as_of_date))

    def latest(self, df: DataFrame) -> DataFrame:
        """Return the row with the latest start date for each entity."""
        return latest_per_key(df, [self.entity], [self.start, self.key])

    def current(self, df: DataFrame) -> DataFrame:
        """Return each entity's current row, taking the latest start date if several are flagged."""
        return self.latest(df.filter(self.flag).drop(self.flag))

    def successions(self, df: DataFrame) -> DataFrame:
        """Pair each of an entity's start dates, except the last, with the next as `next_start`."""
        window = Window.partitionBy(self.entity).orderBy(self.start)
        return (
            df.select(self.entity, self.start)
            .distinct()
            .withColumn("next_start", lead(self.start).over(window))
            .filter("next_start IS NOT NULL")
        )

    def chain(self, versions: DataFrame) -> DataFrame:
        """Set each version's end date to the next version's start, and flag the last as current."""
        order_by = [name for name in (self.start, self.key) if name in versions.columns]
        end = lead(self.start).over(Window.partitionBy(self.entity).orderBy(*order_by))
        return versions.withColumn(self.end, end).withColumn(
            self.flag, col(self.end).isNull()
        )

    def merge_versions(
        self, target: DataFrame, incoming: DataFrame, last_key: int
    ) -> DataFrame:
        """Return the rows to upsert when merging `incoming` versions into the `target` history.

        `incoming` must be unique by entity and start date. A matching version replaces the target
        row and keeps its surrogate key; other versions get new keys. End dates and current flags
        are then recomputed for the affected entities, which also handles backdated versions.
        """
        natural_key = [self.entity, self.start]
        existing_keys = target.select(*natural_key, self.key)
        merged = with_surrogate_keys(
            incoming, existing_keys, natural_key, self.key, last_key
        )
        interval = struct(self.end, self.flag)
        other_versions = (
            target.join(merged.select(self.entity), self.entity, "left_semi")
            .join(merged.select(*natural_key), natural_key, "left_anti")
            .withColumn("_stored_interval", interval)
        )
        return (
            self.chain(other_versions.unionByName(merged, allowMissingColumns=True))
            .filter(~interval.eqNullSafe(col("_stored_interval")))
            .select(*target.columns)
        )

    def as_of(
        self, df: DataFrame, date_col: str, history: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Add the key and `columns` of the version effective on `date_col` (point-in-time join).

        `covering_rows` counts the matching versions; the one with the latest start is used. Only
        an entity's distinct dates and distinct intervals are joined, bucketed by month, so even a
        skewed entity's comparisons are bounded by the date range and distributed across tasks.
        """
        df, date_range = materialize_measuring(
            df,
            first=F.min(date_col).cast("string"),
            last=F.max(date_col).cast("string"),
        )
        min_date, max_date = (
            lit(date_range[bound]).cast("date") for bound in ("first", "last")
        )
        version = struct(self.start, struct(self.key, *columns).alias("shown"))
        intervals = (
            history.groupBy(
                self.entity,
                greatest(self.start, min_date).alias("_since"),
                least(self.end, date_add(max_date, 1)).alias("_until"),
            )
            .agg(count("*").alias("_copies"), F.max(version).alias("_row"))
            .filter("_since < _until")
        )
        dates = df.select(
            self.entity, date_col, trunc(date_col, "month").alias("_month")
        ).distinct()
        monthly_intervals = join_dimension(
            intervals, dates.select(self.entity, "_month").distinct(), [self.entity]
        ).filter("_since <= last_day(_month) AND _month < _until")
        matches = (
            dates.join(monthly_intervals, [self.entity, "_month"])
            .filter(f"_since <= {date_col} AND {date_col} < _until")
            .groupBy(self.entity, date_col)
            .agg(F.sum("_copies").alias("covering_rows"), F.max("_row").alias("_row"))
            .select(self.entity, date_col, "covering_rows", "_row.shown.*")
        )
        return join_dimension(df, matches, [self.entity, date_col], "left").fillna(
            0, ["covering_rows"]
        )

    def faults(self, df: DataFrame) -> DataFrame:
        """Return one row per violation of the interval and current-flag consistency rules."""
        start = col(self.start)
        end = col(self.end)
        next_start = col("next_start")
        rules = {
            "REVERSED": end < start,
            "WRONG_FLAG": ~col(self.flag).eqNullSafe(end.isNull()),
            "UNCLOSED": end.isNull() & next_start.isNotNull(),
            "OVERLAP": end > next_start,
            "GAP": end < next_start,
        }
        return join_dimension(
            df, self.successions(df), [self.entity, self.start], "left"
        ).select(
            col(self.key).alias("row_key"),
            self.entity,
            explode(matching_labels(rules)).alias("fault"),
            start.alias("start_date"),
            end.alias("end_date"),
            next_start,
        )

    def compact(self, versions: DataFrame, tracked_cols: Sequence[str]) -> DataFrame:
        """Collapse each run of consecutive versions with equal `tracked_cols` into one row.

        Each version is assumed to be valid until the next one starts. The `versions` column counts
        the versions in a run, and `changed_columns` lists what changed since the previous run.
        """
        window = Window.partitionBy(self.entity).orderBy(self.start)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        changed = {
            name: ~col(name).eqNullSafe(lag(name).over(window)) for name in tracked_cols
        }
        row_number = F.row_number().over(window)
        run_starts = versions.select(
            self.entity,
            self.start,
            *tracked_cols,
            row_number.alias("_number"),
            count("*").over(full_window).alias("_total"),
            when(row_number > 1, join_matching_labels(changed)).alias(
                "changed_columns"
            ),
        ).filter("changed_columns IS DISTINCT FROM ''")
        next_run_start = coalesce(lead("_number").over(window), col("_total") + 1)
        return self.chain(run_starts).select(
            self.entity,
            self.start,
            self.end,
            self.flag,
            *tracked_cols,
            (next_run_start - col("_number")).alias("versions"),
            "changed_columns",
        )

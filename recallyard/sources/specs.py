"""Feed and table specifications: schemas, defaults, keys and partitioning."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    current_timestamp,
    expr,
    inline,
    lit,
    pmod,
    struct,
    trunc,
    xxhash64,
)

from recallyard.functions.times import utc_day
from recallyard.settings import ID_BUCKETS, KEYS_PER_RANGE

# Sentinel column default that resolves to the timestamp of the run writing the row.
RUN_TIME_DEFAULT = object()


@dataclass(frozen=True)
class FeedSpec:
    """A CSV feed. All columns are ingested as strings and cast only after validation."""

    name: str
    columns: tuple[str, ...]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} string" for column in self.columns)


@dataclass(frozen=True)
class Field:
    """A table column. Writes reject nulls if `required`; length violations are only reported."""

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    default: Any = None

    def default_value(self, now: datetime | None) -> Column:
        if self.default is RUN_TIME_DEFAULT:
            return current_timestamp() if now is None else lit(now)
        return lit(self.default).cast(self.type)


@dataclass(frozen=True)
class TableSpec:
    """The schema and storage layout of a table.

    `key` is the primary key. A table uses at most one partitioning scheme: the date or timestamp
    `dated_by` truncated to `grain`, hash buckets of the id `hashed_by`, or ranges of the numeric
    column `ranged_by`. Files are sorted by that column and then by `cluster_by`. With `own_turn`,
    the table has its own lock and can be written while a job holds the warehouse lock.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    layer: Literal["staging", "warehouse"] = "warehouse"
    dated_by: str | None = None
    grain: Literal["day", "month", "year"] = "month"
    hashed_by: str | None = None
    ranged_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    retention_days: int | None = None
    own_turn: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def surrogate(self) -> str | None:
        """The surrogate key column, or None if the key is not a single bigint column."""
        is_surrogate = len(self.key) == 1 and self.field(self.key[0]).type == "bigint"
        return self.key[0] if is_surrogate else None

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def day(self) -> Column:
        """Return the date used to partition a row, in UTC for timestamp columns."""
        column = col(self.dated_by)
        return (
            utc_day(column) if self.field(self.dated_by).type == "timestamp" else column
        )

    def is_dated(
        self, since: date | None, until: date | None = None, stored=False
    ) -> Column:
        """Build an inclusive date range filter. With `stored`, also prune partitions."""
        condition = lit(True)
        for bound, compare in ((since, operator.ge), (until, operator.le)):
            if bound:
                # Cast from a string because a date literal would fail before the year 1000.
                bound_date = lit(bound.isoformat()).cast("date")
                condition &= compare(self.day(), bound_date)
                if stored:
                    condition &= compare(
                        col(self.partition_column), self._period(bound_date)
                    )
        return condition

    def _period(self, day: Column) -> Column:
        return day if self.grain == "day" else trunc(day, self.grain)

    @property
    def partition_column(self) -> str | None:
        if self.dated_by:
            return f"{self.dated_by}_{self.grain}"
        source_column = self.hashed_by or self.ranged_by
        return source_column and f"{source_column}_bucket"

    @property
    def stored_ddl(self) -> str:
        """The DDL schema, including the partition column."""
        dtype = "date" if self.dated_by else "bigint"
        return (
            f"{self.ddl}, {self.partition_column} {dtype}"
            if self.partition_column
            else self.ddl
        )

    @property
    def sort_order(self) -> list[str]:
        sort_columns = (
            self.dated_by,
            self.hashed_by,
            self.ranged_by,
            *self.cluster_by,
            *self.key,
        )
        return list(dict.fromkeys(filter(None, sort_columns)))

    def partition(self) -> Column:
        """Return the expression that computes the partition column."""
        if self.dated_by:
            return self._period(self.day())
        if self.hashed_by:
            return pmod(xxhash64(self.hashed_by), lit(ID_BUCKETS))
        return expr(f"{self.ranged_by} DIV {KEYS_PER_RANGE}")

    def partition_name(self) -> Column:
        """Return a row's partition directory name, or "" if the table is unpartitioned."""
        if not self.partition_column:
            return lit("")
        value = coalesce(
            self.partition().cast("string"), lit("__HIVE_DEFAULT_PARTITION__")
        )
        return concat(lit(f"{self.partition_column}="), value)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame, built so the optimizer can eliminate joins against it."""
        null_columns = [
            f"CAST(NULL AS {field.type}) AS {field.name}" for field in self.fields
        ]
        return spark.range(1).selectExpr(*null_columns).limit(0)

    def literal_rows(
        self, spark: SparkSession, rows: Sequence[Mapping[str, Any]]
    ) -> DataFrame:
        """Build a small DataFrame from mappings, e.g. log entries. All must have the same keys."""
        structs = [
            struct(
                *[
                    lit(row[name]).cast(self.field(name).type).alias(name)
                    for name in row
                ]
            )
            for row in rows
        ]
        return spark.range(1, numPartitions=1).select(inline(array(*structs)))

    def with_defaults(self, df: DataFrame, now: datetime | None = None) -> DataFrame:
        """Add missing columns that have a default or are nullable. Existing nulls are preserved."""
        input_columns = set(df.columns)
        defaults = {
            field.name: field.default_value(now)
            for field in self.fields
            if field.name not in input_columns
            and (field.default is not None or not field.required)
        }
        return df.withColumns(defaults) if defaults else df

    def conform(self, df: DataFrame, now: datetime | None = None) -> DataFrame:
        """Select and cast columns to match the table schema, filling missing ones with defaults."""
        if not set(self.columns) <= set(df.columns):
            df = self.with_defaults(df, now)
        if missing := [name for name in self.columns if name not in df.columns]:
            raise ValueError(f"{self.name} needs values for {', '.join(missing)}")
        return df.selectExpr(
            *[
                f"CAST({field.name} AS {field.type}) AS {field.name}"
                for field in self.fields
            ]
        )

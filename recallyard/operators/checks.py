"""Data quality checks. Each returns a report; those that guard a write also have a raising variant."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    struct,
    when,
)

from recallyard.sources.scratch import collect_metrics
from recallyard.sources.specs import Field


class DataQualityError(RuntimeError):
    """Raised when data violates a constraint that must hold before it is written."""


def _has_null(key_columns: Sequence[str]) -> Column:
    return expr(" OR ".join(f"{column} IS NULL" for column in key_columns))


def profile_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return a one-row key uniqueness report. Null keys fail; an empty DataFrame passes."""
    has_null = _has_null(key_columns)
    rows_per_key = col("count")
    counts = (
        df.groupBy(*key_columns)
        .count()
        .agg(
            coalesce(F.sum(rows_per_key), lit(0)).alias("row_count"),
            coalesce(F.sum(when(has_null, rows_per_key)), lit(0)).alias("null_count"),
            count_if(~has_null).alias("distinct_count"),
            count_if(~has_null & (rows_per_key > 1)).alias("repeated_values"),
        )
    )
    return counts.withColumn("passed", expr("row_count = distinct_count"))


def require_unique(df: DataFrame, key_columns: Sequence[str], table_name: str) -> None:
    """Raise `DataQualityError` if the key has duplicates or nulls."""
    metrics = collect_metrics(
        df.groupBy(*key_columns).count(),
        repeated=count_if(~_has_null(key_columns) & (col("count") > 1)),
        nulls=F.sum(when(_has_null(key_columns), col("count"))),
    )
    if any(metrics.values()):
        raise DataQualityError(
            f"{table_name}: ({', '.join(key_columns)}) has {metrics['repeated']} repeated values "
            f"and {metrics['nulls'] or 0} nulls"
        )


def find_multiple_current_rows(
    history: DataFrame, entity_column: str, flag_column: str, start_column: str
) -> DataFrame:
    """Return entities with multiple current rows, with the earliest and latest start of those rows."""
    return (
        history.filter(flag_column)
        .groupBy(entity_column)
        .agg(
            count("*").alias("current_rows"),
            F.min(start_column).alias("first_start"),
            F.max(start_column).alias("last_start"),
        )
        .filter("current_rows > 1")
    )


def count_field_violations(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Count violations of each not-null and maximum-length constraint in a single pass.

    Fields missing from the DataFrame are skipped.
    """
    violations = {}
    for field in fields:
        if field.name not in df.columns:
            continue
        if field.required:
            violations[field.name, "NOT_NULL"] = col(field.name).isNull()
        if field.max_length is not None:
            violations[field.name, "MAX_LENGTH"] = length(field.name) > field.max_length
    results = [
        struct(
            lit(column).alias("column_name"),
            lit(rule).alias("rule_name"),
            count("*").alias("rows_checked"),
            count_if(is_violation).alias("violations"),
        )
        for (column, rule), is_violation in violations.items()
    ]
    return (
        df.agg(array(*results).alias("results"))
        .select(inline("results"))
        .withColumn("passed", col("violations") == 0)
    )

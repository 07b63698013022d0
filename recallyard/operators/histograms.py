"""Exact quantiles and ranks computed from value counts, so no task has to hold a whole group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, desc, grouping_id, when

from recallyard.operators.joins import join_null_safe
from recallyard.operators.ordered import add_running_aggregates
from recallyard.sources.scratch import materialize


def add_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str, count: str = "count"
) -> DataFrame:
    """Add the cumulative and total counts used by `quantile` and `median`, ignoring nulls.

    Expects one row per group and value. Intended for low-cardinality values such as day counts,
    since a group's distinct values share one window partition. Use `exact_quantile` for amounts
    and durations.
    """
    weight = when(col(value_col).isNotNull(), col(count))
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "_through": F.sum(weight).over(running_window),
            "_total": F.sum(weight).over(full_window),
        }
    )


def quantile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the smallest value whose cumulative share is at least `percent`."""
    return F.min(when(col("_through") * 100 >= col("_total") * percent, col(value_col)))


def median(value_col: str) -> Column:
    """Return an aggregate for the median, averaging the two middle values for even counts."""
    upper = F.min(when(col("_through") * 2 > col("_total"), col(value_col)))
    return (quantile(value_col, 50) + upper) / 2


def exact_quantile(
    df: DataFrame, keys: Sequence[str], value_col: str, percent: int, output_col: str
) -> DataFrame:
    """Return each group's exact quantile as `output_col` and its non-null count as `value_count`.

    Nulls are ignored. Scales to skewed groups with high-cardinality values. The input is read
    twice, so it should be cheap to compute.
    """
    non_null = df.filter(col(value_col).isNotNull())
    counts = non_null.groupBy(*keys, value_col).count()
    cumulative = add_running_aggregates(
        counts, keys, [value_col], sums={"_before": col("count")}
    )
    totals = non_null.groupBy(*keys).agg(F.count("*").alias("value_count"))
    position = f"value_count * {percent}"
    return (
        join_null_safe(cumulative, totals, keys)
        .filter(f"_before * 100 < {position} AND (_before + count) * 100 >= {position}")
        .select(*keys, col(value_col).alias(output_col), "value_count")
    )


def rank_by_count(
    df: DataFrame, keys: Sequence[str], count_col: str, output_col: str
) -> DataFrame:
    """Rank rows within each group by `count_col` descending, with ties handled as in SQL RANK.

    `count_col` must be a record count. A group of n records then has fewer than sqrt(2n) distinct
    counts, and only those go through the window.
    """
    df = materialize(df)
    rank_window = Window.partitionBy(*keys).orderBy(desc(count_col))
    rank = F.sum("count").over(rank_window) - col("count") + 1
    ranks = (
        df.groupBy(*keys, count_col)
        .count()
        .select(*keys, count_col, rank.alias(output_col))
    )
    return join_null_safe(df, ranks, [*keys, count_col])


def aggregate_with_subtotals(
    df: DataFrame, levels: Sequence[str], **measures: Column
) -> DataFrame:
    """Roll up `measures` over `levels`; `detail_level` is the number of levels grouped by."""
    detail_level = (len(levels) - bit_count(grouping_id())).cast("bigint")
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    totals = df.rollup(*levels).agg(detail_level.alias("detail_level"), *agg_exprs)
    return totals.select("detail_level", *levels, *measures)

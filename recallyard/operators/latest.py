"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **measures: Column
) -> DataFrame:
    """Return the latest row per key by `order_by`. Nulls sort lowest, and strings by code point.

    All input columns come from that row. `measures` are extra aggregates over all rows of the key.
    Each task reduces a key to one row before the shuffle, so hot keys do not cause skew.
    Spark applies this optimization to a top-1 window, which avoids building a struct per row.
    Measures need every row, so an aggregation is used instead when they are given.
    """
    if not measures:
        window = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
        ranked = rows.withColumn("_rank", row_number().over(window))
        return ranked.filter("_rank = 1").drop("_rank")
    sort_key = f"struct({', '.join(order_by)})"
    sql_exprs = {"_ranked": f"max({sort_key})"}
    if other_cols := [name for name in rows.columns if name not in (*keys, *order_by)]:
        sql_exprs["_others"] = f"max_by(struct({', '.join(other_cols)}), {sort_key})"
    aggregates = {
        **{name: F.expr(expr) for name, expr in sql_exprs.items()},
        **measures,
    }
    aggregated = rows.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )

    def get_column_path(name: str) -> str:
        return (
            name
            if name in keys
            else f"{'_ranked' if name in order_by else '_others'}.{name}"
        )

    return aggregated.selectExpr(*map(get_column_path, rows.columns), *measures)

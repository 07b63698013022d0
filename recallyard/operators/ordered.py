"""Row numbers and running aggregates without a window over an entire table or group.

Spark processes each window partition in a single task. These functions instead range-partition the
rows by sort order, so a large group is distributed evenly across tasks. Each partition is processed
independently and then combined with the aggregates of earlier partitions, which needs at most two
summary rows per partition. The partitions are materialized first because range boundaries come
from sampling and must not change when a lost task is recomputed.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    spark_partition_id,
    struct,
)

from recallyard.functions.literals import long_array
from recallyard.operators.joins import join_null_safe
from recallyard.sources.scratch import materialize_measuring

# monotonically_increasing_id() holds a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def number_rows(
    df: DataFrame, column: str, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Assign consecutive row numbers from `after + 1`, sorted by `order_by` with nulls first.

    If `column` already exists, only its nulls are filled. An empty `order_by` numbers the rows in
    their existing order, without a shuffle.
    """
    if column not in df.columns:
        df = df.withColumn(column, lit(None).cast("bigint"))
    if order_by:
        df = df.repartitionByRange(*order_by)
    indexed = df.sortWithinPartitions(col(column).isNotNull(), *order_by).selectExpr(
        "*",
        "spark_partition_id() AS _slice",
        f"(monotonically_increasing_id() & {_POSITION_MASK}) + 1 AS _position",
    )
    indexed, metrics = materialize_measuring(indexed, last=F.max("_slice"))

    last_partition = metrics["last"] or 0
    unnumbered = indexed.filter(col(column).isNull())
    sizes = (
        dict(unnumbered.groupBy("_slice").count().collect()) if last_partition else {}
    )
    offsets = long_array(
        accumulate((sizes.get(i, 0) for i in range(last_partition)), initial=after)
    )
    row_number = offsets[col("_slice")] + col("_position")
    return indexed.withColumn(column, coalesce(column, row_number)).drop(
        "_slice", "_position"
    )


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    For a group's first row, `sums` (integers only) are 0 and `maxima` are null. Taking the maximum
    of a struct that starts with the `order_by` columns gives the previous row, like `lag`.
    `order_by` must be unique within a group. Null is a valid grouping key, and empty `keys` treats
    the whole table as one group.
    """
    sums, maxima = dict(sums or {}), dict(maxima or {})
    exprs = {**sums, **maxima}
    agg_funcs = {name: F.sum if name in sums else F.max for name in exprs}

    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    if not keys:
        partitioned = partitioned.withColumn("_whole", lit(True))
        keys = ["_whole"]
    partitioned, metrics = materialize_measuring(partitioned, last=F.max("_slice"))

    local_window = _preceding_rows_window(["_slice", *keys], order_by)
    result = partitioned.withColumns(
        {name: agg_funcs[name](expr).over(local_window) for name, expr in exprs.items()}
    ).fillna(0, list(sums))
    if not metrics["last"]:
        return result.drop("_slice", "_whole")

    # Only the first and last groups in a partition can span a partition boundary.
    group = struct(*keys)
    bounds = partitioned.groupBy("_slice").agg(
        F.min(group).alias("_first"), F.max(group).alias("_last")
    )
    carry_window = _preceding_rows_window(keys, ["_slice"])
    carryover = (
        partitioned.join(broadcast(bounds), "_slice")
        .filter((group == col("_first")) | (group == col("_last")))
        .groupBy("_slice", *keys)
        .agg(*[agg_funcs[name](expr).alias(name) for name, expr in exprs.items()])
        .select(
            "_slice",
            *keys,
            *[
                agg_funcs[name](name).over(carry_window).alias(f"_carry_{name}")
                for name in exprs
            ],
        )
    )
    combined = {name: F.expr(f"{name} + coalesce(_carry_{name}, 0)") for name in sums}
    combined |= {name: greatest(name, f"_carry_{name}") for name in maxima}
    return (
        join_null_safe(result, broadcast(carryover), ["_slice", *keys], "left")
        .withColumns(combined)
        .drop("_slice", "_whole", *[f"_carry_{name}" for name in exprs])
    )


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

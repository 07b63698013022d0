"""Single-pass estimates from mergeable sketches, with shuffle size independent of row count."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from recallyard.operators.histograms import aggregate_with_subtotals

# 2^15 registers give a relative standard error of about 0.6 percent.
_HLL_PRECISION = 15
# Pre-merge sketches into this many groups, so no single task receives one from every other task.
_MERGE_GROUPS = 256


def approx_distinct_subtotals(
    df: DataFrame, levels: Sequence[str], value_col: str
) -> DataFrame:
    """Roll up `levels` with an exact `row_count` and an approximate distinct count as `estimate`.

    HyperLogLog sketches are built only at the finest grain, then unioned for each subtotal.
    """
    # Hash the values first, because sketches ignore empty strings.
    hashed = when(col(value_col).isNotNull(), xxhash64(value_col))
    sketches = df.groupBy(*levels).agg(
        count("*").alias("rows"), hll_sketch_agg(hashed, _HLL_PRECISION).alias("sketch")
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return aggregate_with_subtotals(
        sketches, levels, row_count=F.sum("rows"), estimate=estimate
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find the non-null values of each string column that occur in at least `min_share` of rows.

    Values below half that share are never reported. The error in `rows_estimate` is less than
    `min_share * total_rows / 4`.
    """
    # A frequent-items sketch that tracks m values has an error of at most 3.5 / m of the row count.
    max_items_tracked = lit(math.ceil(20 / min_share))
    partial_sketches = df.groupBy(
        (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
    ).agg(
        count("*").alias("total_rows"),
        *[
            call_function(
                "approx_top_k_accumulate", col(name), max_items_tracked
            ).alias(name)
            for name in columns
        ],
    )
    # Empty input has no sketches to merge. Grouping by a constant returns no rows in that case,
    # unlike a global aggregate.
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("total_rows").alias("total_rows"),
        *[
            call_function("approx_top_k_combine", col(name), max_items_tracked).alias(
                name
            )
            for name in columns
        ],
    )
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(2 / min_share) + 1)
    )
    return (
        merged.unpivot("total_rows", list(columns), "column_name", "sketch")
        .select(
            "column_name",
            inline(top_k).alias("key_value", "rows_estimate"),
            "total_rows",
        )
        .filter(col("key_value").isNotNull())
        .filter(col("rows_estimate") >= col("total_rows") * 0.75 * min_share)
    )

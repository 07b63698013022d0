"""Deterministic random sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, lit, xxhash64

from recallyard.operators.joins import join_dimension
from recallyard.operators.ordered import add_running_aggregates
from recallyard.sources.scratch import materialize


def stratified_sample(
    df: DataFrame, stratum_col: str, key: str, one_in: int, seed: int
) -> DataFrame:
    """Uniformly sample exactly ceil(n / `one_in`) rows from each non-null stratum of n rows.

    Rows are selected by a seeded hash of their unique `key`, so input order and task retries do
    not affect the sample. Adds `stratum_size` and a `sample_weight` that sums to it per stratum.
    """
    df = materialize(df.withColumn("_draw", xxhash64(lit(seed), key)))
    stratum_sizes = df.groupBy(stratum_col).agg(count("*").alias("stratum_size"))
    ranked = add_running_aggregates(
        df, [stratum_col], ["_draw", key], sums={"_ahead": lit(1)}
    )
    sample_size = ceil(col("stratum_size") / one_in)
    return (
        join_dimension(ranked, stratum_sizes, [stratum_col])
        .filter(col("_ahead") < sample_size)
        .withColumn("sample_weight", col("stratum_size") / sample_size)
        .drop("_draw", "_ahead")
    )

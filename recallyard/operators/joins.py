"""Join helpers that handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    expr,
    greatest,
    lit,
    pmod,
    xxhash64,
)

COPIES_PER_CHUNK = 10_000


def clear_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hide the existing partitioning on `keys` from the optimizer without changing the data.

    Adaptive query execution (AQE) will not split a skewed join that shares its partitioning with
    an adjacent operator, such as an aggregation on the same key. The keys are wrapped in an identity
    expression that is not optimized away, which also disables file skipping for filters on them.
    """
    return df.withColumns({key: greatest(key, key) for key in keys})


def join_dimension(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join `df`, whose join keys may be heavily skewed, to a stored or derived dimension.

    AQE broadcasts the dimension if it is small at runtime, and otherwise splits the skewed
    partitions of `df`. Filters on the result are still pushed down to the scan of `df`.
    """
    return df.join(clear_partitioning(dimension, keys), list(keys), how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from `left`."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def find_missing_pairs(
    members: DataFrame, groups: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return every (group, member) combination that is missing from `existing`.

    `members` and `groups` each have one column of distinct values. Members are hashed into as many
    buckets as there are shuffle partitions, and groups are replicated to every bucket. Existing
    groups are collected per member first, so pairs are generated only after the last shuffle.
    """
    (member_col,), (group_col,) = members.columns, groups.columns
    num_buckets = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    memberships = (
        existing.join(groups, group_col, "left_semi")
        .groupBy(member_col)
        .agg(collect_set(group_col).alias("_present"))
    )
    return (
        members.join(memberships, member_col, "left")
        .withColumn("_lane", pmod(xxhash64(member_col), lit(num_buckets)))
        .join(
            groups.withColumn(
                "_lane", expr(f"explode(sequence(0L, {num_buckets - 1}))")
            ),
            "_lane",
        )
        .filter(~array_contains("_present", col(group_col)).eqNullSafe(True))
        .select(group_col, member_col)
    )


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row `count_col` times and drop that column. Counts must be at least 1.

    Large counts are split into chunks so that multiple tasks can expand them.
    """
    chunks = df.selectExpr(
        "*", f"explode(sequence(0L, {count_col} - 1, {chunk})) AS _done"
    )
    return (
        chunks.repartition(*chunks.columns)
        .selectExpr(
            "*", f"explode(sequence(1L, least({count_col} - _done, {chunk}))) AS _copy"
        )
        .drop(count_col, "_done", "_copy")
    )

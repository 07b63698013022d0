"""Sort-based exact deduplication using only built-in Spark functions.

Rows are range-partitioned evenly using sampled bounds. Each partition is sorted with Spark's
external sort, and each text is compared in full with the previous one. A large duplicate group can
span multiple partitions, which avoids skew. Runs of duplicates at partition boundaries are then
merged by comparing one text per run.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    lag,
    lit,
    lpad,
    pmod,
    row_number,
    rpad,
    sha2,
    split,
    substring,
    when,
    xxhash64,
)

from recallyard.llm.expressions import lower_ascii
from recallyard.sources.scratch import materialize

_SAMPLES_PER_SLICE = 64
_MAX_SAMPLES = 1_000_000

# The sort key has three hex-encoded parts: a text prefix, a content hash to separate texts that
# share a prefix, and an ID hash to spread duplicates across partitions.
_PREFIX_BYTES = 16
_CONTENT_DIGITS = 2 * _PREFIX_BYTES + 16


def exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    normalised: Column | None = None,
) -> DataFrame:
    """Group identical texts and mark the smallest or largest ID in each group as kept.

    Texts are compared by `normalised`, which defaults to `text` with A-Z lowercased. Null is
    treated as empty. Returns only `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for
    each input row. Repeated rows each count towards `group_size` and get the same result. A row
    with a null ID is kept only if every ID in its group is null.
    """
    keep_agg = {"smallest": F.min, "largest": F.max}[keep]
    normalised = (
        lower_ascii(col("text").cast("string")) if normalised is None else normalised
    )
    df = docs.select(
        "doc_id", coalesce(normalised, lit("")).cast("binary").alias("content")
    )
    df = df.withColumn("place", _sort_key())
    runs = materialize(_group_duplicate_runs(df, _sample_range_bounds(df), keep_agg))

    text_window = Window.partitionBy("border_text")
    boundary_runs = runs.filter("border_text IS NOT NULL").select(
        "slice",
        "run",
        keep_agg("keep_id").over(text_window).alias("overall_id"),
        F.sum("group_size").over(text_window).alias("overall_size"),
    )
    keep_id = coalesce("overall_id", "keep_id")
    return runs.join(boundary_runs, ["slice", "run"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("overall_size", "group_size").alias("group_size"),
        col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def _sort_key() -> Column:
    return concat(
        rpad(F.hex(substring("content", 1, _PREFIX_BYTES)), 2 * _PREFIX_BYTES, "0"),
        lpad(F.hex(xxhash64("content")), 16, "0"),
        F.hex(xxhash64("doc_id")),
    )


def _sample_range_bounds(df: DataFrame) -> list[str]:
    """Sample sort keys and return the lower bound of each shuffle partition's range.

    The bounds become literals in the query plan, so retried tasks partition identically. Each ID
    contributes at most one sample, and rows with a null ID are sampled by content.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = min(num_partitions * _SAMPLES_PER_SLICE, _MAX_SAMPLES)
    sample_hash = xxhash64("doc_id", when(col("doc_id").isNull(), col("content")))
    sampled_df = df.filter(pmod(sample_hash, lit(df.count() // sample_size + 1)) == 0)
    keys_df = sampled_df.groupBy(sample_hash.alias("lot")).agg(
        F.min("place").alias("place")
    )
    keys = sorted(row.place for row in keys_df.collect()) or [""]
    return sorted(
        {"", *(keys[i * len(keys) // num_partitions] for i in range(1, num_partitions))}
    )


def _group_duplicate_runs(df: DataFrame, bounds: list[str], keep_agg) -> DataFrame:
    """Assign each row to a run of identical texts within its range partition.

    One row per boundary run retains its text so that runs can be merged across partitions.
    """
    lower_bounds = split(lit(",".join(bounds)), ",")
    steps = array(
        *[lit(1 << power) for power in reversed(range(len(bounds).bit_length()))]
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(
            get(lower_bounds, index + step) <= col("place"), index + step
        ).otherwise(index)

    ranged_df = df.withColumn("slice", aggregate(steps, lit(0), binary_search_step))
    content_window = Window.partitionBy("slice").orderBy("content")
    is_run_start = ~col("content").eqNullSafe(lag("content").over(content_window))
    flagged_df = ranged_df.repartitionById(len(bounds), "slice").withColumns(
        {"opens_run": is_run_start, "position": row_number().over(content_window)}
    )

    content_key = substring("place", 1, _CONTENT_DIGITS)
    lower_bound, upper_bound = (
        get(lower_bounds, col("slice") + offset) for offset in (0, 1)
    )
    is_boundary = lower_bound.startswith(content_key) | upper_bound.startswith(
        content_key
    )
    projected_df = flagged_df.select(
        "doc_id",
        "slice",
        "position",
        "opens_run",
        sha2("content", 256).alias("text_sha256"),
        when(col("opens_run") & is_boundary, col("content")).alias("border_text"),
    )
    cumulative_window = Window.partitionBy("slice").orderBy("position")
    run_window = Window.partitionBy("slice", "run")
    return (
        projected_df.withColumn("run", count_if("opens_run").over(cumulative_window))
        .withColumn("keep_id", keep_agg("doc_id").over(run_window))
        .withColumn("group_size", count("*").over(run_window))
        .drop("position", "opens_run")
    )

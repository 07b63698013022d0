"""Tests comparing the generic operators with brute-force equivalents on skewed data."""

import math
import random
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    last,
    lit,
    median,
    rank,
    row_number,
    struct,
    udf,
)

from recallyard.operators import (
    checks,
    histograms,
    joins,
    merge,
    ordered,
    sampling,
    sketches,
)
from recallyard.operators.latest import latest_per_key
from recallyard.sources.scratch import materialize_measuring
from recallyard.sources.specs import Field
from tests.support import make_df, physical_plan, settings, values

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    random_choice = random.Random(3).choice
    groups = ["hot"] * 12 + [None, "", "a", "b", "z"]
    rows = [
        (random_choice(groups), i, random_choice([None, *range(-5, 60)]))
        for i in range(600)
    ]
    return make_df(spark, "grp string, id bigint, amount bigint", rows)


def test_latest_per_key_returns_whole_row_and_ranks_nulls_lowest(spark):
    rows = [
        ("k", 2, None, "old"),
        ("k", 2, "", None),
        ("k", None, "z", "x"),
        (None, 1, "a", "y"),
    ]
    versions_df = make_df(spark, "k string, n int, s string, rest string", rows)
    latest_df = latest_per_key(versions_df, ["k"], ["n", "s"], seen=F.count("*"))
    assert values(latest_df) == [(None, 1, "a", "y", 1), ("k", 2, "", None, 3)]


def test_number_rows_matches_global_row_number(skewed):
    expected_df = skewed.withColumn(
        "n", 100 + row_number().over(Window.orderBy("grp", "id"))
    )
    assert values(ordered.number_rows(skewed, "n", ["grp", "id"], after=100)) == values(
        expected_df
    )


def test_number_rows_preserves_existing_values_and_fills_nulls_in_order(skewed):
    amount_by_id = dict(values(skewed, "id", "amount"))
    sequence = iter(range(1001, 2000))
    expected = [
        (key, next(sequence) if amount is None else amount)
        for key, amount in amount_by_id.items()
    ]
    assert (
        values(ordered.number_rows(skewed, "amount", ["id"], 1000), "id", "amount")
        == expected
    )


@pytest.mark.parametrize("count", [0, 1, 50])
def test_number_rows_is_contiguous_for_unordered_duplicates(spark, count):
    duplicates_df = spark.range(count, numPartitions=7).select(lit("same"))
    assert values(ordered.number_rows(duplicates_df, "n", []), "n") == [
        (n + 1,) for n in range(count)
    ]


def test_task_retries_do_not_change_row_numbers_or_counts(spark):
    @udf("bigint")
    def fail_on_first_attempt(value):
        if value % 1000 == 900 and TaskContext.get().attemptNumber() == 0:
            raise OSError("task lost")
        return value

    df = spark.range(3000, numPartitions=3).select(
        fail_on_first_attempt("id").alias("id")
    )
    assert materialize_measuring(df, rows=F.count("*"))[1] == {"rows": 3000}
    for order_by in ([], ["id"]):
        assert values(ordered.number_rows(df, "n", order_by)) == [
            (n, n + 1) for n in range(3000)
        ]


@pytest.mark.parametrize("keys", [["grp"], []])
@pytest.mark.parametrize("partitions", ["1", "13"])
def test_running_aggregates_match_window_functions(spark, skewed, keys, partitions):
    amount = col("amount")
    row_struct = struct("id", "amount")
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select(
        "id",
        coalesce(F.sum(amount).over(preceding_window), lit(0)).alias("total"),
        F.max(amount).over(preceding_window).alias("peak"),
        last(amount).over(preceding_window).alias("amount"),
    )
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        result_df = ordered.add_running_aggregates(
            skewed,
            keys,
            ["id"],
            sums={"total": amount},
            maxima={"peak": amount, "previous": row_struct},
        )
        assert values(result_df, "id", "total", "peak", "previous.amount") == values(
            expected_df
        )


@pytest.mark.parametrize("percent", [50, 95, 100])
def test_both_quantile_methods_match_builtin_percentiles(skewed, percent):
    expected_df = skewed.groupBy("grp").agg(
        expr(f"percentile_disc({percent / 100}) WITHIN GROUP (ORDER BY amount)"),
        median("amount"),
    )
    histogram_df = histograms.add_cumulative_counts(
        skewed.groupBy("grp", "amount").count(), ["grp"], "amount"
    )
    histogram_quantile_df = histogram_df.groupBy("grp").agg(
        histograms.quantile("amount", percent).alias("quantile"),
        histograms.median("amount"),
    )
    exact_quantile_df = histograms.exact_quantile(
        skewed, ["grp"], "amount", percent, "quantile"
    )
    assert values(histogram_quantile_df) == values(expected_df)
    assert values(exact_quantile_df, "grp", "quantile") == values(
        histogram_quantile_df, "grp", "quantile"
    )


def test_rank_by_count_matches_window_rank(skewed):
    df = skewed.dropna(subset=["amount"])
    expected_df = df.withColumn(
        "r", rank().over(Window.partitionBy("grp").orderBy(desc("amount")))
    )
    assert values(histograms.rank_by_count(df, ["grp"], "amount", "r")) == values(
        expected_df
    )


def test_join_dimension_allows_aqe_skew_join_between_aggregations(spark):
    fact_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id < 50000, 0, id) AS k", "id"
    )
    dimension_df = spark.range(60_000).groupBy(expr("id DIV 2 AS k")).count()
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined_df = joins.clear_partitioning(
            joins.join_dimension(fact_df, dimension_df, ["k"], "left"), ["k"]
        )
        aggregated_df = joined_df.groupBy("k").sum("id", "count")
        assert len(aggregated_df.collect()) == 10_001
        assert "skew=true" in physical_plan(aggregated_df)


@pytest.mark.parametrize("groups", [[], [7, 8, 9]])
def test_find_missing_pairs_excludes_existing_pairs(spark, groups):
    existing = [(7, 0), (7, 0), (8, 0), (9, 0), (8, 2), (5, 1), (7, 99)]
    missing_df = joins.find_missing_pairs(
        spark.range(4).toDF("member"),
        make_df(spark, "grp bigint", [(group,) for group in groups]),
        make_df(spark, "grp bigint, member bigint", existing),
    )
    assert values(missing_df) == [
        (g, m) for g in groups for m in range(4) if (g, m) not in existing
    ]


def test_repeat_rows_across_chunk_boundaries(spark):
    expected = {"a": 1, "b": 3, "c": 4, None: 10}
    df = make_df(spark, "name string, copies bigint", list(expected.items()))
    assert (
        Counter(name for (name,) in values(joins.repeat_rows(df, "copies", chunk=3)))
        == expected
    )


def test_upsert_replaces_all_matched_rows_and_never_matches_null_keys(spark):
    target_df = make_df(
        spark, "k string, v int", [("a", 1), ("a", 2), ("b", 3), (None, 4)]
    )
    source_df = make_df(spark, "k string, v int", [("a", 9), ("c", 8), (None, 7)])
    expected = [(None, 4), (None, 7), ("a", 9), ("b", 3), ("c", 8)]
    assert values(merge.upsert(target_df, source_df, ["k"])) == expected


def test_update_matched_overwrites_with_null_and_does_not_insert(spark):
    target_df = make_df(
        spark, "k string, v int, other int", [("a", 1, 10), ("b", 2, 20)]
    )
    updates_df = make_df(spark, "k string, v int", [("a", None), ("new", 5)])
    assert values(merge.update_matched(target_df, updates_df, ["k"])) == [
        ("a", None, 10),
        ("b", 2, 20),
    ]
    assert (
        merge.update_matched(target_df, updates_df, ["k"], keep_unmatched=False).count()
        == 1
    )


@pytest.mark.parametrize(
    "keys, passes", [([], True), ([1, 2], True), ([1, None], False), ([1, 1], False)]
)
def test_profile_key_requires_non_null_unique_keys(spark, keys, passes):
    df = make_df(spark, "k int", [(key,) for key in keys])
    assert values(checks.profile_key(df, ["k"]), "row_count", "passed") == [
        (len(keys), passes)
    ]


def test_field_checks_count_code_points_and_treat_empty_string_as_non_null(spark):
    df = make_df(spark, "code string", [("😀😀",), ("ab ",), ("",), (None,)])
    violations_df = checks.count_field_violations(
        df, [Field("code", required=True, max_length=2), Field("absent")]
    )
    assert values(violations_df, "rule_name", "violations") == [
        ("MAX_LENGTH", 1),
        ("NOT_NULL", 1),
    ]


def test_stratified_sample_has_exact_sizes_and_is_deterministic_per_seed(skewed):
    def draw_sample(df, seed):
        return values(
            sampling.stratified_sample(df, "grp", "id", 20, seed), "grp", "id"
        )

    group_sizes = Counter(
        group for (group,) in values(skewed, "grp") if group is not None
    )
    sample = draw_sample(skewed, 1)
    assert Counter(group for group, _ in sample) == {
        g: math.ceil(n / 20) for g, n in group_sizes.items()
    }
    assert draw_sample(skewed.repartition(5), 1) == sample
    assert draw_sample(skewed, 2) != sample


def test_heavy_hitters_stay_within_error_bounds_when_sketch_overflows(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN '' WHEN id % 3 = 1 THEN NULL WHEN id % 48 = 2 THEN 'warm' "
    key_expr += "WHEN id % 120 = 5 THEN 'cool' ELSE string(id) END AS key"
    df = spark.range(120_000, numPartitions=6).selectExpr(key_expr)
    actual = dict(
        values(
            sketches.find_heavy_hitters(df, ["key"], 0.02), "key_value", "rows_estimate"
        )
    )
    assert actual == pytest.approx({"": 40_000, "warm": 2_500}, abs=600)
    assert (
        values(sketches.find_heavy_hitters(df.filter("key = 'none'"), ["key"], 0.02))
        == []
    )


def test_approx_distinct_total_does_not_double_count_across_groups(spark):
    df = spark.range(200_000).selectExpr(
        "id DIV 100000 AS half", "string(id % 70000) AS value"
    )
    estimates_df = sketches.approx_distinct_subtotals(df, ["half"], "value")
    assert [count for (count,) in values(estimates_df, "estimate")] == pytest.approx(
        [70_000] * 3, rel=0.03
    )

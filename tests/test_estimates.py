"""Tests that approximate aggregates and samples stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from recallyard.plans import audits, campaigns, repairs
from tests.support import connect_duckdb, run_reference_query, values


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else str(data_root / request.param)


def test_campaign_reach_is_within_five_percent(spark, data_dir):
    connection = connect_duckdb(data_dir)
    connection.register("exports", run_reference_query(connection, "checked_exports"))
    exact = connection.execute("""
        SELECT campaign_id, date_trunc('month', enrolled)::DATE AS month,
            count(*), count(DISTINCT vehicle_id)
        FROM exports
        WHERE campaign_id IS NOT NULL AND vehicle_id IS NOT NULL AND enrolled IS NOT NULL
        GROUP BY ROLLUP (campaign_id, month)
        ORDER BY campaign_id NULLS FIRST, month NULLS FIRST
        """).fetchall()
    reach_df = campaigns.approx_campaign_reach(spark, data_dir)
    actual = values(
        reach_df,
        "campaign_id",
        "month_start",
        "row_count",
        "vehicles_estimate",
        "detail_level",
    )
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=2
    )
    assert all(level == 2 - group[:2].count(None) for *group, level in actual)


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    groups = {}
    for order in run_reference_query(
        connect_duckdb(data_dir), "completed_orders"
    ).to_pylist():
        end = order["repair_end_date"]
        order["calendar_days"] = end and (end - order["repair_start_date"]).days
        for measure in ("parts_cost", "labour_hours", "calendar_days"):
            if order["campaign_id"] is not None and order[measure] is not None:
                groups.setdefault((order["campaign_id"], measure), []).append(
                    float(order[measure])
                )

    actual = values(repairs.approx_repair_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(group)) for key, group in groups.items()
    )
    for campaign, measure, count, *estimates in actual:
        sorted_values = sorted(groups[campaign, measure])
        tolerance = 0.01 * count + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(sorted_values, estimate) + 1
            max_rank = bisect_right(sorted_values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_heavy_hitters_include_all_frequent_keys_and_no_rare_keys(spark, data_dir):
    connection = connect_duckdb(data_dir)
    ((total,),) = connection.execute("SELECT count(*) FROM repair_feed").fetchall()
    cursor = connection.execute(
        "SELECT name, value, count(*) "
        "FROM (UNPIVOT repair_feed ON dealer_id, campaign_id, vehicle_id) GROUP BY ALL"
    )
    exact_counts = {
        (column, value): count for column, value, count in cursor.fetchall()
    }

    actual = values(audits.approx_heavy_feed_keys(spark, data_dir))
    heavy_hitters = {
        key for key, count in exact_counts.items() if count >= 0.002 * total
    }
    assert heavy_hitters <= {row[:2] for row in actual}
    for column, value, estimate, total_rows in actual:
        assert total_rows == total and exact_counts[column, value] >= 0.001 * total
        assert abs(estimate - exact_counts[column, value]) <= 0.001 * total


def test_audit_sample_draws_five_percent_uniformly_per_dealer(spark, data_dir):
    orders = (
        run_reference_query(connect_duckdb(data_dir), "completed_orders")
        .to_pandas()
        .dropna(subset="dealer_id")
    )
    by_dealer = orders.sort_values("repair_order_id").groupby("dealer_id")
    orders["position"] = by_dealer.cumcount() + 0.5
    sizes = by_dealer.size().to_dict()

    sample = repairs.repair_audit_sample(spark, data_dir).toPandas()
    matched = sample.merge(
        orders, on=["repair_order_id", "dealer_id"], validate="one_to_one"
    )
    weights = matched.groupby("dealer_id")["sample_weight"]
    assert len(matched) == len(sample)
    assert weights.size().to_dict() == {
        dealer: math.ceil(n / 20) for dealer, n in sizes.items()
    }
    assert weights.sum().to_dict() == pytest.approx(sizes)
    four_standard_errors = 4 / math.sqrt(12 * len(matched))
    mean_position = (matched["position"] / matched["dealer_repairs"]).mean()
    assert mean_position == pytest.approx(0.5, abs=four_standard_errors)

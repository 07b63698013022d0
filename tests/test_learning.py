"""Tests that the models beat baselines on holdout data, avoid leakage and handle edge cases."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, date_add, expr, lit, when

from recallyard.learning import forecast, segments
from recallyard.learning import predictions as models
from recallyard.models.repairs import get_valid_changes
from recallyard.plans import predictions
from recallyard.plans.extracts import Extracts
from recallyard.schemas import REPAIR_FEED
from recallyard.sources.scratch import materialize
from tests.stock import change
from tests.support import day, connect_duckdb, run_reference_query, make_df, values

CUTOFF = day("2025-01-01")
MONDAY = day("2025-06-02")
# A Monday that leaves plenty of edge-case rows on both sides of the train/test split.
EDGE_CASE_CUTOFF = day("2024-04-01")


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def read_orders(data_dir):
    orders = run_reference_query(
        connect_duckdb(data_dir), "repair_latest_state"
    ).to_pandas(date_as_object=False)
    orders["days"] = (orders["repair_end_date"] - orders["repair_start_date"]).dt.days
    orders["start"] = orders["repair_start_date"].dt.date
    return orders


def area_under_roc(scores, labels):
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def get_evaluation_rows(result, eligible_orders):
    """Assert all holdout orders are present; return rows for campaigns with 20+ training orders."""
    holdout_orders = eligible_orders[eligible_orders["start"] >= CUTOFF]
    assert sorted(result["repair_order_id"]) == sorted(
        holdout_orders["repair_order_id"]
    )
    train_counts = eligible_orders[eligible_orders["start"] < CUTOFF][
        "campaign_id"
    ].value_counts()
    return result[result["campaign_id"].map(train_counts) >= 20]


def test_qc_failure_risk_meets_auc_threshold(spark, data_dir):
    eligible_orders = (
        read_orders(data_dir)
        .query("repair_status == 'COMPLETED'")
        .dropna(subset="qc_pass_flag")
    )
    result = get_evaluation_rows(
        predictions.qc_failure_risk(spark, data_dir).toPandas(), eligible_orders
    )
    assert (
        len(result) >= 300 and area_under_roc(result["risk"], result["failed"]) >= 0.62
    )


def test_duration_model_beats_median_baseline(spark, data_dir):
    eligible_orders = read_orders(data_dir).query(
        "repair_status == 'COMPLETED' and days >= 0"
    )
    result = get_evaluation_rows(
        predictions.repair_duration_estimate(spark, data_dir).toPandas(),
        eligible_orders,
    )
    train_median = eligible_orders[eligible_orders["start"] < CUTOFF]["days"].median()
    mae = (result["predicted_days"] - result["actual_days"]).abs().mean()
    assert mae <= 0.85 * (train_median - result["actual_days"]).abs().mean()


def assert_uptake_labels_correct(result, data_dir):
    start_dates = (
        read_orders(data_dir)
        .groupby(["campaign_id", "vehicle_id"])["start"]
        .agg(set)
        .to_dict()
    )
    expected = {}
    for row in run_reference_query(
        connect_duckdb(data_dir), "enrolment_latest_state"
    ).to_pylist():
        key, enrolled_on = (row["campaign_id"], row["vehicle_id"]), row[
            "enrolment_date"
        ]
        if row["status"] != "EXCLUDED" and enrolled_on >= day("2024-10-01"):
            repair_started = any(
                0 <= (start - enrolled_on).days <= 90
                for start in start_dates.get(key, ())
            )
            expected[key] = repair_started if enrolled_on <= day("2025-04-01") else None
    actual = values(result, "campaign_id", "vehicle_id", "came_in")
    assert actual == [(*key, expected[key]) for key in sorted(expected)]


def test_uptake_propensity_meets_auc_threshold(spark, data_dir):
    result = predictions.repair_uptake_propensity(spark, data_dir)
    assert_uptake_labels_correct(result, data_dir)
    labelled = result.dropna().toPandas()
    assert (
        len(labelled) >= 1000
        and area_under_roc(labelled["propensity"], labelled["came_in"]) >= 0.6
    )


def test_uptake_propensity_scores_edge_case_rows(spark, odd_dir):
    result = predictions.repair_uptake_propensity(spark, odd_dir)
    assert_uptake_labels_correct(result, odd_dir)
    assert all(0 <= probability <= 1 for (probability,) in values(result, "propensity"))


def test_dealer_clusters_meet_explained_variance_threshold(spark, data_dir):
    result = (
        predictions.dealer_segments(spark, data_dir).toPandas().set_index("dealer_id")
    )
    features = result.drop(columns="segment").sort_index()
    eligible_orders = read_orders(data_dir).query(
        "repair_status == 'COMPLETED' and days >= 0"
    )
    by_dealer = eligible_orders.assign(
        passed=eligible_orders["qc_pass_flag"].eq(True)
    ).groupby("dealer_id")
    expected = by_dealer.agg(
        n=("days", "size"), rate=("passed", "mean"), days=("days", "mean")
    )
    np.testing.assert_allclose(
        features, expected.query("n >= 3").assign(n=lambda df: np.log(df["n"]))
    )

    standardized = (features - features.mean()) / features.std()
    residuals = standardized - standardized.groupby(result["segment"]).transform("mean")
    assert set(result["segment"]) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.55 * (standardized**2).sum().sum()


def test_forecast_beats_26_week_mean_baseline(spark, data_dir):
    result = predictions.repair_demand_forecast(spark, data_dir).toPandas()
    orders = read_orders(data_dir)
    orders["week_start"] = [
        start - timedelta(start.weekday()) for start in orders["start"]
    ]
    weekly_counts = orders.value_counts(["campaign_id", "week_start"]).to_dict()
    campaign_weeks = list(zip(result["campaign_id"], result["week_start"]))
    assert (
        len(set(campaign_weeks))
        == len(campaign_weeks)
        == 4 * Extracts(spark, data_dir).campaigns.count()
    )
    assert list(result["actual_starts"]) == [
        weekly_counts.get(key, 0) for key in campaign_weeks
    ]

    recent_orders = orders[
        (orders["start"] < MONDAY) & (orders["start"] >= MONDAY - timedelta(weeks=26))
    ]
    baseline = (
        result["campaign_id"].map(recent_orders["campaign_id"].value_counts()).fillna(0)
        / 26
    )
    total_abs_error = (result["forecast_starts"] - result["actual_starts"]).abs().sum()
    assert total_abs_error <= 0.9 * (baseline - result["actual_starts"]).abs().sum()


@pytest.fixture(scope="module")
def odd_orders(spark, odd_dir):
    return materialize(Extracts(spark, odd_dir).orders)


@pytest.fixture(params=["risk", "duration", "forecast"])
def estimates(request, spark, odd_dir):
    """Return a function that maps orders to a model's predictions in a deterministic order."""
    campaigns = Extracts(spark, odd_dir).campaigns
    predict = {
        "risk": lambda orders: models.predict_quality_check_risk(
            orders, EDGE_CASE_CUTOFF
        ),
        "duration": lambda orders: models.predict_repair_duration(
            orders, EDGE_CASE_CUTOFF
        ),
        "forecast": lambda orders: forecast.forecast_weekly_demand(
            campaigns, orders, EDGE_CASE_CUTOFF
        ),
    }[request.param]
    return lambda orders: [row[-1] for row in values(predict(orders))]


def test_outcomes_after_cutoff_do_not_leak_into_predictions(odd_orders, estimates):
    is_holdout = col("repair_start_date") >= EDGE_CASE_CUTOFF
    delay_days = when(
        is_holdout & expr("repair_end_date >= repair_start_date"), 50
    ).otherwise(0)
    perturbed_orders = odd_orders.withColumns(
        {
            "qc_pass_flag": col("qc_pass_flag") != is_holdout,
            "repair_end_date": date_add("repair_end_date", delay_days),
        }
    ).unionByName(odd_orders.where(is_holdout).withColumn("repair_status", lit("OPEN")))
    expected = estimates(odd_orders)
    assert len(set(expected)) > 1 and all(0 <= value < np.inf for value in expected)
    assert estimates(perturbed_orders) == pytest.approx(expected, rel=1e-4)


def test_model_returns_predictions_without_training_data(odd_orders, estimates):
    actual = estimates(odd_orders.where(col("repair_start_date") >= EDGE_CASE_CUTOFF))
    assert actual and all(0 <= value < np.inf for value in actual)


@pytest.mark.parametrize("volumes", [[], [3], [3, 3], [3, 9, 3], [3, 4, 5, 5]])
def test_small_input_gets_one_cluster_per_distinct_feature_vector(spark, volumes):
    changes = [
        change(f"R{dealer}-{number}", "2024-03-05", dealer_id=f"D{dealer}")
        for dealer, volume in enumerate(volumes)
        for number in range(volume)
    ]
    result = segments.cluster_dealers(
        get_valid_changes(make_df(spark, REPAIR_FEED.ddl, changes))
    )
    assignments = values(result, "log_volume", "segment")
    assert len(assignments) == len(volumes)
    assert (
        len(set(assignments))
        == len({segment for _, segment in assignments})
        == len(set(volumes))
    )

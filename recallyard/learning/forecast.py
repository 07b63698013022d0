"""Weekly repair demand forecasting per campaign.

A single autoregressive model is pooled across campaigns because each has too little history alone.
Weekly repair starts are a weighted sum of lagged values, with separate coefficients per horizon.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    date_add,
    expr,
    floor,
    greatest,
    lit,
    posexplode,
    stddev_pop,
    when,
)

from recallyard.functions.calendar import days_between
from recallyard.models.campaigns import filter_by_campaigns
from recallyard.sources.scratch import materialize_measuring

# Lag features: mean weekly starts over these ranges of weeks before the forecast origin.
_LAG_WINDOWS = ((1, 1), (2, 2), (3, 4), (5, 8))
_RIDGE_PENALTY = 0.01


def _build_lag_features(weekly_counts: DataFrame, weeks: int) -> DataFrame:
    """Build a row per campaign, `origin` week and horizon (`ahead`) where the window has data."""
    max_lag = max(end_lag for _, end_lag in _LAG_WINDOWS)
    offset = col("week") - col("origin")

    def sum_starts(first: int, last: int) -> Column:
        return F.sum(when(offset.between(first, last), col("count")).otherwise(0))

    lag_means = [
        sum_starts(-end_lag, -start_lag) / (end_lag - start_lag + 1)
        for start_lag, end_lag in _LAG_WINDOWS
    ]
    targets = [sum_starts(horizon, horizon) for horizon in range(weeks)]
    windows = (
        weekly_counts.selectExpr(
            "*", f"explode(sequence(week - {weeks - 1}, week + {max_lag})) AS origin"
        )
        .filter("origin <= 0")
        .groupBy("campaign_id", "origin")
        .agg(array(*lag_means).alias("past"), array(*targets).alias("coming"))
    )
    features = [
        when(col("ahead") == horizon, col("past")[index]).otherwise(0.0)
        for horizon in range(weeks)
        for index in range(len(_LAG_WINDOWS))
    ]
    return windows.select("*", posexplode("coming").alias("ahead", "label")).select(
        "campaign_id",
        "origin",
        "ahead",
        "label",
        array(*features).alias("inputs"),
        array_max("past").alias("level"),
    )


def forecast_weekly_demand(
    campaigns: DataFrame, orders: DataFrame, first_monday: date, weeks: int = 4
) -> DataFrame:
    """Return forecast and actual repair starts per campaign and week, training on earlier weeks."""
    week = floor(days_between(lit(first_monday), "repair_start_date") / 7).alias("week")
    weekly_counts = (
        filter_by_campaigns(orders, campaigns).groupBy("campaign_id", week).count()
    )
    zero_counts = campaigns.selectExpr("campaign_id", "0L AS week", "0L AS count")

    is_training = expr("origin + ahead < 0 AND level > 0")
    examples, stats = materialize_measuring(
        _build_lag_features(weekly_counts.unionByName(zero_counts), weeks),
        spread=stddev_pop(when(is_training, col("label"))),
    )
    # Variance grows with the count, so down-weight high-volume weeks.
    examples = examples.withColumns(
        {"features": array_to_vector(col("inputs")), "weight": 1 / (1 + col("level"))}
    )
    forecast = examples.filter("origin = 0")
    if stats["spread"]:
        regression = LinearRegression(
            fitIntercept=False, regParam=_RIDGE_PENALTY, weightCol="weight"
        )
        forecast = regression.fit(examples.filter(is_training)).transform(forecast)
    else:
        forecast = forecast.withColumn("prediction", col("level"))
    return forecast.select(
        "campaign_id",
        date_add(lit(first_monday), col("ahead") * 7).alias("week_start"),
        col("label").alias("actual_starts"),
        greatest("prediction", lit(0.0)).alias("forecast_starts"),
    )

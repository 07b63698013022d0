"""Dealer segmentation with k-means clustering."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, lit, log, stddev_pop

from recallyard.models.repairs import days_taken, is_completed, is_passed
from recallyard.session import run_concurrently
from recallyard.sources.scratch import materialize_measuring

# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def cluster_dealers(
    orders: DataFrame, num_segments: int = 5, min_repairs: int = 3
) -> DataFrame:
    """Cluster dealers with at least `min_repairs` completed repairs by volume, quality and speed."""
    features = {
        "log_volume": log(count("*")),
        "pass_rate": count_if(is_passed()) / count("*"),
        "mean_days": avg(days_taken()),
    }
    profiles = (
        orders.filter(
            is_completed() & col("dealer_id").isNotNull() & (days_taken() >= 0)
        )
        .groupBy("dealer_id")
        .agg(
            count("*").alias("repairs"),
            *[expr.alias(name) for name, expr in features.items()],
        )
        .filter(col("repairs") >= min_repairs)
        .drop("repairs")
    )
    profiles, stats = materialize_measuring(
        profiles,
        **{f"mean_{name}": avg(name) for name in features},
        **{f"spread_{name}": stddev_pop(name) for name in features},
    )
    standardised = [
        (col(name) - stats[f"mean_{name}"]) / stats[f"spread_{name}"]
        for name in features
        if stats[f"spread_{name}"]
    ]
    if not standardised:
        return profiles.withColumn("segment", lit(0).cast("bigint"))
    points = profiles.withColumn("features", array_to_vector(array(*standardised)))

    def fit(seed: int) -> KMeansModel:
        # The default block solver fails if there are fewer distinct points than segments.
        return KMeans(k=num_segments, seed=seed, tol=0.01, solver="row").fit(points)

    models = run_concurrently(
        orders.sparkSession, *[partial(fit, seed) for seed in _SEEDS]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).selectExpr(
        *profiles.columns, "bigint(prediction) AS segment"
    )

"""Linear models over categorical and numeric features that handle null and unseen values.

Feature hashing gives each category, such as a dealer id, its own coefficient without collecting a
vocabulary. A ridge penalty shrinks the coefficients of rare categories towards zero. Null and
unseen values contribute nothing, so they fall back to the average prediction.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop, when

from recallyard.sources.scratch import materialize_measuring, scratch_path

# Fixed number of hash buckets. Collisions are rare with eight buckets per distinct id.
HASH_WIDTH = 1 << 15

_SOLVER_PARAMS = {"standardization": False, "maxIter": 40, "tol": 1e-3}


@dataclass(frozen=True)
class _TrainTestSplit:
    training: DataFrame
    remaining: DataFrame
    count: int
    mean: float | None
    spread: float | None


def _prepare_train_test_split(
    df: DataFrame,
    features: Sequence[str],
    label: Column,
    is_training: Column,
    hash_width: int,
) -> _TrainTestSplit:
    training_label = when(is_training, label.cast("double"))
    labelled, stats = materialize_measuring(
        df.withColumns({"_training": is_training, "label": training_label}),
        count=F.count("label"),
        mean=avg("label"),
        spread=stddev_pop("label"),
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=hash_width
    )
    hashed = hasher.transform(labelled)
    return _TrainTestSplit(
        hashed.filter("label IS NOT NULL"),
        hashed.filter("NOT _training"),
        stats["count"],
        stats["mean"],
        stats["spread"],
    )


def predict_probability(
    df: DataFrame,
    features: Sequence[str],
    label: Column,
    is_training: Column,
    ridge: float = 4.0,
    hash_width: int = HASH_WIDTH,
) -> DataFrame:
    """Fit a logistic regression on the training rows and return the rest with a `prediction`.

    `ridge` is the inverse of the prior variance of the coefficients.
    """
    split = _prepare_train_test_split(df, features, label, is_training, hash_width)
    if not split.spread:
        base_rate = 0.5 if split.mean is None else split.mean
        return split.remaining.select(*df.columns, lit(base_rate).alias("prediction"))
    model = LogisticRegression(regParam=ridge / split.count, **_SOLVER_PARAMS).fit(
        split.training
    )
    # A newly fitted model references the session through its training summary, and a session with
    # observed metrics cannot be serialised to executors. Saving and reloading drops the summary.
    path = scratch_path(df.sparkSession, "model")
    model.save(path)
    model = LogisticRegressionModel.load(path)
    probability = vector_to_array(col("probability"))[1].alias("prediction")
    return model.transform(split.remaining).select(*df.columns, probability)


def predict_amount(
    df: DataFrame,
    features: Sequence[str],
    label: Column,
    is_training: Column,
    ridge: float = 2.0,
    hash_width: int = HASH_WIDTH,
) -> DataFrame:
    """Fit a ridge regression on the training rows and return the rest with a `prediction`.

    The coefficient of an id seen `ridge` times is shrunk to half its unregularised value.
    """
    split = _prepare_train_test_split(df, features, label, is_training, hash_width)
    if not split.spread:
        baseline = split.mean or 0.0
        return split.remaining.select(*df.columns, lit(baseline).alias("prediction"))
    # MLlib divides the penalty by the label's standard deviation.
    penalty = ridge * split.spread / split.count
    model = LinearRegression(regParam=penalty, solver="l-bfgs", **_SOLVER_PARAMS).fit(
        split.training
    )
    return model.transform(split.remaining).select(*df.columns, "prediction")

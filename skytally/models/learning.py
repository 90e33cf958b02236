"""Regularised linear models over categorical and numeric features.

Examples with identical features are aggregated into one weighted row before training. The optimum
is unchanged, but the optimiser iterates over the aggregated rows, whose count levels off as the
data grows. Feature hashing avoids collecting a vocabulary, and unseen categories contribute
nothing to a prediction.
"""

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.errors import ConvergenceError
from skytally.sources.scratch import materialize, scratch_folder

NUM_HASHED_FEATURES = 2**16
TOLERANCE = 1e-5

# Training stops at the convergence tolerance and fails if it hits this iteration limit first.
MAX_ITERATIONS_SETTING = "spark.skytally.maxFitIterations"
DEFAULT_MAX_ITERATIONS = 2_000


def cyclical_month_features(date_col: str) -> dict[str, Column]:
    """Encode the month as sine and cosine, so unseen months interpolate between adjacent ones."""
    angle = F.month(date_col) * (2 * math.pi / 12)
    return {"season_sin": F.sin(angle), "season_cos": F.cos(angle)}


def with_probability(
    df: DataFrame,
    examples: DataFrame,
    label: str,
    features: Sequence[str],
    penalty: float,
) -> DataFrame:
    """Fit a logistic regression on `examples` and add the boolean label's `probability` to `df`.

    `penalty` is the precision of a normal prior on each coefficient, so its effect shrinks as the
    training set grows. With no examples, the probability is 0.5.
    """
    grouped = examples.groupBy(*features, F.col(label).cast("double").alias("label"))
    train_df = materialize(grouped.agg(F.count("*").alias("weight")))
    total_weight = train_df.agg(F.sum("weight")).first()[0]
    if not total_weight:
        return df.withColumn("probability", F.lit(0.5))
    logistic = LogisticRegression(**_estimator_params(penalty / total_weight))
    model = _fit_until_converged(logistic, _hash_features(train_df, features))
    # A newly fitted model serializes its training summary and session into every scoring task,
    # which fails once the session has observed a metric. Saving and reloading it drops both.
    path = (scratch_folder(df.sparkSession) / "model").path
    model.save(path)
    scored = LogisticRegressionModel.load(path).transform(_hash_features(df, features))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def with_estimate(
    df: DataFrame,
    examples: DataFrame,
    target: Column,
    features: Sequence[str],
    penalty: float,
    weight: Column | None = None,
) -> DataFrame:
    """Fit a weighted ridge regression on `examples` and add the target's `estimate` to `df`.

    A category's coefficient is halved when the total weight of its examples equals `penalty`.
    With no examples, the estimate is 0.
    """
    weight = F.lit(1.0) if weight is None else weight
    weighted_mean = (F.sum(target * weight) / F.sum(weight)).alias("label")
    train_df = materialize(
        examples.groupBy(*features).agg(weighted_mean, F.sum(weight).alias("weight"))
    )
    total_weight, label_stddev = train_df.agg(
        F.sum("weight"), F.stddev_pop("label")
    ).first()
    if not total_weight:
        return df.withColumn("estimate", F.lit(0.0))
    # Spark divides the penalty by the labels' standard deviation.
    ridge = LinearRegression(
        solver="l-bfgs", **_estimator_params(penalty * label_stddev / total_weight)
    )
    scored = _fit_until_converged(ridge, _hash_features(train_df, features)).transform(
        _hash_features(df, features)
    )
    return scored.select(*df.columns, F.col("prediction").alias("estimate"))


def max_iterations(spark: SparkSession) -> int:
    """Return the configured iteration limit for model training."""
    return int(spark.conf.get(MAX_ITERATIONS_SETTING, str(DEFAULT_MAX_ITERATIONS)))


def require_convergence(spark: SparkSession, iterations: int) -> None:
    """Raise `ConvergenceError` if training reached the iteration limit."""
    if iterations >= max_iterations(spark):
        raise ConvergenceError(
            f"unsettled after {iterations} steps; see {MAX_ITERATIONS_SETTING}"
        )


def _fit_until_converged(estimator: Estimator, train_df: DataFrame) -> Model:
    model = estimator.setMaxIter(max_iterations(train_df.sparkSession)).fit(train_df)
    require_convergence(train_df.sparkSession, model.summary.totalIterations)
    return model


def _hash_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    hasher = FeatureHasher(inputCols=list(features), outputCol="features")
    return hasher.setNumFeatures(NUM_HASHED_FEATURES).transform(df)


def _estimator_params(reg_param: float) -> dict[str, object]:
    return {
        "weightCol": "weight",
        "regParam": reg_param,
        "standardization": False,
        "tol": TOLERANCE,
    }

"""Helpers for fitting MLlib models on plain columns, including when training data is insufficient.

Examples with the same features and label are aggregated into one weighted example before fitting, so the
solver iterates over a small table. Scoring uses column expressions and does not build feature vectors.
"""

import sys
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.workspace import materialize

Features = Sequence[Column]

_REGULARIZATION = 1e-3

LARGEST_FINITE = sys.float_info.max

# Features are counts or logarithms, so rounding them to this step has a negligible effect on the fit.
FEATURE_STEP = 1 / 16


def log_scale(amount: Column | str) -> Column:
    """Return ``ln(1 + amount)``. Infinity and NaN would fail in MLlib, so they are clamped to the max float first."""
    return F.log1p(F.least(amount, F.lit(LARGEST_FINITE)))


def with_predicted_risk(
    training_df: DataFrame,
    scoring_df: DataFrame,
    features: Features,
    label: str,
    step: float = FEATURE_STEP,
) -> DataFrame:
    """Add ``risk``: the probability of the boolean ``label``, from a logistic regression on ``features``."""
    examples = _aggregate_training_examples(
        training_df, features, label, F.lit(1), step
    )
    total, positives = (
        examples.agg(F.sum("weight"), F.sum(F.col("weight") * F.col("label")))
        .fillna(0)
        .first()
    )
    if positives in (0, total):
        return scoring_df.withColumn("risk", F.lit((positives + 1) / (total + 2)))
    model = LogisticRegression(
        weightCol="weight", regParam=_REGULARIZATION, tol=1e-5
    ).fit(examples)
    return scoring_df.withColumn(
        "risk", 1 / (1 + F.exp(-_linear_score(model, features)))
    )


def with_expected_value(
    training_df: DataFrame,
    scoring_df: DataFrame,
    features: Features,
    label: str,
    weight: Column,
    step: float = FEATURE_STEP,
) -> DataFrame:
    """Add ``expected``: a non-negative estimate of ``label``, from weighted least squares on ``features``."""
    examples = _aggregate_training_examples(training_df, features, label, weight, step)
    model = LinearRegression(
        weightCol="weight", regParam=_REGULARIZATION, solver="normal"
    ).fit(examples)
    return scoring_df.withColumn(
        "expected", F.greatest(_linear_score(model, features), F.lit(0.0))
    )


def _aggregate_training_examples(
    training_df: DataFrame, features: Features, label: str, weight: Column, step: float
) -> DataFrame:
    rounded_features = F.array(*(F.rint(feature / step) * step for feature in features))
    grouped = training_df.groupBy(
        rounded_features.alias("features"), F.col(label).cast("double").alias("label")
    )
    examples = materialize(
        grouped.agg(F.sum(weight).alias("weight")), "training-examples"
    )
    return examples.withColumn("features", array_to_vector(F.col("features")))


def _linear_score(
    model: LogisticRegressionModel | LinearRegressionModel, features: Features
) -> Column:
    terms = (
        feature * float(coef)
        for feature, coef in zip(features, model.coefficients.toArray(), strict=True)
    )
    return sum(terms, F.lit(model.intercept))

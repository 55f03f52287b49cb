"""Spark ML fitting helpers. Linear models are returned as column expressions, so scoring is a plain projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, lit

# Minimal L2 regularisation to keep the fit well defined when features are constant or collinear.
_RIDGE_PENALTY = 1e-3


def assemble_features(features: Sequence[Column | str]) -> Column:
    return array_to_vector(array(*features).cast("array<double>")).alias("features")


def fit_linear(
    train_df: DataFrame, features: Sequence[Column], label: Column, untrained: Column
) -> Column:
    """Fit a linear regression and return its prediction column, or ``untrained`` if the training set is empty."""
    if train_df.isEmpty():
        return untrained
    model = LinearRegression(regParam=_RIDGE_PENALTY).fit(
        train_df.select(assemble_features(features), label.alias("label"))
    )
    return _weighted_sum(features, model.coefficients, model.intercept)


def fit_logistic(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the positive-class probability, or 0.5 if the training set is empty."""
    if train_df.isEmpty():
        return lit(0.5)
    examples = train_df.select(
        assemble_features(features), label.cast("double").alias("label")
    )
    model = LogisticRegression(
        regParam=_RIDGE_PENALTY, tol=1e-4, family="binomial"
    ).fit(examples)
    return 1 / (1 + exp(-_weighted_sum(features, model.coefficients, model.intercept)))


def _weighted_sum(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    return sum(
        (feature * float(weight) for feature, weight in zip(features, weights)),
        lit(intercept),
    )

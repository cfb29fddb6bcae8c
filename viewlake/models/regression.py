"""Fit a generalised linear model with MLlib and apply it as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit

# A small ridge penalty keeps the fit well defined when features are constant or collinear.
_PENALTY = 1e-3
# Round coefficients to this many decimals so floating-point summation order doesn't affect scores.
_DECIMALS = 6


def fit_linear_predictor(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
    family: str,
) -> Column | None:
    """Fit a GLM and return its linear predictor as a column, or None if `examples` is empty."""
    training_df = examples.select(
        array_to_vector(array(*features)).alias("features"),
        label.cast("double").alias("label"),
        weight.cast("double").alias("weight"),
    )
    if training_df.isEmpty():
        return None
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=_PENALTY, tol=1e-3
    )
    model = estimator.fit(training_df)
    intercept, *slopes = (
        float(f"{value:.{_DECIMALS}f}")
        for value in (model.intercept, *model.coefficients)
    )
    return sum(
        (slope * feature for slope, feature in zip(slopes, features)), lit(intercept)
    )

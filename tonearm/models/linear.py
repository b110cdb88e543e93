"""Scoring with a fitted linear model."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, feature_cols: Sequence[str]
) -> Column:
    """Return the linear predictor as a column expression, avoiding a feature vector per row."""
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))

"""Logistic regression that converges in a few passes over the data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

# With fewer examples of either class, the model would overfit to noise.
MIN_EXAMPLES_PER_LABEL = 10


def fit_logistic_regression(
    train_df: DataFrame, output_col: str, reg_param: float = 0.01
) -> Callable[[DataFrame], DataFrame]:
    """Fit on ``features`` and a binary ``label``, and return a transform that adds ``output_col``.

    Iteratively reweighted least squares (IRLS) converges in a few passes, while gradient methods
    take dozens. If either class has too few examples, every row gets the smoothed positive rate.
    """
    total, positives = train_df.agg(count("*"), count_if(col("label") == 1)).first()
    if min(positives, total - positives) < MIN_EXAMPLES_PER_LABEL:
        return lambda df: df.withColumn(output_col, lit((positives + 1) / (total + 2)))
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=reg_param, tol=1e-3, predictionCol=output_col
    )
    return estimator.fit(train_df).transform

"""Least-squares regression with a convergence check."""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame

MAX_ITERATIONS = 10_000


def fit_linear_regression(df: DataFrame, **params) -> LinearRegressionModel:
    """Regress `label` on `features` without an intercept.

    Above 4096 features Spark ML uses an iterative solver. Raises `ArithmeticError` if it does not converge.
    """
    model = LinearRegression(fitIntercept=False, maxIter=MAX_ITERATIONS, **params).fit(
        df
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"{model.numFeatures} unknowns did not converge in {MAX_ITERATIONS} iterations"
        )
    return model

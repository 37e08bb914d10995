"""Distributed regression fits that return their predictions as plain column expressions."""

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, count, count_if, covar_pop, exp, lit

from claimlake.models.features import deviation

# Relative singular values of the correlation matrix below this are treated as rounding error.
_COLLINEARITY_TOLERANCE = 1e-11


def _linear_predictor(
    intercept: float, weights: Sequence[float], features: Sequence[Column]
) -> Column:
    terms = (float(weight) * feature for weight, feature in zip(weights, features))
    return sum(terms, lit(float(intercept)))


def fit_least_squares(
    df: DataFrame, features: Sequence[Column], target: Column
) -> Column:
    """Fit an ordinary least-squares regression with an intercept and return the fitted value.

    Means and covariances are computed in a single pass. Constant or collinear features are
    allowed: the weights are then not unique, but the fitted values are.
    """
    variables = [column.cast("double") for column in (*features, target)]
    means, stddevs, covariances = df.agg(
        array(*map(avg, variables)),
        array(*map(deviation, features)),
        array(*(covar_pop(a, b) for a, b in product(variables, repeat=2))),
    ).first()
    if means[-1] is None:
        return lit(None).cast("double")
    cov_matrix = np.reshape(covariances, (len(variables), -1))
    scale = np.array([1 / stddev if stddev else 0.0 for stddev in stddevs])
    corr_matrix = cov_matrix[:-1, :-1] * np.outer(scale, scale)
    solution = np.linalg.lstsq(
        corr_matrix, cov_matrix[:-1, -1] * scale, rcond=_COLLINEARITY_TOLERANCE
    )[0]
    centred = [variable - mean for variable, mean in zip(variables, means)]
    return _linear_predictor(means[-1], solution * scale, centred)


def fit_logistic(
    df: DataFrame, features: Sequence[Column], label: Column, reg_param: float = 0.001
) -> Column:
    """Fit a logistic regression and return the probability of ``label``. Features must be finite.

    If the training data lacks either class, every row gets the Laplace-smoothed positive rate.
    """
    num_rows, num_positives = df.agg(count("*"), count_if(label)).first()
    if num_positives in (0, num_rows):
        return lit((num_positives + 1) / (num_rows + 2))
    train_df = df.select(
        array_to_vector(array(*features).cast("array<double>")).alias("features"),
        label.cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=reg_param, tol=1e-5).fit(train_df)
    # Round for reproducibility: the trailing digits depend on task completion order.
    weights = np.round(model.coefficients.toArray(), 4)
    return 1 / (
        1 + exp(-_linear_predictor(round(model.intercept, 4), weights, features))
    )

"""Least squares regression in a single aggregation, for a few features and any number of rows."""

from collections.abc import Mapping
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"

# Relative cutoff below which features are treated as constant or linearly dependent.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_least_squares(
    df: DataFrame, features: Mapping[str, Column], target: Column
) -> dict[str, float]:
    """Return the coefficients by feature name, plus the ``INTERCEPT``; all 0 for empty input.

    Only means and covariances are collected to the driver. Constant or collinear features do not
    raise: one of the optimal solutions is returned, all of which give the same predictions.
    """
    columns = [column.cast("double") for column in (*features.values(), target)]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    moments = df.agg(
        F.array(*map(F.avg, columns)),
        F.array(*(F.covar_pop(columns[i], columns[j]) for i, j in pairs)),
    ).first()
    means, pair_covariances = (
        np.nan_to_num(np.array(values, dtype=float)) for values in moments
    )
    covariance = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, pair_covariances):
        covariance[i, j] = covariance[j, i] = value
    stddev = np.sqrt(np.abs(covariance.diagonal()[:-1]))
    has_variance = stddev > _COLLINEARITY_TOLERANCE * np.abs(means[:-1])
    scale = np.divide(1, stddev, out=np.zeros_like(stddev), where=has_variance)
    correlation = covariance[:-1, :-1] * np.outer(scale, scale)
    slopes = scale * (
        np.linalg.pinv(correlation, _COLLINEARITY_TOLERANCE)
        @ (scale * covariance[:-1, -1])
    )
    intercept = float(means[-1] - slopes @ means[:-1])
    return {INTERCEPT: intercept, **dict(zip(features, slopes.tolist()))}


def predict_linear(
    coefficients: Mapping[str, float], features: Mapping[str, Column]
) -> Column:
    terms = (
        coefficients[name] * feature.cast("double")
        for name, feature in features.items()
    )
    return sum(terms, F.lit(coefficients[INTERCEPT]))

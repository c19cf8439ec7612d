"""Linear regressions that are numerically stable for constant, collinear or large-offset predictors."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    lit,
    try_divide,
    var_pop,
    when,
)

from depotlens.functions.statistics import has_multiple_values, weighted_mean
from depotlens.operators.frames import (
    materialize,
    materialize_summary,
    with_scalar_columns,
)
from depotlens.operators.joins import join_lookup

# Relative cutoff below which singular values of the predictor correlation matrix are treated as rounding noise.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_weighted_regression(
    df: DataFrame, key: str, x: Column, y: Column, weight_col: str
) -> DataFrame:
    """Fit a weighted regression of y on x per key, returning the total weight, ``slope`` and ``intercept``.

    Both coefficients are null if x is constant. Values are mean-centred first to avoid catastrophic cancellation.
    """
    pairs = materialize(df.select(key, x.alias("x"), y.alias("y"), weight_col))
    means = pairs.groupBy(key).agg(
        *[weighted_mean(name, weight_col).alias(f"mean_{name}") for name in "xy"]
    )
    dx = col("x") - col("mean_x")
    dy = col("y") - col("mean_y")
    slope = try_divide(
        weighted_mean(dx * dy, weight_col), weighted_mean(dx * dx, weight_col)
    )
    return (
        join_lookup(pairs, materialize_summary(means), key)
        .groupBy(*means.columns)
        .agg(
            F.sum(weight_col).alias(weight_col),
            when(has_multiple_values(col("x")), slope).alias("slope"),
        )
        .select(
            key,
            weight_col,
            "slope",
            (col("mean_y") - col("slope") * col("mean_x")).alias("intercept"),
        )
    )


def with_least_squares_fit(
    df: DataFrame, target: str, predictors: Sequence[str]
) -> DataFrame:
    """Add the ``fitted`` values and ``r_squared`` of an ordinary least squares regression with an intercept.

    The input columns must not contain nulls. ``r_squared`` is null if the target is constant.
    """
    fitted = df.withColumn("fitted", _fitted_value(df, target, predictors))
    unexplained_ratio = try_divide(
        avg((col(target) - col("fitted")) ** 2), var_pop(target)
    )
    return with_scalar_columns(
        fitted,
        fitted.agg(
            when(has_multiple_values(col(target)), 1 - unexplained_ratio).alias(
                "r_squared"
            )
        ),
    )


def _fitted_value(df: DataFrame, target: str, predictors: Sequence[str]) -> Column:
    """Compute the moments in one aggregation, solve the normal equations and return the fitted-value expression."""
    moments = df.agg(
        avg(target).alias("level"),
        array(*[avg(name) for name in predictors]).alias("means"),
        array(*[has_multiple_values(col(name)) for name in predictors]).alias(
            "varying"
        ),
        array(*[covar_pop(name, target) for name in predictors]).alias("with_target"),
        array(
            *[
                array(*[covar_pop(*sorted((a, b))) for b in predictors])
                for a in predictors
            ]
        ).alias("among"),
    ).first()
    fitted = lit(moments.level).cast("double")
    varying_indices = [
        index for index, is_varying in enumerate(moments.varying) if is_varying
    ]
    if not varying_indices:
        return fitted
    covariance = np.array(moments.among)[np.ix_(varying_indices, varying_indices)]
    stddev = np.sqrt(covariance.diagonal())
    inverse = np.linalg.pinv(
        covariance / np.outer(stddev, stddev), _COLLINEARITY_TOLERANCE, hermitian=True
    )
    slopes = (
        inverse @ (np.array(moments.with_target)[varying_indices] / stddev) / stddev
    )
    for index, slope in zip(varying_indices, slopes.tolist(), strict=True):
        fitted += slope * (col(predictors[index]) - moments.means[index])
    return fitted

"""Aggregate expressions that return null, rather than NaN or an error, when a statistic is undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from depotlens.functions.numbers import clamp


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def weighted_mean(value: Column | str, weight_col: str) -> Column:
    """Return the mean of a column, weighted by ``weight_col``."""
    value = col(value) if isinstance(value, str) else value
    return try_divide(F.sum(value * col(weight_col)), F.sum(weight_col))


def weighted_share(condition: Column, weight_col: str) -> Column:
    """Return the weighted fraction of rows that match the condition."""
    return try_divide(total(when(condition, col(weight_col))), F.sum(weight_col))


def has_multiple_values(value: Column) -> Column:
    """Check for at least two distinct values. Variance is unreliable here because of floating-point error."""
    return F.min(value) < F.max(value)


def pearson(x: Column, y: Column) -> Column:
    """Return Pearson's r over non-null pairs, or null if there are fewer than two or either column is constant."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_multiple_values(x) & has_multiple_values(y), clamp(r, -1.0, 1.0))


def count_slope(index: Column, count: Column) -> Column:
    """Return the least-squares slope of integer counts at consecutive zero-based indices.

    The numerator uses integer arithmetic, so the sign is exact and a flat trend returns exactly 0.
    """
    n = F.count(count)
    numerator = 2 * F.sum(index * count) - (n - 1) * F.sum(count)
    return try_divide(6.0 * numerator, n * (n * n - 1))


def trend_label(slope: Column) -> Column:
    """Label a slope 'increasing', 'decreasing' or 'stable' based on its sign, preserving nulls."""
    return (
        when(slope > 0, "increasing")
        .when(slope < 0, "decreasing")
        .when(slope == 0, "stable")
    )

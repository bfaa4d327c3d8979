"""Aggregate expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    lit,
    max_by,
    min_by,
    sqrt,
    try_divide,
    var_pop,
    when,
)


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def earliest(value: Column | str, where: Column | None = None) -> Column:
    """Return the value, even if null, from the earliest row by ``ts`` that matches ``where``."""
    return min_by(value, _ts_when(where))


def latest(value: Column | str, where: Column | None = None) -> Column:
    """Return the value, even if null, from the latest row by ``ts`` that matches ``where``."""
    return max_by(value, _ts_when(where))


def beta_and_correlation(
    x: str, y: str, min_pairs: int, over: Callable[[Column], Column] = lambda agg: agg
) -> tuple[Column, Column]:
    """Return the regression slope of ``y`` on ``x`` and their Pearson correlation.

    Both are null with fewer than ``min_pairs`` rows or a constant ``x``. The correlation is also
    null with a constant ``y``. On each input row, ``x`` and ``y`` must be both null or both
    non-null. Use ``over`` to evaluate the aggregates over a window.
    """
    covariance = over(covar_pop(x, y))
    x_variance = over(var_pop(x))
    y_variance = over(var_pop(y))
    x_varies, y_varies = (over(F.min(name)) < over(F.max(name)) for name in (x, y))
    has_slope = (over(count(x)) >= min_pairs) & x_varies
    beta = try_divide(covariance, x_variance)
    correlation = try_divide(covariance, sqrt(x_variance * y_variance))
    return when(has_slope, beta), when(has_slope & y_varies, correlation)


def _ts_when(where: Column | None) -> Column:
    return col("ts") if where is None else when(where, col("ts"))

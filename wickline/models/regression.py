"""Per-series least-squares regression, solved from moments that support partial aggregation."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    isnotnull,
    lead,
    least,
    try_divide,
    when,
)

from wickline.operators.averages import DEFAULT_INTERVAL
from wickline.operators.macd import with_macd
from wickline.operators.prepare import filter_priced_bars
from wickline.plans.timeline import SERIES_TIMELINE, WindowColumns, add_window_columns

# The fit is null if a variable is nearly constant or the two predictors are nearly collinear.
MIN_DEVIATION = 1e-6
MAX_CORRELATION = 0.9999


def indicator_regression(
    bars: DataFrame, interval: int = DEFAULT_INTERVAL, min_examples: int = 30
) -> DataFrame:
    """Regress each series' next change in traded close on its MACD line and histogram."""
    next_change = lead("close").over(SERIES_TIMELINE.window) - col("close")
    with_target = add_window_columns(
        SERIES_TIMELINE.split(filter_priced_bars(bars)),
        WindowColumns({"y": next_change}, after=1),
    )
    variables = {"m": "macd", "h": "macd_hist", "y": "y"}
    moments = (
        with_macd(with_target, interval)
        .filter(isnotnull("y"))
        .groupBy("series")
        .agg(
            count("*").alias("n_examples"),
            *(avg(column).alias(f"mean_{name}") for name, column in variables.items()),
            *(
                covar_pop(variables[left], variables[right]).alias(left + right)
                for left, right in combinations_with_replacement(variables, 2)
            ),
        )
        .filter(col("n_examples") >= min_examples)
    )

    # Solve the normal equations by Cramer's rule from the covariances of m(acd), h(istogram) and y.
    mm, mh, my, hh, hy, yy = map(col, ("mm", "mh", "my", "hh", "hy", "yy"))
    is_well_conditioned = (least(mm, hh, yy) >= MIN_DEVIATION**2) & (
        mh * mh <= MAX_CORRELATION**2 * mm * hh
    )
    determinant = when(is_well_conditioned, mm * hh - mh * mh)
    macd_coef = (my * hh - hy * mh) / determinant
    hist_coef = (hy * mm - my * mh) / determinant
    intercept = col("mean_y") - macd_coef * col("mean_m") - hist_coef * col("mean_h")
    return moments.select(
        "series",
        "n_examples",
        intercept.alias("intercept"),
        macd_coef.alias("macd_weight"),
        hist_coef.alias("hist_weight"),
        try_divide(macd_coef * my + hist_coef * hy, yy).alias("r_squared"),
    )

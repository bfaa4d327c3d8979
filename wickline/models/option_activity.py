"""Anomaly detection for option bars relative to their chain's baseline.

Within a chain, options near the money trade and move far more than the others, so a fixed threshold
would always flag the same few strikes. Instead, a simple regression per chain and measure estimates
a bar's expected value from its option's own recent bars, along with the residual standard
deviation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    expr,
    greatest,
    lag,
    least,
    lit,
    log,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from wickline.operators.derivatives import CHAIN, get_chain_options
from wickline.operators.prepare import (
    option_bars,
    join_instruments,
    with_smoothed_close,
)
from wickline.plans.joins import join_lookup
from wickline.plans.ranking import add_count_before
from wickline.plans.scratch import materialize
from wickline.plans.timeline import SERIES_TIMELINE, WindowColumns, add_window_columns
from wickline.schemas import BAR_KEY, SIZE_COLUMNS

MEASURES = ("volume", "open_interest", "price")

# Cap on the ratio of a bar to its recent level, which can be zero after a period of inactivity.
MAX_SPIKE_RATIO = 100.0
# Floor that keeps ordinary bars in a low-variance chain from getting unbounded z-scores.
MIN_RESIDUAL_STDDEV = 0.25


def compute_activity_metrics(
    bars: DataFrame,
    instruments: DataFrame,
    lookback_bars: int = 12,
    max_surge: float = MAX_SPIKE_RATIO,
) -> DataFrame:
    """Compute ``<measure>_now`` and ``<measure>_recent`` per listed option bar for ``MEASURES``.

    The measures are volume and the absolute changes in open interest and smoothed close. Both
    columns are on a log scale, and are null if the measure is zero, missing or has no history.
    """
    price = when(col("ha_close") > 0, col("ha_close"))
    volume, open_interest = (when(col(name) >= 0, col(name)) for name in SIZE_COLUMNS)
    changes = {
        "oi_change": open_interest - lag(open_interest).over(SERIES_TIMELINE.window),
        "price_change": price - lag(price).over(SERIES_TIMELINE.window),
    }
    log_levels = {}
    for measure, magnitude in zip(MEASURES, [volume, *map(F.abs, changes.values())]):
        trailing_mean = avg(magnitude).over(
            SERIES_TIMELINE.window.rowsBetween(-lookback_bars, -1)
        )
        is_valid = (magnitude > 0) & trailing_mean.isNotNull()
        log_levels[f"{measure}_now"] = when(is_valid, log(magnitude))
        log_levels[f"{measure}_recent"] = when(
            is_valid, log(trailing_mean + magnitude / max_surge)
        )

    window_columns = WindowColumns({**changes, **log_levels}, before=lookback_bars + 1)
    metrics = add_window_columns(with_smoothed_close(option_bars(bars)), window_columns)
    with_chain = join_instruments(metrics, get_chain_options(instruments), *CHAIN)
    return with_chain.select(*CHAIN, *BAR_KEY, *SIZE_COLUMNS, *window_columns.columns)


def fit_chain_baselines(
    metrics: DataFrame, min_residual_stddev: float = MIN_RESIDUAL_STDDEV
) -> DataFrame:
    """Regress ``<measure>_now`` on ``<measure>_recent`` for each chain and measure.

    Returns each fit's ``slope``, ``intercept`` and ``scatter`` (residual standard deviation).
    """
    aggregates = []
    for measure in MEASURES:
        x, y = f"{measure}_recent", f"{measure}_now"
        covariance = covar_pop(x, y)
        slope = greatest(least(try_divide(covariance, var_pop(x)), lit(1.0)), lit(0.0))
        residual_variance = (
            var_pop(y) - 2 * slope * covariance + slope * slope * var_pop(x)
        )
        aggregates += [
            slope.alias(f"{measure}_slope"),
            (avg(y) - slope * avg(x)).alias(f"{measure}_intercept"),
            sqrt(greatest(residual_variance, lit(min_residual_stddev**2))).alias(
                f"{measure}_scatter"
            ),
        ]
    return metrics.groupBy(*CHAIN).agg(*aggregates)


def unusual_option_activity(
    bars: DataFrame,
    instruments: DataFrame,
    max_surge: float = MAX_SPIKE_RATIO,
    min_residual_stddev: float = MIN_RESIDUAL_STDDEV,
) -> DataFrame:
    """Return bars above their chain's baseline, with ``place`` 1 for each chain's top ``score``.

    ``<measure>_excess`` is the z-score of the measure's residual, floored at 0. The score is the
    Euclidean norm of the three z-scores, and ``main_cause`` names the largest.
    """
    metrics = materialize(
        compute_activity_metrics(bars, instruments, max_surge=max_surge)
    )
    z_scores = {
        f"{m}_excess": expr(
            f"greatest(({m}_now - {m}_intercept - {m}_slope * {m}_recent) / {m}_scatter, 0D)"
        )
        for m in MEASURES
    }
    causes = (
        expr(f"struct({name}_excess AS size, '{name}' AS name)") for name in MEASURES
    )
    anomalies = (
        join_lookup(
            metrics,
            materialize(fit_chain_baselines(metrics, min_residual_stddev)),
            CHAIN,
        )
        .withColumns(z_scores)
        .withColumn("score", sqrt(sum(col(name) ** 2 for name in z_scores)))
        .filter("score > 0")
        .withColumns({"ordinariness": -col("score"), "n": lit(1)})
    )
    return (
        add_count_before(anomalies, ["ordinariness", *BAR_KEY], CHAIN)
        .withColumn("place", col("n_before") + 1)
        .select(
            *CHAIN,
            "place",
            *BAR_KEY,
            "score",
            greatest(*causes)["name"].alias("main_cause"),
            *z_scores,
            *SIZE_COLUMNS,
            "oi_change",
            "price_change",
        )
    )

"""Per-series detection of calm and stressed regimes from daily volatility."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    greatest,
    isnotnull,
    last,
    lit,
    log,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from wickline.functions.aggregates import earliest, latest, sum_or_zero
from wickline.functions.hidden_states import fit_two_state_hmm
from wickline.operators.prepare import with_smoothed_close, with_trade_date
from wickline.operators.rollups import daily_window

# Number of series fitted in one vectorized batch.
_FIT_BATCH_SIZE = 256
# Approximate maximum log-volatility gap between states due to sampling noise, at one return a day.
_NOISE_CONTRAST = 2.2


def daily_volatility(bars: DataFrame) -> DataFrame:
    """Estimate ``volatility`` per series and trade date from that day's ``n_moves`` log returns.

    The first return is measured from the series' previous price, however old. The estimate uses the
    mean absolute return, which is more robust to bad prints than squared returns, and is null on a
    day without returns.
    """
    log_price = when(col("ha_close") > 0, log("ha_close"))
    intraday_window = Window.partitionBy("trade_date", "series").orderBy("ts")
    prev_log_price = last(log_price, ignorenulls=True).over(
        intraday_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_days_window = daily_window().rowsBetween(Window.unboundedPreceding, -1)
    overnight_gap = F.abs(
        col("first") - last("last", ignorenulls=True).over(prior_days_window)
    )
    mean_abs_return = try_divide(col("moved") + coalesce("gap", lit(0.0)), "n_moves")
    return (
        with_trade_date(with_smoothed_close(bars))
        .withColumn("move", F.abs(log_price - prev_log_price))
        .groupBy("series", "trade_date")
        .agg(
            sum_or_zero("move").alias("moved"),
            count("move").alias("n_moves"),
            earliest(log_price, where=log_price.isNotNull()).alias("first"),
            latest(log_price, where=log_price.isNotNull()).alias("last"),
        )
        .withColumn("gap", overnight_gap)
        .withColumn("n_moves", col("n_moves") + isnotnull("gap").cast("long"))
        .withColumn(
            "volatility", mean_abs_return * sqrt(col("n_moves") * (math.pi / 2))
        )
        .select("series", "trade_date", "n_moves", "volatility")
    )


def volatility_regimes(
    bars: DataFrame,
    min_volatility_ratio: float = 1.25,
    min_days: int = 2,
    clip_quantiles: tuple[float, float] = (0.05, 0.98),
) -> DataFrame:
    """Label every day of every series ``'calm'``, ``'stressed'`` or ``'unknown'``.

    A two-state hidden Markov model is fitted to each series' log volatility, so regimes persist and
    days without an observation are inferred from adjacent days. Volatilities are winsorized at the
    series' ``clip_quantiles`` so that flat days or bad prints do not form their own state.

    A series is calm throughout if the ratio of its two state volatilities is below
    ``min_volatility_ratio``, or within the sampling noise of having few returns per day. A series
    with fewer than ``min_days`` observations is unknown and has a null ``p_stressed``. The labels
    use the full history, so they are for evaluating indicators in hindsight, not for trading.
    """

    def fit_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sorted_by_length = batch.iloc[np.argsort(batch["volatility"].map(len))]
            for start in range(0, len(batch), _FIT_BATCH_SIZE):
                yield _fit_regime_models(
                    sorted_by_length.iloc[start : start + _FIT_BATCH_SIZE],
                    clip_quantiles,
                )

    noise_ratio = exp(avg(try_divide(lit(_NOISE_CONTRAST), "n_moves")))
    histories = (
        daily_volatility(bars)
        .groupBy("series")
        .agg(
            sort_array(collect_list(struct("trade_date", "volatility"))).alias("days"),
            count("volatility").alias("n_measured"),
            greatest(noise_ratio, lit(float(min_volatility_ratio))).alias("contrast"),
        )
        .select(
            "series", "days.trade_date", "days.volatility", "n_measured", "contrast"
        )
    )
    fitted = histories.mapInPandas(
        fit_partition,
        "series string, trade_date array<date>, volatility array<double>, n_measured long,"
        " contrast double, p_high array<double>, calm_volatility double,"
        " stressed_volatility double",
    )
    has_two_regimes = col("stressed_volatility") >= col("contrast") * col(
        "calm_volatility"
    )
    p_stressed = when(
        col("n_measured") >= min_days,
        when(has_two_regimes, col("p_high")).otherwise(0.0),
    )
    regime = (
        when(p_stressed > 0.5, "stressed")
        .when(p_stressed >= 0, "calm")
        .otherwise("unknown")
    )
    return (
        fitted.withColumn(
            "day", explode(arrays_zip("trade_date", "volatility", "p_high"))
        )
        .withColumn("p_high", col("day.p_high"))
        .select(
            "series",
            "day.trade_date",
            "day.volatility",
            "calm_volatility",
            "stressed_volatility",
            p_stressed.alias("p_stressed"),
            regime.alias("regime"),
        )
    )


def _fit_regime_models(
    histories: pd.DataFrame, clip_quantiles: tuple[float, float]
) -> pd.DataFrame:
    lengths = histories["volatility"].map(len).to_numpy()
    log_volatility = np.full((len(histories), lengths.max()), np.nan)
    has_volatility = np.zeros(len(histories), dtype=bool)
    for row, volatility in enumerate(histories["volatility"]):
        positive_values = volatility[volatility > 0]
        has_volatility[row] = len(positive_values) > 0
        bounds = (
            np.quantile(positive_values, clip_quantiles)
            if len(positive_values)
            else None
        )
        log_volatility[row, : len(volatility)] = (
            np.log(volatility.clip(*bounds)) if len(positive_values) else 0.0
        )
    hmm_fit = fit_two_state_hmm(log_volatility, lengths)
    return histories.assign(
        p_high=[
            probabilities[:length]
            for probabilities, length in zip(hmm_fit.p_high, lengths)
        ],
        calm_volatility=np.where(has_volatility, np.exp(hmm_fit.low_mean), np.nan),
        stressed_volatility=np.where(has_volatility, np.exp(hmm_fit.high_mean), np.nan),
    )

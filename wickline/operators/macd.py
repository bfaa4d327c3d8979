"""Exponential moving averages and the MACD.

For a given ``interval``, the MACD line is the EMA of that span minus a slower EMA, whose
``slow_span`` defaults to twice the interval.

The signal line is an EMA of the MACD line, and so an EMA of EMAs. It needs no second pass, because
a nested EMA is a fixed linear combination of the single EMAs of each span::

    EMA_m(EMA_n(x)) = EMA_m(x) + (n - 1) / (n - m) * (EMA_n(x) - EMA_m(x))
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    element_at,
    isnotnull,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from wickline.functions.prices import HISTOGRAM_TOLERANCE, direction_label
from wickline.operators.averages import DEFAULT_INTERVAL
from wickline.plans.scratch import materialize
from wickline.plans.smoothing import Average, add_averages
from wickline.plans.timeline import SERIES_TIMELINE, Timeline, get_latest_rows

# The signal line's span, which does not change with the interval.
SIGNAL_SPAN = 9

MACD_STATE = ("ema_fast", "ema_slow", "macd_signal")
MACD_COLUMNS = ("ema_fast", "ema_slow", "macd", "macd_signal", "macd_hist")


def with_ema_pair(
    bars: DataFrame,
    interval: int = DEFAULT_INTERVAL,
    price: str = "ha_close",
    *,
    slow_span: int | None = None,
) -> DataFrame:
    """Add ``ema_fast``, ``ema_slow`` and their difference, the ``macd`` line."""
    return _with_macd_line(
        add_averages(bars, _ema_pair(interval, slow_span or 2 * interval, price))
    )


def with_macd(
    bars: DataFrame,
    interval: int = DEFAULT_INTERVAL,
    price: str = "ha_close",
    *,
    slow_span: int | None = None,
    signal_span: int = SIGNAL_SPAN,
    start: DataFrame | None = None,
    timeline: Timeline = SERIES_TIMELINE,
) -> DataFrame:
    """Add ``bar_index`` and the ``MACD_COLUMNS`` over each series' full history.

    A bar with a null price gets nulls and does not update the EMAs. ``start`` is the
    ``macd_state`` of earlier bars, from which each series resumes.
    """
    slow_span = slow_span or 2 * interval
    averages = _ema_pair(interval, slow_span, price)
    add_emas = partial(add_averages, bars, timeline=timeline, position="bar_index")
    if signal_span in (interval, slow_span):
        # The decomposition is undefined for equal spans, so compute the signal in a second pass.
        macd_line_df = _with_macd_line(add_emas(averages, start=start))
        signal_ema = {"macd_signal": Average.of_span("macd", signal_span)}
        rows = add_averages(
            materialize(macd_line_df), signal_ema, timeline, start=start
        )
    else:
        decomposition = _SignalDecomposition(interval, slow_span, signal_span)
        fast, slow = col("ema_fast"), col("ema_slow")
        averages["_ema_signal"] = Average.of_span(price, signal_span)
        if start is not None:
            start = start.withColumn(
                "_ema_signal", decomposition.undo(fast, slow, col("macd_signal"))
            )
        rows = (
            _with_macd_line(add_emas(averages, start=start))
            .withColumn(
                "macd_signal", decomposition.signal(fast, slow, col("_ema_signal"))
            )
            .drop("_ema_signal")
        )
    return rows.withColumn("macd_hist", col("macd") - col("macd_signal"))


def macd_state(rows: DataFrame) -> DataFrame:
    """Return the latest timestamp, bar index and EMAs per series from ``with_macd`` output."""
    priced_ts = when(isnotnull("ema_fast"), col("ts"))
    return rows.groupBy("series").agg(
        *(max_by(name, priced_ts).alias(name) for name in MACD_STATE),
        F.max("bar_index").alias("bar_index"),
        F.max("ts").alias("ts"),
    )


def with_histograms(
    bars: DataFrame, intervals: Sequence[int], price: str = "ha_close"
) -> DataFrame:
    """Add ``macd_hist_<interval>`` for several intervals, sharing one pass and its EMAs."""
    single_pass_intervals = [n for n in intervals if SIGNAL_SPAN not in (n, 2 * n)]
    spans = sorted(
        {SIGNAL_SPAN, *single_pass_intervals, *(2 * n for n in single_pass_intervals)}
    )
    averages = {f"_ema_{span}": Average.of_span(price, span) for span in spans}

    def build_histogram(n: int) -> Column:
        fast, slow, base = (col(f"_ema_{span}") for span in (n, 2 * n, SIGNAL_SPAN))
        return (
            fast
            - slow
            - _SignalDecomposition(n, 2 * n, SIGNAL_SPAN).signal(fast, slow, base)
        )

    for n in sorted(set(intervals) - set(single_pass_intervals)):
        macd_df = with_macd(bars, n, price)
        bars = materialize(
            macd_df.selectExpr(*bars.columns, f"macd_hist AS macd_hist_{n}")
        )
    histograms = {f"macd_hist_{n}": build_histogram(n) for n in single_pass_intervals}
    return add_averages(bars, averages).withColumns(histograms).drop(*averages)


def with_histogram_sign(rows: DataFrame) -> DataFrame:
    """Add ``hist_sign``, used to colour the histogram: ``'up'`` for non-negative values."""
    return rows.withColumn(
        "hist_sign", direction_label(col("macd_hist") >= -HISTOGRAM_TOLERANCE)
    )


def estimate_latest_macd(
    bars: DataFrame, interval: int = DEFAULT_INTERVAL, tolerance: float = 1e-4
) -> DataFrame:
    """Estimate each series' latest EMAs to within ``tolerance`` times its ``ha_close`` range.

    The weight of old prices decays geometrically, so only as many recent bars are aggregated as the
    tolerance requires (about 150 by default). All bars must have a price.
    """
    fast, slow = _ema_pair(interval, 2 * interval, "ha_close").values()
    signal = Average.of_span("macd", SIGNAL_SPAN)
    decay = max(slow.decay, signal.decay)

    # After n steps, an initial error of the full price range shrinks to at most decay**n in an EMA,
    # twice that in the MACD line, and 2 * (1 + n * weight) times that in the signal.
    steps = 1
    while 2 * (1 + steps * signal.weight) * decay**steps > tolerance:
        steps += 1

    def update_state(state: Column, price: Column) -> Column:
        ema_fast = price * fast.weight + state["ema_fast"] * fast.decay
        ema_slow = price * slow.weight + state["ema_slow"] * slow.decay
        macd_signal = (ema_fast - ema_slow) * signal.weight + state[
            "macd_signal"
        ] * signal.decay
        return _build_state_struct(ema_fast, ema_slow, macd_signal)

    first_price = col("prices")[0]
    latest = (
        get_latest_rows(bars.select("series", "ts", "ha_close"), steps + 1)
        .groupBy("series")
        .agg(
            sort_array(collect_list(struct("ts", "ha_close")))["ha_close"].alias(
                "prices"
            ),
            F.max("ts").alias("ts"),
        )
        .withColumn(
            "state",
            aggregate(
                "prices",
                _build_state_struct(first_price, first_price, lit(0.0)),
                update_state,
            ),
        )
        .select("series", "ts", element_at("prices", -1).alias("ha_close"), "state.*")
    )
    return _with_macd_line(latest).select(
        "series", "ts", "ha_close", *MACD_COLUMNS[:-1]
    )


class _SignalDecomposition:
    """The signal line as a linear combination of the fast, slow and signal-span price EMAs."""

    def __init__(self, fast_span: int, slow_span: int, signal_span: int) -> None:
        self._fast, self._slow = (
            (n - 1) / (n - signal_span) for n in (fast_span, slow_span)
        )

    def signal(self, fast: Column, slow: Column, base: Column) -> Column:
        return (fast - base) * self._fast - (slow - base) * self._slow

    def undo(self, fast: Column, slow: Column, signal: Column) -> Column:
        """Recover the signal-span price EMA from the fast EMA, slow EMA and signal line."""
        return fast + ((fast - slow) * self._slow - signal) / (self._fast - self._slow)


def _ema_pair(fast_span: int, slow_span: int, price: str) -> dict[str, Average]:
    if slow_span <= fast_span:
        raise ValueError(
            f"the slow span {slow_span} must exceed the fast span {fast_span}"
        )
    return {
        "ema_fast": Average.of_span(price, fast_span),
        "ema_slow": Average.of_span(price, slow_span),
    }


def _with_macd_line(rows: DataFrame) -> DataFrame:
    return rows.withColumn("macd", col("ema_fast") - col("ema_slow"))


def _build_state_struct(*values: Column) -> Column:
    return struct(*(value.alias(name) for name, value in zip(MACD_STATE, values)))

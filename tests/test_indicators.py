"""Test indicators against hand-computed values, with bars a minute apart or in separate weeks."""

import pytest
from pyspark.sql.functions import col, lit, minute

from tests.builders import (
    DAY,
    MINUTE,
    START,
    Bar,
    close_to,
    columns,
    make_flat_bars,
    make_market_bars_df,
    random_prices,
    sequential_ema,
)
from tests.compare import assert_same_rows
from wickline.operators.averages import with_vwap
from wickline.operators.candles import with_recursive_heikin_ashi
from wickline.operators.chart import (
    CHART_COLUMNS,
    build_chart_dataset,
    build_chart_rows,
)
from wickline.operators.indicators import INDICATOR_COLUMNS, indicator_table
from wickline.operators.macd import macd_state, with_histograms, with_macd
from wickline.operators.prepare import with_smoothed_close
from wickline.operators.sentiment import flow_ratio, with_ratio_ema
from wickline.plans.scratch import materialize

parametrize_bar_spacing = pytest.mark.parametrize(
    "step", [MINUTE, 8 * DAY], ids=["minutes", "weeks"]
)


def make_sample_bars(step=MINUTE):
    candles = [
        (10, 12, 9, 11, 100),
        (11, 14, 10, 13, 200),
        (15, 17, 14, 16, 0),
        (12, 13, 9, 10, 300),
        (10, 12, 10, 12, 100),
        (12, 16, 12, 14, 400),
    ]
    return [
        Bar(START + n * step, "X", "EQ", *values) for n, values in enumerate(candles)
    ]


@parametrize_bar_spacing
def test_indicator_table_matches_hand_computed_values(spark, step):
    result = columns(
        indicator_table(make_market_bars_df(spark, make_sample_bars(step)[::-1] * 2))
    )
    assert tuple(result) == INDICATOR_COLUMNS
    assert result["bar_index"] == result["ts_index"] == [1, 2, 3, 4, 5, 6]
    assert result["open"] == [10, 10.25, 11.5, 15.25, 11.5, 10.5]
    assert result["high"] == [12, 14, 17, 15.25, 12, 16]
    assert result["low"] == [9, 10, 11.5, 9, 10, 10.5]
    assert result["close"] == [10.5, 12, 15.5, 11, 11, 13.5]
    assert result["vwap"] == close_to([10.5, 11.5, 11.5, 11.25, 11.214286, 12.2])
    assert result["sma_partial"] == close_to([10.5, 11.25, 12.666667, 12.25, 12, 12.25])
    assert result["rsi_table"] == close_to([0, 100, 100, -100, -125, -100])
    assert result["ema_fast"] == close_to(
        [10.5, 10.7, 11.34, 11.294667, 11.255378, 11.554661]
    )
    assert result["macd"] == close_to(
        [0, 0.096552, 0.398859, 0.349466, 0.306398, 0.429748]
    )
    assert result["macd_signal"] == close_to(
        [0, 0.01931, 0.09522, 0.146069, 0.178135, 0.228458]
    )
    assert result["macd_hist"] == close_to(
        [0, 0.077241, 0.303639, 0.203397, 0.128263, 0.201291]
    )
    assert result["macd"][0] == result["macd_signal"][0] == result["macd_hist"][0] == 0


@parametrize_bar_spacing
def test_window_size_is_15_bars_for_table_and_14_for_chart(spark, step):
    prices = [10, 12, 11, 13, 12, 14, 13, 15, 14, 16, 15, 17, 16, 18, 17, 19]
    indicators_df = materialize(
        indicator_table(make_market_bars_df(spark, make_flat_bars(prices, step)))
    )
    table_values = columns(indicators_df)
    chart_values = columns(build_chart_rows(indicators_df))
    assert table_values["sma_partial"][12:] == close_to([13.692308, 14, 14.2, 14.8])
    assert table_values["rsi_table"][12:] == close_to(
        [-212, -200, -262.068966, -238.709677]
    )
    assert chart_values["sma"][12:] == close_to([None, 14, 14.5, 15])
    assert chart_values["rsi"][12:] == close_to([None, 70, 66.666667, 66.666667])
    assert chart_values["rsi_zone"][12:] == [None, "neutral", "neutral", "neutral"]


def test_flat_and_steadily_rising_series(spark):
    bars = make_flat_bars([10] * 14, symbol="flat") + make_flat_bars(
        range(10, 24), symbol="rising"
    )
    chart_df = build_chart_dataset(make_market_bars_df(spark, bars)).filter(
        minute("ts") == 28
    )
    last_values = columns(chart_df, "series")
    assert last_values["rsi"] == [None, 100]
    assert last_values["rsi_zone"] == [None, "overbought"]
    assert last_values["volume_direction"] == last_values["hist_sign"] == ["up", "up"]


def test_vwap_with_zero_or_null_volume(spark):
    bars = make_flat_bars([10] * 5, volume=0) + make_flat_bars(
        [10], symbol="Y", volume=None
    )
    result = columns(
        with_vwap(with_smoothed_close(make_market_bars_df(spark, bars))), "series"
    )
    assert result["vwap"] == [0, 0, 0, 0, 0, None]


def test_standard_heikin_ashi_open_is_recursive(spark):
    result = columns(
        with_recursive_heikin_ashi(make_market_bars_df(spark, make_sample_bars()))
    )
    assert result["ha_open"][:4] == close_to([10, 10.25, 11.125, 13.3125])


@parametrize_bar_spacing
def test_option_sentiment_updates_at_timestamps_without_option_bars(spark, step):
    calls = make_flat_bars(
        [10, 9, 10, 11, 10], step, instrument_type="CE", volume=9, open_interest=99
    )
    puts = make_flat_bars(
        [10, 11, 10, 11, 10], step, instrument_type="PE", volume=99, open_interest=999
    )
    bars_df = make_market_bars_df(spark, [*calls, *puts, Bar(START + 5 * step)])
    result = columns(with_ratio_ema(flow_ratio(bars_df)))
    assert result["bull"] == close_to([0, 42.415185, 0, 31.811389, 10.603796, 0])
    assert result["bear"] == close_to([0, 0, 42.415185, 10.603796, 31.811389, 0])
    assert result["adr"] == close_to([0, 42.415185, 0, 3, 0.333333, 0])
    assert result["adr_ema"] == close_to(
        [0, 5.655358, 4.90131, 4.647802, 4.07254, 3.529534]
    )


def sequential_histogram(prices, fast_span, slow_span):
    fast_ema, slow_ema = (
        sequential_ema(prices, 2 / (span + 1)) for span in (fast_span, slow_span)
    )
    macd_line = [
        None if fast is None else fast - slow for fast, slow in zip(fast_ema, slow_ema)
    ]
    signal_line = sequential_ema(macd_line, 2 / 10)
    return [
        None if macd is None else macd - signal
        for macd, signal in zip(macd_line, signal_line)
    ]


@pytest.mark.parametrize(
    ("fast", "slow"), [(2, 4), (8, 16), (9, 18), (12, 26), (200, 400)]
)
def test_macd_resumes_from_state_for_any_spans(spark, fast, slow):
    prices = [None, *random_prices(118), None, *random_prices(80, seed=1)]
    bars = make_flat_bars(prices, DAY / 3)
    first_batch_df, second_batch_df = (
        with_smoothed_close(make_market_bars_df(spark, batch))
        for batch in (bars[:120], bars[120:])
    )
    first_macd_df = materialize(with_macd(first_batch_df, fast, slow_span=slow))
    second_macd_df = with_macd(
        second_batch_df, fast, slow_span=slow, start=macd_state(first_macd_df)
    )
    result = columns(first_macd_df.unionByName(second_macd_df))
    assert result["bar_index"] == list(range(1, 201))
    assert result["macd_hist"] == close_to(
        sequential_histogram(prices, fast, slow), 1e-9
    )


def test_computes_histograms_for_multiple_intervals(spark):
    prices = random_prices(60)
    bars_df = with_smoothed_close(
        make_market_bars_df(spark, make_flat_bars(prices, DAY))
    )
    result = columns(with_histograms(bars_df, [5, 9, 10]))
    for interval in (5, 9, 10):
        expected = sequential_histogram(prices, interval, 2 * interval)
        assert result[f"macd_hist_{interval}"] == close_to(expected, 1e-9)


def test_rejects_interval_below_two(spark):
    with pytest.raises(ValueError, match="at least 2"):
        indicator_table(make_market_bars_df(spark, make_sample_bars()), interval=1)


def test_chart_adds_only_missing_columns(spark):
    bars_df = make_market_bars_df(spark, make_flat_bars(random_prices(30), DAY))
    indicators_df = materialize(indicator_table(bars_df))
    assert_same_rows(build_chart_rows(indicators_df), build_chart_dataset(bars_df))

    input_df = indicators_df.withColumns(
        {"sma": lit(1.0), "RSI": lit(-1.0), "adr": col("bar_index")}
    )
    result = columns(build_chart_rows(input_df.drop("vwap", "adr_ema")))
    assert tuple(result) == CHART_COLUMNS
    assert set(result["vwap"]) == {None}
    assert set(result["sma"]) == {1.0}
    assert min(result["rsi"][13:]) >= 0
    assert result["adr_ema"] == close_to(sequential_ema(range(1, 31), 2 / 15))

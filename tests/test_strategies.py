"""Test signals and backtests on price paths whose results can be verified by hand."""

import datetime as dt

import numpy as np
import pytest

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
    table,
)
from wickline.models.significance import macd_significance
from wickline.operators import backtests, signals
from wickline.operators.portfolio import portfolio_backtest
from wickline.operators.straddles import continuous_straddle

# With the default spans, the MACD histogram is zero, then negative, then positive for four bars.
RALLY_PRICES = [100, 99, 200, 230, 210, 260]


@pytest.fixture(scope="module")
def round_trip(spark):
    """Return the rally at two bars per week, then a crash that immediately turns the histogram negative."""
    return make_market_bars_df(
        spark, make_flat_bars([*RALLY_PRICES, -900, -900], 3.5 * DAY)
    )


def test_first_nonzero_histogram_value_is_not_a_crossover(round_trip):
    result = columns(signals.macd_crossovers(round_trip))
    assert (result["direction"], result["close"]) == (
        ["bullish", "bearish"],
        [200, -900],
    )


def test_round_trip_runs_between_crossovers_across_weeks(round_trip):
    [trade] = backtests.macd_round_trips(round_trip).collect()
    assert (trade.entry_price, trade.exit_price, trade.is_open) == (200, -900, False)
    assert (trade.profit, trade.n_bars, trade.max_drawdown) == (-1100, 4, 1160)


def test_open_trade_ends_at_last_priced_bar(spark):
    bars_df = make_market_bars_df(
        spark, make_flat_bars([*RALLY_PRICES, None], 3.5 * DAY)
    )
    [trade] = backtests.macd_round_trips(bars_df).collect()
    assert (trade.is_open, trade.profit, trade.n_bars, trade.max_drawdown) == (
        True,
        60,
        3,
        20,
    )


def test_interval_sweep_breaks_ties_by_shortest_interval(round_trip):
    result = columns(backtests.interval_sweep(round_trip, [14, 7]), "span")
    assert (result["n_held"], result["profit"]) == ([4, 4], [-1100, -1100])
    assert result["is_best"] == [True, False]


def test_walk_forward_attributes_price_change_to_its_ending_week(round_trip):
    result = columns(backtests.walk_forward_interval(round_trip, [7, 14]), "week_start")
    assert (result["train_profit"], result["test_profit"]) == (
        [0, 30, 60],
        [30, 30, -1160],
    )
    assert result["span"] == [7, 7, 7]


def test_rsi_zone_episodes_and_forward_returns(spark):
    # The two-bar RSI is null, 100, 100, 50, 0, 0 and 0.
    bars_df = make_market_bars_df(
        spark, make_flat_bars([4, 8, 16, 8, 4, 1, 1], 3 * DAY)
    )
    episodes = columns(signals.rsi_zone_episodes(bars_df, length=2), "start_ts")
    assert (episodes["rsi_zone"], episodes["n_bars"]) == (
        ["overbought", "oversold"],
        [2, 3],
    )
    assert episodes["extreme_rsi"] == [100, 0]

    rising_df = make_market_bars_df(
        spark, make_flat_bars([*[1] * 13, 2, 2, 3, 6, 24], 3 * DAY)
    )
    [row] = backtests.rsi_forward_returns(rising_df, horizons=[1]).collect()
    assert row == ("EQ", "overbought", 1, 4, 1.125, 0.75, 0.75)


def test_unchanged_candle_counts_as_up(spark):
    bars_df = make_market_bars_df(
        spark, make_flat_bars([10, 12, 12, 9, 8, 11], 3 * DAY)
    )
    result = columns(signals.candle_trend_runs(bars_df), "start_ts")
    assert (result["direction"], result["n_bars"]) == (["up", "down", "up"], [3, 2, 1])
    assert result["net_move"] == [2, -4, 3]


def test_lower_trough_with_higher_rsi_is_bullish_divergence(spark):
    bars_df = make_market_bars_df(
        spark, make_flat_bars([20, 15, 10, 19, 9, 11], 3 * DAY)
    )
    [row] = signals.rsi_divergence(bars_df, shoulder=1, length=2).collect()
    assert (row.direction, row.ha_close, row.prev_ha_close, row.prev_rsi) == (
        "bullish",
        9,
        10,
        0,
    )
    assert row.rsi == close_to(100 * 9 / 19)


def test_screener_flags_new_pick_only_when_all_four_signals_first_agree(round_trip):
    result = columns(signals.indicator_screener(round_trip))
    assert result["n_bullish"] == [0, 0, 4, 4, 4, 4, 0, 0]
    assert result["is_new_pick"] == [False, False, True, *[False] * 5]


def test_sentiment_bands_include_their_lower_bound(spark):
    bars = make_flat_bars([4, 8, 6, 6], 3 * DAY)
    sentiment_rows = [
        (bar.ts, value) for bar, value in zip(bars, [0.2, 0.5, 0.99, 5.0])
    ]
    sentiment_df = table(spark, sentiment_rows, "ts timestamp_ntz, adr_ema double")
    result_df = backtests.sentiment_forward_returns(
        make_market_bars_df(spark, bars), sentiment_df, horizon=1
    )
    assert sorted(row[1:] for row in result_df.collect()) == [
        (0, 1, 1, 1),
        (2, 2, -0.125, 0),
    ]


def test_portfolio_backtest_applies_transaction_costs_to_turnover(spark):
    prices_by_symbol = {
        "A": [10, 20, 10, 10],
        "B": [10, None, 30, 30],
        "C": [None, None, None, 5],
    }
    bars = [
        bar
        for symbol, prices in prices_by_symbol.items()
        for bar in make_flat_bars(prices, DAY, symbol=symbol)
    ]
    selections = [("A", 0), ("B", 0), ("C", 0), ("A", 1), ("B", 1)]
    picks = [(f"{symbol}|EQ", START.date() + day * DAY) for symbol, day in selections]
    result_df = portfolio_backtest(
        make_market_bars_df(spark, bars),
        table(spark, picks, "series string, trade_date date"),
        cost=0.3,
    )
    result = columns(result_df, "trade_date")
    assert (result["n_picks"], result["day_return"]) == (
        [2, 2, 0, 0],
        [0, 0.5, 0.75, 0],
    )
    assert result["turnover"] == close_to([1, 1 / 3, 1, 0])
    assert result["equity"] == close_to([0.7, 0.945, 1.157625, 1.157625])
    assert result["drawdown"] == close_to([0.3, 0.055, 0, 0])


def test_rolled_straddle_is_sold_at_latest_close_prices(spark):
    near_expiry = START.date()
    next_expiry = START.date() + 7 * DAY
    # The third bar falls at 15:30 on the first expiry date.
    closes_by_instrument = {
        (1, "EQ", None, None, None): [105, 108, 108, 108],
        (2, "CE", 1, near_expiry, 100.0): [7, 9, 9, None],
        (3, "PE", 1, near_expiry, 100.0): [2, 0, 1, None],
        (4, "CE", 1, near_expiry, 110.0): [1, 2, 1, None],
        (5, "PE", 1, near_expiry, 110.0): [6, 4, 2, None],
        (6, "CE", 1, next_expiry, 105.0): [9, 9, 8, 10],
        (7, "PE", 1, next_expiry, 105.0): [9, 9, 8, 11],
    }
    start_ts = dt.datetime.combine(near_expiry, dt.time(15))
    bars = [
        bar
        for (instrument_id, instrument_type, *_), closes in closes_by_instrument.items()
        for bar in make_flat_bars(
            closes,
            15 * MINUTE,
            start_ts,
            symbol=str(instrument_id),
            instrument_type=instrument_type,
        )
    ]
    instruments_df = table(
        spark,
        [(str(row[0]), *row) for row in closes_by_instrument],
        "symbol string, instrument_id bigint, instrument_type string, underlying_id bigint,"
        " expiry date, strike double",
    )
    result = columns(
        continuous_straddle(make_market_bars_df(spark, bars), instruments_df)
    )
    assert (result["call_id"], result["straddle"]) == ([2, 4, 6, 6], [9, 6, 16, 21])
    assert (result["is_roll"], result["profit"]) == (
        [False, True, True, False],
        [0, 2, -1, 4],
    )


def test_macd_significance_counts_all_circular_shifts_across_tasks(spark):
    # A 22-bar cycle makes many shifts tie, and detecting those ties requires exact sums.
    prices = (random_prices(22, level=5000.0) * 1000)[:21_979]
    macd_line = np.subtract(
        sequential_ema(prices, 2 / 15), sequential_ema(prices, 2 / 29)
    )
    is_long = (macd_line - sequential_ema(macd_line, 0.2) > 1e-7)[:-1]
    price_changes = np.diff(prices)
    profit_by_shift = np.correlate(
        np.tile(price_changes, 2)[:-1], is_long.astype(float), "valid"
    )
    is_at_least_observed = profit_by_shift >= profit_by_shift[0] - 1e-6

    bars = [
        *make_flat_bars(prices),
        Bar(symbol="one bar"),
        *make_flat_bars([3, 2, 1], symbol="never held"),
    ]
    result = columns(
        macd_significance(make_market_bars_df(spark, bars), lane_moves=4096), "series"
    )
    assert (result["n_held"], result["profit"]) == (
        [is_long.sum(), 0],
        [profit_by_shift[0], 0],
    )
    assert result["p_value"] == close_to([is_at_least_observed.mean(), 1], 1e-12)

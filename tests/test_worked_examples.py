"""Test reports against small hand-computed examples covering ties, nulls and week boundaries."""

import datetime as dt
import math

from tests.builders import (
    DAY,
    MINUTE,
    START,
    Bar,
    close_to,
    columns,
    make_flat_bars,
    make_market_bars_df,
    table,
)
from wickline.operators import (
    chart,
    derivatives,
    membership,
    quality,
    rollups,
    rsi,
    ticks,
)
from wickline.operators.prepare import prepare_all_bars, filter_priced_bars
from wickline.operators.sessions import forward_fill_grid
from wickline.schemas import TICK_SCHEMA

HOUR = 60 * MINUTE
MONDAY = START.date()
SUNDAY_NIGHT = dt.datetime(2025, 7, 27, 23, 59)
INSTRUMENTS_SCHEMA = (
    "instrument_id bigint, symbol string, instrument_type string, underlying_id bigint,"
    " expiry date, strike double, sector string"
)
MEMBERS_SCHEMA = (
    "index_id bigint, member_id bigint, valid_from date, valid_to date, weight double"
)


def test_distinct_bars_counts_duplicates_and_versions(spark):
    raw_bars = [
        Bar(close=None),
        Bar(START.replace(microsecond=7), close=math.nan),
        Bar(volume=101),
        Bar(symbol="X ", volume=102),
        *[Bar(None, None, None, volume=103)] * 3,
    ]
    result = columns(quality.distinct_bars(table(spark, raw_bars)), "volume")
    assert (result["n_copies"], result["n_versions"]) == ([2, 1, 1, 3], [2, 2, 1, 1])


def test_day_sessions_split_at_midnight_and_are_numbered_consecutively(spark):
    bars = [
        *make_flat_bars([1, None, 2], MINUTE, SUNDAY_NIGHT),
        Bar(SUNDAY_NIGHT + 9 * DAY),
    ]
    result = columns(
        chart.day_sessions(make_market_bars_df(spark, bars * 2)), "trade_date"
    )
    assert (result["n_bars"], result["day_ordinal"]) == ([1, 2, 1], [0, 1, 2])
    assert result["is_even"] == [True, False, True]
    assert (result["first_ts"][1], result["last_ts"][1]) == (bars[1].ts, bars[2].ts)


def test_macd_extents_pad_combined_range_of_macd_and_signal(spark):
    rows = [
        ("A", 4.0, 1.0, 3.0),
        ("A", -2.0, -6.0, 4.0),
        ("A", None, None, None),
        ("B", 0, 0, 0),
    ]
    macd_df = table(
        spark, rows, "series string, macd double, macd_signal double, macd_hist double"
    )
    assert sorted(chart.macd_extents(macd_df).collect()) == [
        ("A", 8, -8, 6),
        ("B", 0, 0, 0),
    ]


def test_last_n_bars_includes_null_prices_and_excludes_duplicates(spark):
    bars = [*make_flat_bars([1, 2, None, 4], 5 * DAY) * 2, Bar(symbol="Y")]
    result = columns(
        chart.last_n_bars(make_market_bars_df(spark, bars), 3), "series", "recency"
    )
    assert (result["recency"], result["close"]) == ([1, 2, 3, 1], [4, None, 2, 10])


def test_weekly_resample_ends_on_sunday_and_ignores_null_prices(spark):
    bars = [
        Bar(START, open=None, high=12.0, volume=5),
        Bar(START + DAY, open=11.0, low=8.0, close=9.0, volume=-1),
        Bar(SUNDAY_NIGHT, close=None, volume=None),
        Bar(SUNDAY_NIGHT + MINUTE),
    ]
    weekly_df = (
        rollups.resample(make_market_bars_df(spark, bars))
        .filter("grain = 'week'")
        .orderBy("start_ts")
    )
    assert [row[3:] for row in weekly_df.collect()] == [
        (11, 12, 8, 9, 4, 0, 3),
        (*[10] * 4, 100, 0, 1),
    ]


def test_average_daily_range_skips_missing_days_and_invalid_bars(spark):
    daily_ranges = [
        (0, 12.0, 10.0),
        (1, 5.0, 6.0),
        (4, 14.0, 10.0),
        (5, 9.0, 0.0),
        (9, 18.0, 10.0),
    ]
    bars = [
        Bar(START + day * DAY, high=high, low=low) for day, high, low in daily_ranges
    ]
    result = columns(
        rollups.average_daily_range(make_market_bars_df(spark, bars), days=2),
        "trade_date",
    )
    assert (result["avg_daily_range"], result["n_days"]) == ([2, 3, 6], [1, 2, 2])


def test_relative_volume_baseline_uses_only_prior_days(spark):
    bars = [
        Bar(START + day * DAY, volume=volume)
        for day, volume in enumerate([0, 20, -1, 30])
    ]
    result = columns(
        rollups.relative_volume(make_market_bars_df(spark, bars)), "trade_date"
    )
    assert (result["usual_volume"], result["relative_volume"]) == (
        [None, 0, 10],
        [None, None, 3],
    )


def test_volume_profile_puts_max_price_in_top_bin_and_breaks_peak_ties_by_lowest_bin(
    spark,
):
    bars_df = filter_priced_bars(
        make_market_bars_df(spark, make_flat_bars([10, 10.5, 15, 29.5, 30]))
    )
    result = columns(rollups.volume_profile(bars_df), "price_bin")
    assert (result["price_bin"], result["bin_low"]) == ([0, 5, 19], [10, 15, 29])
    assert (result["volume_share"], result["is_peak"]) == (
        [0.4, 0.2, 0.4],
        [True, False, False],
    )


def test_daily_ema_uses_only_prior_days(spark):
    bars = [
        *make_flat_bars([99, 15]),
        *make_flat_bars([30, 1000], 7 * DAY, START + DAY),
    ]
    result = columns(
        rollups.with_daily_ema(filter_priced_bars(make_market_bars_df(spark, bars)))
    )
    assert result["daily_ema"] == close_to([None, None, 15, 17])


def test_wilder_rsi_is_seeded_with_simple_averages(spark):
    bars_df = filter_priced_bars(
        make_market_bars_df(spark, make_flat_bars([10, 14, 12, None, 12, 15], 3 * DAY))
    )
    result = columns(rsi.with_wilder_rsi(bars_df, length=2))
    assert result["avg_gain"] == close_to([None, None, 2, 1, 2])
    assert result["rsi"] == close_to([None, None, 200 / 3, 200 / 3, 200 / 2.25])


def test_price_spike_must_strictly_exceed_threshold(spark):
    bars = [
        *make_flat_bars([10, 11, 22, None, 10, 11], 3 * DAY, symbol="beyond"),
        *make_flat_bars([10, 11, 21, 10, 11], symbol="on it"),
        *make_flat_bars([10, 10, 99, 10, 10], symbol="no spread"),
    ]
    [spike] = quality.detect_price_spikes(
        make_market_bars_df(spark, bars), reach=2
    ).collect()
    assert spike == ("beyond|EQ", START + 6 * DAY, 22, 11, 1)


def test_forward_fill_uses_closes_from_off_grid_bars(spark):
    closes_by_minute = {0: None, 20: 7.0, 45: None, 50: 9.0}
    bars = [
        Bar(START + minute * MINUTE, close=close)
        for minute, close in closes_by_minute.items()
    ]
    sessions_df = table(
        spark,
        [(START, START + 6 * HOUR)],
        "opens_at timestamp_ntz, closes_at timestamp_ntz",
    )
    result = columns(forward_fill_grid(make_market_bars_df(spark, bars), sessions_df))
    assert (result["close"], result["volume"]) == ([None, None, 7, 7], [100, 0, 0, 100])
    assert result["is_missing"] == [False, True, True, False]


def test_membership_excludes_end_date_and_uses_latest_weight(spark):
    instruments = [
        (1, "X", "Index", None),
        (2, "A", "N50_CONS", "oil"),
        (3, "B", "N50_CONS", None),
    ]
    instruments_df = table(
        spark,
        [(*row[:3], None, None, None, row[3]) for row in instruments],
        INSTRUMENTS_SCHEMA,
    )
    periods = [
        (1, 2, MONDAY, None, 0.9),
        (1, 2, MONDAY + 2 * DAY, None, 0.5),
        (1, 3, MONDAY, MONDAY + 2 * DAY, 0.1),
    ]
    bars = [
        bar
        for _, symbol, instrument_type, _ in instruments
        for bar in make_flat_bars(
            [1, 2, 4], DAY, symbol=symbol, instrument_type=instrument_type
        )
    ]
    input_dfs = (
        make_market_bars_df(spark, bars),
        instruments_df,
        table(spark, periods * 2, MEMBERS_SCHEMA),
    )
    volumes = columns(membership.index_volume_by_membership(*input_dfs))
    assert (volumes["n_members"], volumes["volume"]) == ([2, 2, 1], [200, 200, 100])
    contributions = columns(
        membership.index_contribution(*input_dfs), "trade_date", "sector"
    )
    assert contributions["sector"] == ["oil", "unknown", "oil"]
    assert contributions["contribution"] == close_to(
        [weight * math.log(2) for weight in (0.9, 0.1, 0.5)]
    )


def test_option_chain_ratios_and_max_pain_tie_break_by_lowest_strike(spark):
    options = [("CE", 90.0, 10), ("CE", 100.0, -1), ("PE", 100.0, 5), ("PE", 110.0, 10)]
    instruments = [
        (n, str(n), option_type, 9, MONDAY, strike, None)
        for n, (option_type, strike, _) in enumerate(options)
    ]
    bars = [
        Bar(START, str(n), option_type, open_interest=oi)
        for n, (option_type, _, oi) in enumerate(options)
    ]
    input_dfs = make_market_bars_df(spark, bars), table(
        spark, instruments, INSTRUMENTS_SCHEMA
    )
    # Settling at 90, 100 and 110 would pay option holders 250, 200 and 200.
    assert derivatives.max_pain(*input_dfs).collect() == [
        (9, MONDAY, MONDAY, 3, 100, 200)
    ]
    assert derivatives.chain_sentiment(*input_dfs).collect() == [
        (9, MONDAY, START, 4, 0, 0, 0, 1, 1.5)
    ]


def test_zero_tick_trade_keeps_previous_side_across_periods_and_days(spark):
    trades = [
        (0, 5.0),
        (0, 5.0),
        (1, 6.0),
        (14, 0.0),
        (15, 6.0),
        (40, 6.0),
        (40, 4.0),
        (1440, 4.0),
    ]
    rows = [
        (n, 1, START + minute * MINUTE, START, price, 2**n, None)
        for n, (minute, price) in enumerate(trades)
    ]
    flow_df = ticks.signed_trade_flow(
        table(spark, rows[::-1] * 2, TICK_SCHEMA)
    ).orderBy("start_ts")
    assert [row[2:] for row in flow_df.collect()] == [
        (4, 0, 3, 4),
        (16, 0, 0, 20),
        (32, 64, 0, -12),
        (0, 128, 0, -128),
    ]

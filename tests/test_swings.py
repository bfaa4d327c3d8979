import random

import numpy as np

from tests.builders import (
    DAY,
    MINUTE,
    START,
    columns,
    make_flat_bars,
    make_market_bars_df,
)
from wickline.functions.zigzag import Zigzag
from wickline.operators.patterns import detect_chart_patterns
from wickline.operators.swings import swing_points


def sequential_swings(prices):
    is_rising, extreme_idx, swings = True, 0, []
    for idx, price in enumerate(prices):
        extreme_price = prices[extreme_idx]
        if (
            (50 * price <= 49 * extreme_price)
            if is_rising
            else (50 * price >= 51 * extreme_price)
        ):
            swings.append((is_rising, extreme_price, extreme_idx, idx))
            is_rising, extreme_idx = not is_rising, idx
        elif (price > extreme_price) if is_rising else (price < extreme_price):
            extreme_idx = idx
    return swings


# Many pairs of these prices are at or near the 2% reversal threshold, in either direction.
PRICES = [
    9799,
    9800,
    9801,
    9996,
    9997,
    9999,
    10000,
    10001,
    10100,
    10199,
    10200,
    10202,
    10205,
]


def test_swings_partitioned_by_week_match_sequential_reference(spark):
    rng, bars, expected = random.Random(0), [], []
    for case in range(1500):
        price_pool, series_bars = rng.sample(PRICES, rng.randint(2, len(PRICES))), []
        for week in range(rng.randint(1, 6)):
            prices = rng.choices(price_pool, k=rng.choice([1, 2, 3, 4, 8, 17]))
            series_bars += make_flat_bars(
                prices, MINUTE, START + 7 * week * DAY, symbol=str(case)
            )
        bars += series_bars
        expected += [
            (
                f"{case}|EQ",
                series_bars[swing_idx].ts,
                "peak" if is_peak else "trough",
                price,
                series_bars[confirmed_idx].ts,
            )
            for is_peak, price, swing_idx, confirmed_idx in sequential_swings(
                [bar.close for bar in series_bars]
            )
        ]
    assert sorted(swing_points(make_market_bars_df(spark, bars)).collect()) == sorted(
        expected
    )


def test_slow_drift_is_summarized_by_its_endpoints():
    prices = 100 + np.arange(15_000) / 10_000
    transitions, _ = Zigzag(50, prices, np.array([0, len(prices)])).gates()
    assert transitions.place.tolist() == [0, len(prices) - 1]


def test_swing_candidate_persists_across_weeks_without_reversal(spark):
    prices = [99, 100, 100, *[99, 98.5] * 15, 0, None, 98, 97, 98.9, 99]
    points = columns(
        swing_points(make_market_bars_df(spark, make_flat_bars(prices, DAY)))
    )
    assert points["kind"] == ["peak", "trough"]
    assert points["ha_close"] == [100, 97]
    assert points["ts"] == [START + DAY, START + 36 * DAY]
    assert points["confirmed_ts"] == [START + 35 * DAY, START + 38 * DAY]


def test_detects_standard_chart_patterns_and_ignores_plain_trend(spark):
    prices_by_pattern = {
        "double_top": [90, 80, 120, 105, 121, 90],
        "head_and_shoulders": [110, 100, 130, 101, 111, 80],
        "ascending_triangle": [120, 90, 120, 105, 121, 115],
        "symmetrical_triangle": [130, 70, 118, 85, 106, 100],
        "trend": [100, 95, 110, 105, 120, 115, 130, 125, 140, 135],
    }
    inverse_patterns = {
        "double_bottom": "double_top",
        "inverse_head_and_shoulders": "head_and_shoulders",
        "descending_triangle": "ascending_triangle",
    }
    for name, original in inverse_patterns.items():
        prices_by_pattern[name] = [
            400,
            *(220 - price for price in prices_by_pattern[original]),
        ]

    bars = [
        bar
        for name in prices_by_pattern
        for bar in make_flat_bars(prices_by_pattern[name], 3 * DAY, symbol=name)
    ]
    detected = detect_chart_patterns(
        swing_points(make_market_bars_df(spark, bars))
    ).collect()
    matches = {
        row.pattern: row for row in detected if row.series == f"{row.pattern}|EQ"
    }
    assert set(matches) == set(prices_by_pattern) - {"trend"}
    assert "trend|EQ" not in {row.series for row in detected}
    assert all(row.start_ts < row.end_ts < row.confirmed_ts for row in detected)
    top = matches["double_top"]
    bottom = matches["double_bottom"]
    assert (top.bias, top.breakout_level, top.height) == ("bearish", 105, 16)
    assert (bottom.bias, bottom.breakout_level, bottom.height) == ("bullish", 115, 16)
    assert matches["ascending_triangle"].bias == "bullish"
    assert matches["descending_triangle"].bias == "bearish"

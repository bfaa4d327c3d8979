"""Test channels, stops, targets, fills and adjustments against hand-computed and sequential results."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import (
    DAY,
    MINUTE,
    START,
    close_to,
    columns,
    make_flat_bars,
    make_market_bars_df,
    table,
)
from wickline.functions.first_touch import find_first_at_least
from wickline.functions.trailing_stop import TrailingStop
from wickline.operators.adjustments import adjust_bars
from wickline.operators.fills import fill_orders
from wickline.operators.signals import channel_breakouts
from wickline.operators.stops import atr_trailing_stop, stop_target_outcomes
from wickline.schemas import ACTION_SCHEMA, TICK_SCHEMA

SMALL_INTS = st.integers(0, 9)


@given(values=st.lists(SMALL_INTS, max_size=40), level=SMALL_INTS)
def test_find_first_at_least_matches_linear_search(values, level):
    starts = np.arange(len(values) + 1)
    actual = find_first_at_least(
        np.array(values, float), starts, np.full(len(starts), level)
    )
    matching_indices = [
        idx for idx, value in enumerate([*values, level]) if value >= level
    ]
    assert actual.tolist() == [
        min(i for i in matching_indices if i >= start) for start in starts
    ]


@settings(max_examples=300, deadline=None)
@given(
    blocks=st.lists(
        st.lists(st.tuples(SMALL_INTS, SMALL_INTS, SMALL_INTS), min_size=1),
        min_size=1,
        max_size=5,
    )
)
def test_trailing_stop_state_propagates_across_blocks(blocks):
    is_up = True
    level = -math.inf
    initial_states = []
    expected = []
    for block in blocks:
        initial_states.append((is_up, level))
        for close, lower_offset, upper_offset in block:
            if (close if is_up else -close) < level - 0.5:
                is_up, level = not is_up, -math.inf
            level = max(level, close - lower_offset if is_up else -close - upper_offset)
            expected.append((is_up, level if is_up else -level))

    closes, lower_offset, upper_offset = np.array(sum(blocks, []), float).T
    trailing_stop = TrailingStop(
        closes,
        closes - lower_offset,
        closes + upper_offset,
        np.cumsum([0, *map(len, blocks)]),
        0.5,
    )
    assert (
        list(zip(*trailing_stop.follow(*map(np.array, zip(*initial_states)))))
        == expected
    )
    transitions = list(zip(*trailing_stop.gates().values()))
    for block_idx, (start_state, end_state) in enumerate(
        zip(initial_states, [*initial_states[1:], (is_up, level)])
    ):
        candidates = (
            transition[2:]
            for transition in transitions
            if transition[:2] == (block_idx, start_state[0])
        )
        reverses, ends_up, end_level = next(
            rest for price, *rest in candidates if not price >= start_state[1] - 0.5
        )
        assert (
            ends_up,
            end_level if reverses else max(end_level, start_state[1]),
        ) == end_state


def test_atr_trailing_stop_matches_hand_computed_values(spark):
    bars_df = make_market_bars_df(
        spark, make_flat_bars([10, 12, 12, None, 11, 12, 0], 4 * DAY)
    )
    result = columns(atr_trailing_stop(bars_df, length=2, multiple=1))
    assert (result["true_range"], result["atr"]) == (
        [0, 2, 0, 1, 1],
        [0, 1, 0.5, 0.75, 0.875],
    )
    assert result["trend"] == ["up", "up", "up", "down", "up"]
    assert result["stop"] == [10, 11, 11.5, 11.75, 11.125]


def test_stops_and_targets_trigger_at_exact_levels_across_weeks(spark):
    bars = make_flat_bars([100, 101, 0, 100, 110, 104.5, 105], 5 * DAY)
    bars[-1] = bars[-1]._replace(high=120.0, low=90.0)
    result = columns(
        stop_target_outcomes(make_market_bars_df(spark, bars), target=0.1, stop=0.05)
    )
    assert result["outcome"] == ["target", "both", "target", "stop", "both", "open"]
    assert result["n_bars"] == [3, 4, 1, 1, 1, None]
    assert result["exit_ts"][0] == START + 20 * DAY
    with pytest.raises(ValueError):
        stop_target_outcomes(make_market_bars_df(spark, bars), stop=1)


def test_channel_lookback_covers_exact_number_of_weeks(spark):
    prices_by_ts = {
        START: 30.0,
        START + MINUTE: 10.0,
        START + 7 * DAY: 20.0,
        START + 21 * DAY + MINUTE: 25.0,
    }
    bars = [
        make_flat_bars([price], start=ts, volume=int(price))[0]
        for ts, price in prices_by_ts.items()
    ]
    rows = channel_breakouts(make_market_bars_df(spark, bars), (1, 3, 4)).collect()
    assert sorted(row[1:] for row in rows) == [
        *((bars[1].ts, weeks, "down", 10, 30, 30, 1, 10 / 30) for weeks in (1, 3, 4)),
        (bars[3].ts, 3, "up", 25, 20, 10, 2, 25 / 15),
    ]


def test_order_matches_trades_until_filled_or_expired(spark):
    directions_by_minute = {0: "bullish", 20: "bearish", 40: "bullish", 3000: "bearish"}
    orders_df = table(
        spark,
        [
            ("X|EQ", START + n * MINUTE, direction, 10.0)
            for n, direction in directions_by_minute.items()
        ],
        "series string, start_ts timestamp_ntz, direction string, close double",
    )
    trades = [
        (-1, 1.0, 9),
        (0, 11.0, 4),
        (16, 16.0, 2**62),
        (17, 1.0, 9),
        (20, 9.0, 3),
        (1440, 1.0, 9),
    ]
    ticks = [
        (n, 1, START + minute * MINUTE, START, *price_and_size, None)
        for n, (minute, *price_and_size) in enumerate(trades)
    ]
    instruments_df = table(
        spark,
        [(1, "X", "EQ")],
        "instrument_id long, symbol string, instrument_type string",
    )
    result = columns(
        fill_orders(
            orders_df, table(spark, ticks * 2, TICK_SCHEMA), instruments_df, 10
        ),
        "start_ts",
    )
    assert (result["filled"], result["slippage"]) == ([10, 3, 0], [4, 1, None])
    assert result["last_fill_ts"] == [START + 16 * MINUTE, START + 20 * MINUTE, None]


def test_corporate_actions_adjust_only_earlier_bars(spark):
    def make_action(day, ratio=None, dividend=None, symbol="X"):
        return symbol, "EQ", (START + day * DAY).date(), ratio, dividend

    effective_actions = [
        make_action(2, 2.0),
        make_action(5, dividend=4.0),
        make_action(5, dividend=10.0),
    ]
    noop_actions = [
        make_action(0, 5.0, 1.0),
        make_action(9, 0.0, 50.0),
        make_action(9, math.nan),
        make_action(9, 3.0, symbol="Y"),
    ]
    bars_df = make_market_bars_df(spark, make_flat_bars([80, 40, None, 36], 2 * DAY))
    result = columns(
        adjust_bars(
            bars_df, table(spark, effective_actions + noop_actions, ACTION_SCHEMA)
        )
    )
    assert result["price_factor"] == close_to([0.3375, 0.675, 0.675, 1])
    assert (result["close"], result["volume"]) == (
        close_to([27, 27, None, 36]),
        [200, 100, 100, 100],
    )

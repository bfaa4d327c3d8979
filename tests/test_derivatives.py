import datetime as dt
import itertools
import math
import random
from statistics import NormalDist

import numpy as np
import pytest

from tests.builders import MINUTE, START, Bar, make_market_bars_df, table
from tests.compare import run_sql
from wickline.functions import black_scholes
from wickline.functions.normal import normal_cdf
from wickline.models.option_activity import unusual_option_activity
from wickline.queries import sql_parts as sql
from wickline.queries.options import implied_volatility


def reference_black_scholes_price(option_type, spot, strike, years, volatility):
    cdf = NormalDist().cdf
    std_dev = volatility * math.sqrt(years)
    d1 = math.log(spot / strike) / std_dev + std_dev / 2
    call_price = spot * cdf(d1) - strike * cdf(d1 - std_dev)
    return call_price if option_type == "CE" else call_price - spot + strike


def test_normal_cdf_is_accurate_in_extreme_tails():
    points = np.linspace(-37, 9, 20_001)
    expected = [math.erfc(-point / math.sqrt(2)) / 2 for point in points]
    np.testing.assert_allclose(normal_cdf(points), expected, rtol=2e-13)
    assert normal_cdf(np.array([-np.inf, 0, np.inf])).tolist() == [0, 0.5, 1]


def test_solver_recovers_volatility_from_price():
    cases = itertools.product(
        [1e-3, 5, 900, 999, 1000, 1001, 1200, 1e5],
        [3e-8, 1e-4, 0.05, 2],
        [0.01, 0.2, 1.5, 4.99],
    )
    strike, years, volatility = map(np.array, zip(*cases))
    spot = np.full(len(strike), 1000.0)
    prices = [
        reference_black_scholes_price("CE", *case)
        for case in zip(spot, strike, years, volatility)
    ]
    time_value = prices - np.maximum(spot - strike, 0)
    actual = black_scholes.implied_volatility(time_value, spot, strike, years)
    expected = np.where(time_value >= black_scholes.MIN_TIME_VALUE, volatility, np.nan)
    np.testing.assert_allclose(actual, expected, rtol=1e-7)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_implied_volatility_reproduces_option_price(request, spark, tables):
    data_dir = request.getfixturevalue(f"{tables}_dir")
    select = """
        SELECT o.series, o.ts, o.instrument_type, o.close, u.close AS spot, o.strike,
               date_diff('second', o.ts, o.expiry + TIME '15:30') / (365 * 86400) AS years
        FROM known o JOIN known u ON u.instrument_id = o.underlying_id AND u.ts = o.ts
        WHERE o.instrument_type IN ('CE', 'PE')
          AND isfinite(o.strike) AND o.strike > 0 AND years > 0
    """
    known_cte = "known AS (FROM market JOIN listed USING (series, instrument_type) WHERE close > 0)"
    options = run_sql(
        sql.build_statement(sql.MARKET_CTE, sql.LISTED_CTE, known_cte, select), data_dir
    ).to_pylist()
    rows = implied_volatility(spark, data_dir).collect()
    rows_by_key = {(row.series, row.ts): row for row in rows}
    assert len(rows) == len(options)

    for series, ts, option_type, close, spot, strike, years in (
        row.values() for row in options
    ):
        row = rows_by_key[series, ts]
        assert (row.close, row.spot, row.strike) == (close, spot, strike)
        intrinsic = max(spot - strike if option_type == "CE" else strike - spot, 0)
        if (
            intrinsic + 0.001
            <= close
            <= reference_black_scholes_price(option_type, spot, strike, years, 5)
        ):
            repriced = reference_black_scholes_price(
                option_type, spot, strike, years, row.iv
            )
            assert repriced == pytest.approx(close, abs=1e-8)
        else:
            assert row.iv is None


def test_injected_anomalies_rank_highest_in_their_option_chain(spark):
    rng = random.Random(0)

    def generate_option_bars(symbol, scale, anomaly_cause=None):
        price, open_interest = 50.0, 1000 * scale
        for n in range(200):
            anomaly = anomaly_cause if n == 120 else None
            price += rng.gauss(0, 0.3) + 60 * (anomaly == "price")
            open_interest += round(scale * rng.uniform(1, 3)) * (
                300 if anomaly == "open_interest" else 1
            )
            volume = round(scale * rng.uniform(1, 3)) * (
                300 if anomaly == "volume" else 1
            )
            yield Bar(
                START + n * MINUTE, symbol, "CE", *[price] * 4, volume, open_interest
            )

    causes = ["volume", "open_interest", "price"]
    bars = [
        *(bar for cause in causes for bar in generate_option_bars(cause, 10, cause)),
        *generate_option_bars("big", 10**5),
    ]
    expiry = dt.date(2025, 7, 31)
    instruments_df = table(
        spark,
        [*((cause, "CE", 1, expiry) for cause in causes), ("big", "CE", 2, expiry)],
        "symbol string, instrument_type string, underlying_id bigint, expiry date",
    )
    activity_df = unusual_option_activity(
        make_market_bars_df(spark, bars), instruments_df
    )
    ranked = activity_df.filter("place <= 3").collect()
    anomalous_rows, baseline_rows = (
        [row for row in ranked if row.underlying_id == n] for n in (1, 2)
    )
    assert {(row.series, row.main_cause, row.ts) for row in anomalous_rows} == {
        (f"{cause}|CE", cause, START + 120 * MINUTE) for cause in causes
    }
    assert min(row.score for row in anomalous_rows) > 2 * max(
        row.score for row in baseline_rows
    )


def test_ranks_all_anomalies_in_one_option_chain(spark):
    rng = random.Random(0)
    anomaly_indices = range(30, 2030, 40)
    volumes = [
        rng.randint(10, 30) * (300 if n in anomaly_indices else 1) for n in range(2030)
    ]
    bars = [
        Bar(START + n * MINUTE, "X", "CE", volume=volume)
        for n, volume in enumerate(volumes)
    ]
    instruments_df = table(
        spark,
        [("X", "CE", 1, dt.date(2025, 7, 31))],
        "symbol string, instrument_type string, underlying_id bigint, expiry date",
    )
    ranked = (
        unusual_option_activity(make_market_bars_df(spark, bars), instruments_df)
        .orderBy("place")
        .collect()
    )
    assert {row.ts for row in ranked[:50]} == {
        START + n * MINUTE for n in anomaly_indices
    }
    assert [row.place for row in ranked] == list(range(1, len(ranked) + 1))
    assert all(prev.score >= curr.score for prev, curr in itertools.pairwise(ranked))

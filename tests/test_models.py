"""Tests that check models against brute force, synthetic ground truth or held-out data."""

import datetime as dt
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.builders import (
    DAY,
    MINUTE,
    START,
    columns,
    make_flat_bars,
    make_market_bars_df,
    table,
)
from tests.compare import assert_same_rows, run_sql
from wickline.functions.clock import timestamp_ntz_literal
from wickline.models import forecasts, session_shapes
from wickline.models.regimes import volatility_regimes
from wickline.models.similar_sessions import find_similar_sessions
from wickline.queries import inputs
from wickline.queries import sql_parts as sql
from wickline.schemas import CONSTITUENT
from wickline.sources.store import Store


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def recall_against_brute_force(neighbours_df, keys, closes):
    """Validate the neighbour lists and return their recall@5 against a brute-force search."""
    centred = closes - closes.mean(axis=1, keepdims=True)
    unit_vectors = centred / np.linalg.norm(centred, axis=1, keepdims=True)
    index_by_key = {key: n for n, key in enumerate(keys)}
    matches = (
        neighbours_df.toPandas().sort_values("place").groupby(["series", "trade_date"])
    )
    assert len(matches) == len(keys)
    hits = 0
    for key, rows in matches:
        distances = np.linalg.norm(
            unit_vectors - unit_vectors[index_by_key[key]], axis=1
        )
        match_indexes = [
            index_by_key[match] for match in zip(rows.match_series, rows.match_date)
        ]
        assert len(set(match_indexes) - {index_by_key[key]}) == 5
        assert rows.place.tolist() == [1, 2, 3, 4, 5]
        assert rows.distance.is_monotonic_increasing
        np.testing.assert_allclose(rows.distance, distances[match_indexes], atol=1e-9)
        hits += np.count_nonzero(
            distances[match_indexes] <= np.sort(distances)[5] + 1e-9
        )
    return hits / (5 * len(keys))


@pytest.mark.parametrize("count", [2400, 12_000])
def test_neighbour_search_has_high_recall_when_a_third_of_sessions_share_a_shape(
    spark, count
):
    rng = np.random.default_rng(0)
    closes = 100 + rng.normal(size=(count, 25)).cumsum(axis=1)
    closes[: count // 3] = closes[0] * rng.integers(1, 9, size=(count // 3, 1))
    keys = [
        (f"S{n % 40}", dt.date(2025, 1, 1) + (n // 40) * DAY)
        for n in range(len(closes))
    ]
    rows = [
        (*key, session_closes.tolist()) for key, session_closes in zip(keys, closes)
    ]
    sessions_df = table(
        spark, rows, "series string, trade_date date, closes array<double>"
    )
    neighbours_df = find_similar_sessions(sessions_df, tile_size=count // 24)
    assert recall_against_brute_force(neighbours_df, keys, closes) > 0.95


def test_session_clusters_are_compact_and_converged(spark, sample_dir, tmp_path):
    bars_df = inputs.load_bars_by_type(spark, sample_dir, CONSTITUENT)
    actual = session_shapes.build_session_clusters(bars_df, tmp_path).toPandas()
    query = """
        SELECT series, trade_date, sum(volume)::BIGINT AS day_volume,
               list(volume::DOUBLE ORDER BY hour) AS volumes
        FROM (SELECT series, ts::DATE AS trade_date, hour(ts) AS hour, sum(volume) AS volume
              FROM market WHERE instrument_type = 'N50_CONS' AND volume > 0 GROUP BY ALL)
        WHERE hour BETWEEN 9 AND 15 GROUP BY ALL HAVING count(*) = 7
    """
    expected = run_sql(
        sql.build_statement(sql.MARKET_CTE, query), sample_dir
    ).to_pandas()
    sessions = actual.merge(expected, on=["series", "trade_date", "day_volume"])
    assert len(sessions) == len(actual) == len(expected)

    profiles = np.stack(sessions.volumes / sessions.day_volume)
    centroids = np.stack(
        [profiles[sessions.cluster_no == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        sessions.distance, distances[sessions.index, sessions.cluster_no]
    )
    assert np.mean(distances.argmin(axis=1) == sessions.cluster_no) >= 0.99
    assert (sessions.distance**2).sum() <= 0.3 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()

    stored = columns(
        Store(spark, tmp_path).read(session_shapes.CLUSTERS_TABLE), "cluster_no"
    )
    np.testing.assert_allclose(stored["mean_profile"], centroids)
    assert stored["n_sessions"] == np.bincount(sessions.cluster_no).tolist()


def test_features_have_no_lookahead_bias(spark, awkward_dir):
    bars_df = inputs.load_bars_by_type(spark, awkward_dir, CONSTITUENT)
    cutoff = timestamp_ntz_literal(dt.datetime(2025, 2, 26, 11))
    past_df = bars_df.where(col("ts") <= cutoff)

    label_columns = ("went_up", "next_ts")
    with_future_df = forecasts.build_direction_examples(bars_df).where(
        col("ts") <= cutoff
    )
    assert_same_rows(
        with_future_df.drop(*label_columns),
        forecasts.build_direction_examples(past_df).drop(*label_columns),
    )

    factor = when(col("ts") == cutoff, 2).otherwise(1)
    perturbed_df = past_df.withColumn("volume", col("volume") * factor)
    assert_same_rows(
        forecasts.build_volume_examples(bars_df)
        .where(col("ts") <= cutoff)
        .drop("log_volume"),
        forecasts.build_volume_examples(perturbed_df).drop("log_volume"),
    )


def test_recovers_synthetic_regimes_at_any_volatility_level(spark):
    rng = np.random.default_rng(0)
    stressed = [20 <= day < 32 or 50 <= day < 56 for day in range(70)]

    def generate_bars(symbol, base_volatility, stress_factor):
        for day, is_stressed in enumerate(stressed):
            log_returns = rng.normal(
                0, base_volatility * (stress_factor if is_stressed else 1), 100
            )
            prices = 100 * np.exp(log_returns.cumsum())
            yield from make_flat_bars(prices, MINUTE, START + day * DAY, symbol=symbol)

    bars = [
        *generate_bars("quiet", 1e-4, 2.5),
        *generate_bars("wild", 1e-2, 2.5),
        *generate_bars("steady", 1e-3, 1),
    ]
    bars += [
        *make_flat_bars([5] * 9, DAY / 4, symbol="flat"),
        *make_flat_bars([None], symbol="blank"),
    ]
    regimes = (
        volatility_regimes(make_market_bars_df(spark, bars))
        .toPandas()
        .sort_values("trade_date")
    )
    actual = {
        name: (rows.regime == "stressed").tolist()
        for name, rows in regimes.groupby("series")
    }
    assert actual == {
        "quiet|EQ": stressed,
        "wild|EQ": stressed,
        "steady|EQ": [False] * 70,
        "flat|EQ": [False] * 3,
        "blank|EQ": [False],
    }
    unpriced = regimes[regimes.series == "blank|EQ"]
    priced = regimes[regimes.series != "blank|EQ"]
    assert priced.p_stressed.between(0, 1).all()
    assert unpriced.regime.tolist() == ["unknown"] and unpriced.p_stressed.isna().all()


def test_detects_crash_in_daily_bars(spark):
    noise = np.random.default_rng(0).normal(size=80)
    in_crash = np.array([30 <= day < 50 for day in range(80)])
    bars = [
        *make_flat_bars(
            np.exp((noise * np.where(in_crash, 0.08, 0.003)).cumsum()),
            DAY,
            symbol="crash",
        ),
        *make_flat_bars(np.exp((noise * 0.003).cumsum()), DAY, symbol="steady"),
    ]
    regimes = columns(
        volatility_regimes(make_market_bars_df(spark, bars)), "series", "trade_date"
    )["regime"]
    crash_stressed, steady_stressed = np.reshape(regimes, (2, 80)) == "stressed"
    assert (
        crash_stressed[in_crash].mean() >= 0.9
        and crash_stressed[~in_crash].mean() <= 0.05
    )
    assert not steady_stressed.any()

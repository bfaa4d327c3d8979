"""Test that the approximate queries stay within their documented error bounds."""

import bisect

import pytest

from tests.builders import START, table
from tests.compare import run_sql
from wickline.operators.sketches import most_traded_instruments
from wickline.queries import estimates
from wickline.queries import sql_parts as sql


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def index_rows_by_key(arrow_table, num_key_columns):
    """Return a dict mapping each row's first ``num_key_columns`` values to its remaining values."""
    rows = [tuple(row.values()) for row in arrow_table.to_pylist()]
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def test_volume_quantiles(spark, data_dir):
    statement = """
        SELECT instrument_type, hour(ts), list(volume ORDER BY volume) FROM bars
        WHERE ts IS NOT NULL AND instrument_type IS NOT NULL AND volume >= 0 GROUP BY ALL
    """
    exact = index_rows_by_key(run_sql(statement, data_dir), 2)
    estimated = index_rows_by_key(
        estimates.approx_volume_quantiles(spark, data_dir).toArrow(), 2
    )
    assert estimated.keys() == exact.keys()
    for key, (n_rows, *quantiles) in estimated.items():
        (volumes,) = exact[key]
        assert n_rows == len(volumes)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in volumes
            assert bisect.bisect_left(volumes, value) <= (probability + 0.001) * n_rows
            assert bisect.bisect_right(volumes, value) >= (probability - 0.001) * n_rows


def test_active_series(spark, data_dir):
    statement = """
        SELECT grain, date_trunc(grain, ts)::DATE, count(*),
               count(DISTINCT concat_ws('|', symbol, instrument_type))
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM bars)
        WHERE ts IS NOT NULL AND instrument_type <> 'EXT' AND volume > 0 GROUP BY ALL
    """
    exact = index_rows_by_key(run_sql(statement, data_dir), 2)
    estimated = index_rows_by_key(
        estimates.approx_active_series(spark, data_dir).toArrow(), 2
    )
    assert estimated == {
        key: (n_rows, pytest.approx(n_series, rel=0.05, abs=1))
        for key, (n_rows, n_series) in exact.items()
    }


def test_latest_macd(spark, data_dir):
    select = """
        SELECT series, ts, c, max(c) OVER whole - min(c) OVER whole AS price_range,
               ema_fast, ema_slow, macd.macd, macd_signal
        FROM macd WINDOW whole AS (PARTITION BY series) QUALIFY ts = max(ts) OVER whole
    """
    exact = index_rows_by_key(
        run_sql(sql.build_statement(sql.MARKET_CTE, sql.macd_cte(), select), data_dir),
        3,
    )
    estimated = index_rows_by_key(
        estimates.approx_latest_macd(spark, data_dir).toArrow(), 3
    )
    assert estimated == {
        key: pytest.approx(tuple(values), abs=1e-7 + 1e-4 * price_range)
        for key, (price_range, *values) in exact.items()
    }


def test_most_traded_instruments_when_cardinality_exceeds_sketch_capacity(spark):
    counts = {1: 15_000, 2: 500, 3: 399}
    ids = [id_ for id_, count in counts.items() for _ in range(count)]
    ids += range(100, 100 + 50_000 - len(ids))
    ticks_df = table(
        spark, [(id_, START) for id_ in ids], "instrument_id bigint, ts timestamp_ntz"
    )
    heavy_hitters = {
        row.instrument_id: row
        for row in most_traded_instruments(ticks_df.repartition(3)).collect()
    }
    assert heavy_hitters.keys() == {1, 2}
    for id_, row in heavy_hitters.items():
        assert (row.day_rows, row.approx_rows) == (
            50_000,
            pytest.approx(counts[id_], abs=50),
        )

"""Tests for the batch jobs' side outputs and their behavior on reruns and failures."""

import math

import pytest

from tests.builders import (
    DAY,
    START,
    Bar,
    columns,
    make_flat_bars,
    make_market_bars_df,
    random_prices,
    table,
)
from tests.failures import stopped_at_commit
from wickline.jobs import ingest, point_in_time, publish
from wickline.operators.chart import build_chart_dataset
from wickline.operators.indicators import indicator_table
from wickline.operators.packing import unpack_series
from wickline.schemas import TICK_SCHEMA, UPDATE_SCHEMA
from wickline.sources.store import Store


def make_small_market(days: int = 42) -> list[Bar]:
    """Return daily bars for five series, sorted by timestamp."""
    instrument_types = ["Index", "N50_CONS", "CE", "PE", "EQ"]
    return sorted(
        bar
        for seed, instrument_type in enumerate(instrument_types)
        for bar in make_flat_bars(
            random_prices(days, seed),
            DAY,
            instrument_type=instrument_type,
            open_interest=50,
        )
    )


def write_csv(path, bars):
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(",".join(map(str, bar)) for bar in bars))


def test_reruns_on_same_input_leave_one_copy_on_disk(spark, tmp_path):
    inbox = tmp_path / "inbox"
    root = tmp_path / "store"

    def run_job():
        return columns(publish.build_indicator_table_from_csv(spark, inbox, root))[
            "close"
        ]

    write_csv(inbox / "bars.csv", make_flat_bars([1, 2, 3]))
    with stopped_at_commit(committed=False):
        run_job()
    assert run_job() == run_job() == [1, 2, 3]
    assert (
        spark.read.parquet(
            str(root / publish.INDICATORS), recursiveFileLookup=True
        ).count()
        == 3
    )
    write_csv(inbox / "bars.csv", make_flat_bars([1, 2, 4]))
    assert run_job() == [1, 2, 4]


def test_rerun_overwrites_indicator_table_atomically(spark, tmp_path):
    def run_job(prices):
        return publish.build_indicator_table(
            table(spark, make_flat_bars(prices)), tmp_path, interval=3
        )

    run_job([10, 20, 30])
    with stopped_at_commit(committed=False):
        run_job([1, 3])
    assert columns(Store(spark, tmp_path).read(publish.INDICATORS))["ema_fast"] == [
        10,
        15,
        22.5,
    ]
    assert columns(run_job([1, 3]))["ema_fast"] == [1, 2]


def test_chart_lookup_reads_one_file_in_time_order(spark, tmp_path):
    bars = [
        bar
        for symbol in "ABCDEFGé"
        for bar in make_flat_bars([3, 1, 2], 5 * DAY, symbol=symbol)
    ]
    full_df = publish.build_chart_dataset(table(spark, bars), tmp_path)
    lookup_df = publish.lookup_chart(spark, tmp_path, "é|EQ")
    assert [row.close for row in lookup_df.collect()] == [3, 1, 2]
    assert len(lookup_df.inputFiles()) == 1 < len(full_df.inputFiles())
    assert publish.lookup_chart(spark, tmp_path, "unknown").count() == 0


def test_instrument_chart_is_time_ordered_with_market_wide_volume(spark, tmp_path):
    second_constituent = Bar(START, "Y", "N50_CONS", volume=11)
    write_csv(tmp_path / "bars.csv", [*make_small_market()[::-1], second_constituent])
    rows = publish.instrument_chart_from_csv(spark, str(tmp_path), "X|Index").collect()
    assert [row.ts for row in rows] == [START + n * DAY for n in range(42)]
    assert [row.volume for row in rows[:2]] == [111, 100]


def test_splits_options_and_other_bars_into_separate_tables(spark, tmp_path):
    publish.split_options(table(spark, make_small_market(1)), tmp_path)
    store = Store(spark, tmp_path)
    assert sorted(columns(store.read("option_bars"))["series"]) == ["X|CE", "X|PE"]
    assert sorted(columns(store.read("other_bars"))["series"]) == [
        "X|EQ",
        "X|Index",
        "X|N50_CONS",
    ]


def test_missing_and_short_arrays_unpack_to_null(spark, tmp_path):
    packed_df = publish.build_packed_closes(
        make_market_bars_df(spark, make_flat_bars([1, None, 3])), tmp_path
    )
    bars_df = make_market_bars_df(spark, [*make_flat_bars([9] * 4), Bar(symbol="Y")])
    unpacked_df = unpack_series(bars_df, packed_df, "ha_closes", "value")
    assert columns(unpacked_df, "series", "ts")["value"] == [1, None, 3, None, None]


def test_validation_passes_or_quarantines_every_row(spark, tmp_path):
    cases = [
        (
            Bar(symbol="a", low=0.0, close=math.inf),
            ["missing_price", "non_positive_price"],
        ),
        (Bar(symbol="b", high=9.0, open_interest=-1), ["bad_range", "negative_size"]),
        (Bar(symbol="c"), ["repeated_key"]),
        (Bar(START.replace(microsecond=5), "c"), ["repeated_key"]),
        *[(Bar(None, "d", volume=None), ["missing_key", "missing_volume"])] * 2,
    ]
    ingest.validate_bars(table(spark, [Bar(), *(bar for bar, _ in cases)]), tmp_path)
    store = Store(spark, tmp_path)
    assert list(map(tuple, store.read("passed_bars").collect())) == [Bar()]
    failed_rules = columns(store.read("quarantined_bars"), "symbol")["failed_rules"]
    assert failed_rules == [rules for _, rules in cases]


def test_invalid_ticks_are_quarantined_once_with_reason(spark, tmp_path):
    trades = [(1, 5.0, 2), (1, 4.0, 3), (1, math.nan, 1), (1, 5.0, 0), (2, 5.0, 1)]
    ticks = [
        (n, id_, START, START, *price_qty, None)
        for n, (id_, *price_qty) in enumerate(trades)
    ]
    instruments_df = table(
        spark,
        [(1, "X", "EQ")],
        "instrument_id bigint, symbol string, instrument_type string",
    )
    bars_df = ingest.build_bars_from_ticks(
        table(spark, ticks * 2, TICK_SCHEMA), instruments_df, tmp_path
    )
    assert list(map(tuple, bars_df.collect())) == [
        (START, "X", "EQ", 5, 5, 4, 4, 5, None, 2)
    ]
    reasons = columns(Store(spark, tmp_path).read("rejected_ticks"), "tick_id")[
        "reason"
    ]
    assert reasons == ["bad_price", "bad_quantity", "unlisted_instrument"]


def test_reads_chart_from_plain_parquet_in_time_order(spark, tmp_path):
    indicators_df = indicator_table(make_market_bars_df(spark, make_small_market(20)))
    indicators_df.drop("adr_ema").repartition(3).write.parquet(str(tmp_path / "table"))
    rows = publish.read_instrument_chart(spark, tmp_path / "table", "X|PE").collect()
    assert [row.ts for row in rows] == [START + n * DAY for n in range(20)]
    assert rows[13].sma == pytest.approx(sum(row.close for row in rows[:14]) / 14)
    assert {row.adr_ema for row in rows} == {None}
    assert publish.read_instrument_chart(spark, tmp_path / "table", "x|pe").count() == 0


def test_builds_point_in_time_indicators_from_one_revision_history(spark, tmp_path):
    bars = make_flat_bars([1, 2, 3], 7 * DAY)
    history_dir = tmp_path / "history"
    deletion = (1, START + 20 * DAY, "delete", *bars[1])
    point_in_time.write_revision_history(
        table(spark, bars), table(spark, [deletion], UPDATE_SCHEMA), history_dir
    )
    for days, closes in {8: [1, 2], 20: [1, 3]}.items():
        as_of = START + days * DAY
        df = point_in_time.build_indicators_as_of(
            spark, history_dir, as_of, tmp_path / "table"
        )
        assert (columns(df)["close"], columns(df)["ts_index"]) == (closes, [1, 2])
    assert Store(spark, history_dir).version == 1

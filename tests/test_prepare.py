import datetime as dt
import math

import pytest

from tests.builders import (
    MINUTE,
    START,
    Bar,
    columns,
    make_flat_bars,
    make_market_bars_df,
    table,
)
from wickline.operators import prepare
from wickline.operators.corrections import all_revisions, get_bars_as_of
from wickline.operators.index_volume import merge_index_bars, merged_bars_from_raw
from wickline.schemas import UPDATE_SCHEMA, MissingColumnsError


def test_deduplication_compares_versions_by_column_with_nulls_lowest(spark):
    versions = [
        Bar(volume=None, close=99.0),
        Bar(START.replace(microsecond=750_000), volume=5, open_interest=1, close=11.0),
        Bar(volume=5, open_interest=1, close=math.nan),
        Bar(volume=5, open_interest=None, close=98.0),
        Bar(volume=4, open_interest=9, close=97.0),
    ]
    result = columns(make_market_bars_df(spark, versions * 2))
    assert (result["ts"], result["close"]) == ([START], [11.0])


def test_series_keys_are_not_normalized(spark):
    bars = [
        Bar(symbol="X|1", instrument_type="PE"),
        Bar(symbol="X|1", instrument_type="CE"),
        Bar(symbol="X|1 ", instrument_type="CE"),
        Bar(symbol=None, instrument_type="PE"),
        Bar(symbol="Oil", instrument_type="Ext"),
    ]
    keys = columns(make_market_bars_df(spark, bars), "series")["series"]
    assert keys == ["Oil|Ext", "PE", "X|1 |CE", "X|1|CE", "X|1|PE"]


def test_market_and_external_bars_exclude_null_timestamp_or_type(spark):
    raw_df = table(
        spark,
        [Bar(ts=None), Bar(instrument_type=None), Bar(instrument_type="EXT"), Bar()],
    )
    assert columns(prepare.market_bars(raw_df))["series"] == ["X|EQ"]
    assert columns(prepare.prepare_external_bars(raw_df))["series"] == ["X|EXT"]


def test_timestamps_are_truncated_in_wall_clock_time(spark):
    pre_epoch_ts = dt.datetime(1969, 12, 31, 23, 59, 59, 999_999)
    new_york_dst_gap_ts = dt.datetime(2025, 3, 9, 2, 30, 0, 500_000)
    raw_df = table(spark, [Bar(pre_epoch_ts), Bar(new_york_dst_gap_ts), Bar(None)])
    result = columns(prepare.normalize_time(raw_df))
    expected_ts = [
        pre_epoch_ts.replace(microsecond=0),
        new_york_dst_gap_ts.replace(microsecond=0),
    ]
    assert result["ts"] == [*expected_ts, None]
    assert result["trade_date"] == [dt.date(1969, 12, 31), dt.date(2025, 3, 9), None]


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(MissingColumnsError, match="open_interest"):
        prepare.market_bars(table(spark, [Bar()]).drop("open_interest"))


def test_sort_bars_orders_by_series_then_timestamp(spark):
    bars = [Bar(START + n * MINUTE, symbol) for n in (2, 0, 1) for symbol in "bAa"]
    rows = [
        (row.series, row.ts)
        for row in prepare.sort_bars(make_market_bars_df(spark, bars)).collect()
    ]
    assert len(rows) == 9
    assert rows == sorted(rows)


def test_index_bars_use_constituent_volume_and_are_dropped_if_unmatched(spark):
    def make_bar(minute, symbol, volume):
        instrument_type = "Index" if symbol.startswith("I") else "N50_CONS"
        return Bar(START + minute * MINUTE, symbol, instrument_type, volume=volume)

    members = [
        make_bar(0, "A", 100),
        make_bar(0, "B", 250),
        make_bar(1, "A", 40),
        make_bar(1, "B", None),
    ]
    members += [make_bar(3, "A", None)]
    indexes = [
        make_bar(0, "I1", 0),
        make_bar(0, "I2", 0),
        make_bar(1, "I1", 7),
        make_bar(2, "I1", 9),
        make_bar(3, "I1", 9),
    ]
    merged_df = merge_index_bars(make_market_bars_df(spark, members * 2 + indexes))
    result = columns(merged_df, "instrument_type", "ts", "series")
    assert result["volume"] == [
        350,
        350,
        40,
        None,
        *(member.volume for member in members),
    ]


@pytest.mark.parametrize(
    ("minute", "closes"), [(1, [1]), (4, [1, 2]), (5, [7, 2]), (9, [7])]
)
def test_as_of_query_ignores_later_bars_and_corrections(spark, minute, closes):
    first, second = make_flat_bars([1, 2])
    updates = [
        (1, START + 5 * MINUTE, "upsert", *first._replace(close=7.0)),
        (2, START + 9 * MINUTE, "delete", *second),
    ]
    history_df = all_revisions(
        table(spark, [first, second]), table(spark, updates, UPDATE_SCHEMA)
    )
    assert (
        columns(get_bars_as_of(history_df, START + minute * MINUTE))["close"] == closes
    )


def test_raw_bar_filters_handle_series_key_collisions(spark):
    later_ts = START + MINUTE
    raw_df = table(
        spark,
        [
            Bar(START, "A|B", "Index", volume=1),
            Bar(START, "A", "B|Index", volume=2),
            Bar(later_ts, "A|B", "Index", volume=4),
            Bar(later_ts, None, "A|B|Index", volume=3),
            *(Bar(ts, "M", "N50_CONS", volume=9) for ts in (START, later_ts)),
        ],
    )
    assert columns(prepare.prepare_series_bars(raw_df, "A|B|Index"))["volume"] == [2, 4]
    assert columns(prepare.prepare_bars_by_type(raw_df, "Index"))["volume"] == [4]
    assert columns(merged_bars_from_raw(raw_df), "series", "ts")["volume"] == [
        2,
        9,
        9,
        9,
    ]

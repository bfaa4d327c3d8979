"""Tests for CSV loading with schema inference. All files, malformed ones included, are synthetic."""

import csv
import datetime as dt

import pytest
from pyspark.sql.functions import col

from tests.builders import columns, table
from tests.failures import stopped_at_commit
from wickline.cli import main
from wickline.functions.field_types import (
    FIELD_TYPES,
    TIMESTAMP,
    parse_field,
    infer_type_index,
)
from wickline.jobs import inferred_load, publish
from wickline.jobs.inferred_load import (
    ColumnTypeError,
    read_loaded_bars,
    read_loaded_records,
)
from wickline.sources.headed_csv import column_names
from wickline.sources.store import Store

UTC_OFFSET = dt.timedelta(hours=5, minutes=30)
SAMPLE_FIELDS_BY_TYPE = {
    "bigint": ["0", "-12", "+007", "9223372036854775807"],
    "double": ["9223372036854775808", "1.", ".5", "-1E-3", "NaN", "-Infinity"],
    "date": ["2024-02-29", "0001-01-01"],
    "timestamp_ntz": [
        "2025-03-09 02:30",
        "2025-03-09T02:30:00.123456789Z",
        "2025-03-09T02:30-04",
    ],
    "string": [
        " 1",
        "1d",
        "0x1F",
        "2,050",
        "2025-02-29",
        "2025-3-9",
        "2025-03-09T24:00",
        "1\n",
    ],
}
# The test session's time zone (New York) has a DST gap from 02:00 to 03:00 on this date.
TIMESTAMP_CASES = {
    "2025-03-09": "2025-03-09 00:00:00",
    "2025-03-09 02:30": "2025-03-09 02:30:00",
    "2025-03-09T02:30:01,25+05:30": "2025-03-09 02:30:01.25",
    "2025-03-08T21:00:00.000001Z": "2025-03-09 02:30:00.000001",
    "2025-03-09 02:30:00-0030": "2025-03-09 08:30:00",
    "2025-03-09 02:30:00+14": "2025-03-08 18:00:00",
    "0000-12-31 18:30:00Z": "0001-01-01 00:00:00",
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes files to a store's inbox, loads them and returns its path."""

    def load(files, store_name="store"):
        inbox = tmp_path / f"inbox of {store_name}"
        inbox.mkdir(exist_ok=True)
        for name, text in files.items():
            (inbox / name).write_bytes(text.encode())
        inferred_load.load_with_inferred_schema(
            spark, inbox, tmp_path / store_name, UTC_OFFSET
        )
        return tmp_path / store_name

    return load


def test_infers_first_matching_field_type(spark):
    expected_types = {
        text: dtype for dtype, texts in SAMPLE_FIELDS_BY_TYPE.items() for text in texts
    }
    df = table(spark, [(text,) for text in expected_types], "text string")
    type_indexes = df.select("text", infer_type_index(col("text"))).collect()
    assert {text: FIELD_TYPES[index] for text, index in type_indexes} == expected_types


def test_converts_timestamps_to_exchange_local_time(spark):
    df = table(spark, [(text,) for text in TIMESTAMP_CASES], "text string")
    parsed = parse_field(col("text"), TIMESTAMP, UTC_OFFSET).cast("string")
    assert dict(df.select("text", parsed).collect()) == TIMESTAMP_CASES


def test_normalizes_headers_to_unique_column_names():
    headers = [" Close", "CLOSE", "", "close_2", "_file"]
    assert column_names(headers, ["_file"]) == [
        "close",
        "close_2",
        "_c2",
        "close_2_2",
        "_file_2",
    ]


def test_type_widening_is_independent_of_load_order(spark, deliver):
    files = [
        {"a.csv": "id,Code,Lots,When,Void\n1,007,2,2025-03-09,\n"},
        {"b.csv": "ID,code,lots,when\n2,1.50,0.5,2025-03-08T21:00:00Z\n"},
        {"c.csv": "id,CODE,part,a.`b\n3,2025-01-01,x,\n4,,y,1e3\n"},
    ]
    forward_root, reverse_root = (
        [deliver(file, store_name) for file in ordered_files][-1]
        for store_name, ordered_files in {
            "forwards": files,
            "backwards": files[::-1],
        }.items()
    )
    expected = {
        "id": [1, 2, 3, 4],
        "code": ["007", "1.50", "2025-01-01", None],
        "lots": [2.0, 0.5, None, None],
        "part": [None, None, "x", "y"],
        "a.`b": [None, None, None, 1000.0],
        "when": [dt.datetime(2025, 3, 9), dt.datetime(2025, 3, 9, 2, 30), None, None],
        "void": [None] * 4,
    }
    forward_df = read_loaded_records(spark, forward_root)
    reverse_df = read_loaded_records(spark, reverse_root)
    assert columns(forward_df, "id") == columns(reverse_df, "id") == expected
    assert forward_df.dtypes == reverse_df.dtypes and forward_df.columns == list(
        expected
    )

    history_df = Store(spark, forward_root).read(inferred_load.COLUMN_HISTORY)
    code_history = columns(history_df.filter("column_name = 'code'"), "delivery")
    assert code_history["column_type"] == ["bigint", "double", "string"]
    assert code_history["change"] == ["added", "widened", "widened"]

    overridden = columns(
        read_loaded_records(spark, forward_root, {"when": "string", "void": "date"}),
        "id",
    )
    assert overridden["when"][:2] == ["2025-03-09", "2025-03-08T21:00:00Z"]
    with pytest.raises(ColumnTypeError, match="lots is double"):
        read_loaded_records(spark, forward_root, {"lots": "bigint"})


def test_widening_rewrites_only_affected_batches_and_recovers_from_failed_commit(
    spark, deliver
):
    deliver({"1.csv": "id\n1\n"})
    root = deliver({"2.csv": "id,size\n2,5\n"})
    unaffected_path, bigint_path = Store(spark, root).paths(inferred_load.RECORDS)
    with stopped_at_commit(committed=False):
        deliver({"3.csv": "id,size\n3,5.5\n"})
    assert read_loaded_records(spark, root).dtypes == [
        ("id", "bigint"),
        ("size", "bigint"),
    ]

    version = Store(spark, deliver({})).version
    assert Store(spark, deliver({})).version == version
    assert columns(read_loaded_records(spark, root), "id")["size"] == [None, 5, 5.5]
    paths = Store(spark, root).paths(inferred_load.RECORDS)
    assert unaffected_path in paths and bigint_path not in paths


def test_preserves_text_verbatim_and_quarantines_malformed_records(
    spark, tmp_path, deliver
):
    single_line = [" padded ", 'a,"b"', '""', "back\\", "#hash", "é😀", "null", "a\0b"]
    multiline = ["two\nlines", "\r", "a\r\n\nb", *single_line]
    files = {"empty.csv": "", "only header.csv": "id,text"}
    for name, texts, first_id in (
        ("[1]%20+.csv", single_line, 0),
        ("{2}.csv", multiline, 100),
    ):
        with open(tmp_path / "draft", "w+", newline="", encoding="utf-8") as tmp_file:
            writer = csv.writer(
                tmp_file, lineterminator="\n", quoting=csv.QUOTE_NONNUMERIC
            )
            writer.writerows([("id", "text"), *enumerate(texts, first_id)])
            tmp_file.seek(0)
            files[name] = tmp_file.read()
    files["bad.csv"] = (
        "﻿Text,Id\r\nx,200\r\n\r\nTEXT,ID\r\nshort\r\n" + "," * 30_000 + "\r\nx,200"
    )
    root = deliver(files)
    loaded = columns(read_loaded_records(spark, root), "id")
    assert (
        loaded["text"] == [*single_line, *multiline, "x", "x"]
        and loaded["id"][-1] == 200
    )
    rejected = columns(Store(spark, root).read(inferred_load.REJECTED_RECORDS), "text")
    assert rejected["text"] == ["," * 30_000, "TEXT,ID", "short"]
    assert rejected["defect"] == [
        "wrong_field_count",
        "repeated_header",
        "wrong_field_count",
    ]


def test_builds_indicator_table_from_daily_bars_with_extra_columns(
    spark, tmp_path, capsys
):
    inbox, loaded_dir, store_dir = (
        str(tmp_path / name) for name in ("inbox", "loaded", "store")
    )
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "daily.csv").write_text(
        "Venue,Timestamp,symbol,instrument_type,Open,High,Low,Close,Volume,OpenInterest\n"
        "QX,2025-07-21,0700,EQ,10,12,9,11,100.0,\n"
    )
    main(["load", "--csv", inbox, "--store", loaded_dir, "--utc-offset", "+05:30"])
    assert "timestamp\tdate\nsymbol\tbigint" in capsys.readouterr().out
    assert read_loaded_bars(spark, loaded_dir).first()[-3:] == (100, None, "QX")
    main(["indicators", "--loaded", loaded_dir, "--store", store_dir, "--clustered"])
    [row] = publish.read_stored_indicators(spark, store_dir, ["0700|EQ"]).collect()
    assert (row.ts, row.close, row.volume) == (dt.datetime(2025, 7, 21), 10.5, 100)

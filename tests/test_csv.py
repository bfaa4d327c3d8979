import csv
import datetime as dt

from tests.builders import (
    DAY,
    START,
    Bar,
    columns,
    make_flat_bars,
    make_market_bars_df,
    table,
)
from wickline.jobs.export import export_sorted_csv, read_export
from wickline.jobs.ingest import REJECTED_LINES, SKIPPED_LINES, load_csv
from wickline.sources.store import Store
from wickline.sources.vendor_csv import read_lines, write_lines

HEADER = "Timestamp,symbol,instrument_type,Open,High,Low,Close,Volume,OpenInterest"

# Synthetic malformed lines, mapped to their expected rejection reasons.
MALFORMED_LINE_REASONS = {
    "2025-02-29 09:15:00,A,EQ,1,1,1,1,1,1": "bad_ts",
    "2025-07-21 24:00:00,A,EQ,1,1,1,1,1,1": "bad_ts",
    "2025-07-21 09:15:00+05:30,A,EQ,1,1,1,1,1,1": "bad_ts",
    "2025-7-21 09:15:00,A,EQ,1,1,1,1,1,1": "bad_ts",
    "2025-07-21 09:15:00,A,EQ,Infinity,1,1,1,1,1": "bad_open",
    "2025-07-21 09:15:00,A,EQ,1,1,1,1 ,1,1": "bad_close",
    '2025-07-21 09:15:00,A,EQ,1,1,1,1,"2,050",1': "bad_volume",
    "2025-07-21 09:15:00,A,EQ,1,1,1,1,1,0.5": "bad_open_interest",
    "2025-07-21 09:15:00,A,EQ,1,1,1,1,1": "wrong_field_count",
    "2025-07-21 09:15:00,A,EQ,1,1,1,1,1,1,": "wrong_field_count",
    '2025-07-21 09:15:00,"A,EQ,1,1,1,1,1,1': "wrong_field_count",
    "," * 30_000: "wrong_field_count",
    " ": "wrong_field_count",
}


def test_every_line_is_accepted_rejected_or_skipped(spark, tmp_path):
    valid_lines = [
        "2025-07-21 09:15:00.750,X|1|24-07-2025,PE,10,12,9,11,100,999",
        '2025-07-21T09:16:00," Crude, ""light"" ø ",EXT,NaN,,-0.5,70.25,-1,',
    ]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "no header+1%.csv").write_text(
        "\r\n".join([*valid_lines, "", HEADER.lower()]), "utf-8"
    )
    (input_dir / "broken.csv").write_text(
        "\n".join([HEADER, *MALFORMED_LINE_REASONS]), "utf-8-sig"
    )

    for _ in range(2):
        accepted_df = load_csv(spark, str(input_dir), str(tmp_path / "store"))

    assert {row.file_name for row in accepted_df.collect()} == {"no header+1%.csv"}
    assert sorted(map(tuple, accepted_df.drop("file_name").collect())) == [
        (
            START.replace(microsecond=750_000),
            "X|1|24-07-2025",
            "PE",
            10,
            12,
            9,
            11,
            100,
            999,
        ),
        (
            START.replace(minute=16),
            ' Crude, "light" ø ',
            "EXT",
            None,
            None,
            -0.5,
            70.25,
            -1,
            None,
        ),
    ]
    store = Store(spark, tmp_path / "store")
    rejected = sorted(map(tuple, store.read(REJECTED_LINES).collect()))
    assert rejected == sorted(
        ("broken.csv", *line) for line in MALFORMED_LINE_REASONS.items()
    )
    assert store.read(SKIPPED_LINES).count() == 3


def test_each_file_is_parsed_using_its_own_header(spark, tmp_path):
    reordered_header = 'note,Close,"Open",High,Low,OpenInterest,VOLUME,symbol,instrument_type,Timestamp'
    standard_line = f"{START},X,PE,10,12,9,11,100,999"
    # Some of these lines and headers are intentionally malformed.
    files = {
        "a/day.csv": [HEADER, standard_line, *MALFORMED_LINE_REASONS],
        "b/day.csv": [
            reordered_header,
            f'"one, ""two""",11,10,12,9,999,100,"X",PE,{START}',
            f",11,10,12,9,999,10.6,X,PE,{START}",
            standard_line,
            "",
            reordered_header.upper(),
        ],
        "twice.csv": [f"{HEADER},close", f"{standard_line},11"],
        "spaced.csv": [HEADER.replace("Low", " Low"), HEADER, standard_line],
    }
    for name, lines in files.items():
        (tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "inbox" / name).write_text("\n".join(lines))

    accepted_df = load_csv(
        spark, str(tmp_path / "inbox"), str(tmp_path / "store"), by_header=True
    )
    assert (
        accepted_df.collect()
        == [("day.csv", START, "X", "PE", 10, 12, 9, 11, 100, 999)] * 2
    )
    store = Store(spark, tmp_path / "store")
    expected = [
        *(("day.csv", *line) for line in MALFORMED_LINE_REASONS.items()),
        ("day.csv", files["b/day.csv"][2], "bad_volume"),
        ("day.csv", standard_line, "wrong_field_count"),
        *(
            (name, line, "bad_header")
            for name in ("twice.csv", "spaced.csv")
            for line in files[name]
        ),
    ]
    assert sorted(store.read(REJECTED_LINES).collect()) == sorted(expected)
    skipped = columns(store.read(SKIPPED_LINES), "line_text")["line_text"]
    assert skipped == sorted(["", HEADER, reordered_header, reordered_header.upper()])


def test_restoring_archive_preserves_file_names_and_line_order(spark, tmp_path):
    names = ["plain.csv", "_a/b: ü+%~*.csv.gz", "बाज़ार" * 13 + ".csv"]
    lines = [
        (name, line_no, f"line {line_no:03}")
        for name in names
        for line_no in range(200, 0, -1)
    ]
    archive_df = table(
        spark, lines, "file_name string, line_no bigint, line_text string"
    )
    write_lines(archive_df, str(tmp_path))

    part_files = sorted((tmp_path / "file_name=plain.csv").rglob("part-*"))
    text = "".join(part_file.read_text() for part_file in part_files)
    assert text.splitlines() == [f"line {line_no:03}" for line_no in range(1, 201)]
    read_back = sorted(map(tuple, read_lines(spark, str(tmp_path)).collect()))
    assert read_back == sorted((name, text) for name, _, text in lines)


def test_csv_export_is_sorted_and_round_trips(spark, tmp_path):
    symbols = [
        "b",
        "B",
        " a, b ",
        'say "x"',
        "tail\\",
        "é",
        "\U0001f4c8",
        "Ａ",
        "x\r\ny",
        "x\ry",
    ]
    prices = [0.1, None, 1e-7, 12345678.9] * 5
    bars = [
        bar
        for symbol in symbols
        for bar in make_flat_bars(prices, DAY, symbol=symbol, volume=None)
    ]
    bars.append(Bar(dt.datetime(2025, 3, 9, 2, 30), "z", "EQ "))
    export_sorted_csv(make_market_bars_df(spark, bars), str(tmp_path / "out"))

    exported_rows = []
    for path in sorted((tmp_path / "out").glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            exported_rows += [
                (int(row["row_no"]), row["series"]) for row in csv.DictReader(file)
            ]
    expected = sorted(
        (f"{bar.symbol}|{bar.instrument_type}", bar.ts, bar.close) for bar in bars
    )
    assert exported_rows == [(row_no, row[0]) for row_no, row in enumerate(expected, 1)]

    read_back = columns(read_export(spark, str(tmp_path / "out")), "row_no")
    assert (
        list(zip(read_back["series"], read_back["ts"], read_back["close"])) == expected
    )
    assert read_back["bar_index"][:22] == [*range(1, 21), 1, 2]

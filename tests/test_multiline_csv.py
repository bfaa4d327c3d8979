"""Tests for parallel parsing of multiline CSV. All files, malformed ones included, are synthetic."""

import csv
import io
import random

import pytest

from tests.builders import columns
from tests.plans import settings
from wickline.sources.headed_csv import ORIGIN, read_records
from wickline.sources.multiline_csv import read_multiline_records


def override_split_size(spark, n_bytes):
    file_conf = {
        "maxPartitionBytes": n_bytes,
        "openCostInBytes": 0,
        "maxPartitionNum": 8,
    }
    return settings(
        spark,
        {f"spark.sql.files.{name}": str(value) for name, value in file_conf.items()},
    )


def write_csv_files(directory, texts):
    for index, text in enumerate(texts):
        (directory / f"{index}.csv").write_bytes(text.encode())
    return [(directory / f"{index}.csv").as_uri() for index in range(len(texts))]


def generate_random_csv(seed, line_end):
    """Generate CSV with special characters in quoted fields and literal quotes in unquoted ones."""
    rng = random.Random(seed)

    def generate_field():
        if rng.random() < 0.3:
            return "".join(["5", *rng.choices('a" é', k=rng.randrange(4))])
        tokens = rng.choices(
            ["a", ",", '""', "\n", "\r\n", "\r", "😀"], k=rng.choice([1, 5, 60])
        )
        return '"{}"'.format("".join(tokens))

    records = [
        f"{seed}-{index:03d},{generate_field()},{generate_field()}"
        for index in range(40)
    ]
    header = 'id,"two\nlines",note'
    return line_end + "".join(
        text + line_end * rng.randint(1, 2) for text in [header, *records]
    )


@pytest.mark.parametrize("split_bytes", [23, 1 << 20])
def test_matches_sequential_parser_for_any_split_size(spark, tmp_path, split_bytes):
    texts = [
        generate_random_csv(seed, line_end)
        for seed, line_end in enumerate(["\n", "\r\n", "\r"])
    ]
    reference_rows = [
        row for text in texts for row in csv.reader(io.StringIO(text, newline=""))
    ]
    with override_split_size(spark, split_bytes):
        records = read_records(spark, write_csv_files(tmp_path, texts))
    assert records.places == {"id": 0, "two\nlines": 1, "note": 2}
    rows = records.rows.orderBy("id").collect()
    assert [list(row[1:]) for row in rows] == [
        row for row in reference_rows if row and row[0] != "id"
    ]
    assert {row[ORIGIN].defect for row in rows} == {None}


def test_unclosed_quote_invalidates_only_its_own_line(spark, tmp_path):
    text = '\ufeffid,note\n1,"a\nb"\nID,NOTE\n2\n3,"open\n4,plain\n\n5,last'
    with override_split_size(spark, 9):
        df = read_records(spark, write_csv_files(tmp_path, [text])).rows
    actual = columns(
        df.select("id", "note", f"{ORIGIN}.defect", f"{ORIGIN}.text"), "id"
    )
    assert list(zip(actual["defect"], actual["text"])) == [
        (None, None),
        ("wrong_field_count", "2"),
        ("unclosed_quote", '3,"open'),
        (None, None),
        (None, None),
        ("repeated_header", "ID,NOTE"),
    ]
    assert [actual["note"][index] for index in (0, 3, 4)] == ["a\nb", "plain", "last"]


def test_does_not_merge_lines_when_quoted_span_exceeds_max_bytes(spark, tmp_path):
    lines = [
        "id,note",
        '0,"open',
        *(f"{index},plain" for index in range(1, 40)),
        '40,late"',
    ]
    paths = write_csv_files(tmp_path, ["\n".join([*lines, '41,"a\nb"'])])
    records = read_multiline_records(spark, paths, max_bytes=100).collect()
    assert sorted(row.text for row in records) == sorted([*lines, '41,"a\nb"'])
    assert [row.text for row in records if row.is_unclosed] == ['0,"open']
    assert [row.text for row in records if row.is_header] == ["id,note"]

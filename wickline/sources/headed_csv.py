"""Read CSV files with arbitrary layouts as string columns named after their headers.

Files are comma-separated UTF-8, quoted as in RFC 4180. Files with the same header share one scan,
which splits a large file across many tasks. Files with multiline fields are also read in parallel,
once ``multiline_csv`` has found their record boundaries.
"""

import csv
import itertools
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from operator import and_
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    from_csv,
    inline,
    isnotnull,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from wickline.plans.scratch import materialize
from wickline.sources.filesystem import escape_glob
from wickline.sources.multiline_csv import (
    has_content,
    has_unclosed_quote,
    read_multiline_records,
)

# Name of the (file, defect, text) struct column added to every record. The last two fields are null
# for well-formed records.
ORIGIN = "_origin"


class CsvRecords(NamedTuple):
    """String columns plus ``ORIGIN``, and each column's lowest position across all headers."""

    rows: DataFrame
    places: dict[str, int]


def named(name: str) -> Column:
    """Return the column with this exact name, which may contain dots and backticks."""
    return col("`{}`".format(name.replace("`", "``")))


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """List the URLs of non-empty files under ``directory`` as ``file``, without opening them."""
    files_df = spark.read.load(str(directory), "binaryFile", recursiveFileLookup=True)
    return files_df.select(col("_metadata.file_path").alias("file"))


def read_records(
    spark: SparkSession, files: Sequence[str], reserved: Iterable[str] = ()
) -> CsvRecords | None:
    """Read the records of all ``files``, or return None if they contain only blank lines.

    Empty fields and columns missing from a file are null. A record is malformed if its field count
    differs from the header's, it repeats the header, or it has an unclosed quote.
    """
    layout_dfs, positions = [], {}
    for layout, parsed_df in _parse_by_layout(spark, files):
        names = column_names(_header_names(layout), [ORIGIN, *reserved])
        layout_dfs.append(_with_origin(parsed_df, layout).toDF(ORIGIN, *names))
        for position, name in enumerate(names):
            positions[name] = min(position, positions.get(name, position))
    if not layout_dfs:
        return None
    return CsvRecords(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), layout_dfs),
        positions,
    )


def column_names(headers: Sequence[str], reserved: Iterable[str] = ()) -> list[str]:
    """Trim and lowercase header names, naming blanks by position and numbering duplicates."""
    names, used_names = [], set(reserved)
    for position, header in enumerate(headers):
        base_name = header.strip().lower() or f"_c{position}"
        candidates = itertools.chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in itertools.count(2))
        )
        names.append(next(name for name in candidates if name not in used_names))
        used_names.add(names[-1])
    return names


def _parse_by_layout(
    spark: SparkSession, files: Sequence[str]
) -> Iterator[tuple[Row, DataFrame]]:
    """Yield each layout with its parsed fields plus ``file``, ``misfit`` and ``unclosed``."""
    multiline_files = []
    for layout in _detect_layouts(_read_lines(spark, files)):
        if layout.has_open_quote:
            multiline_files += layout.files
        else:
            yield layout, _scan_layout(spark, layout)
    if multiline_files:
        records_df = materialize(
            read_multiline_records(spark, _to_hadoop_paths(multiline_files))
        )
        for layout in _detect_layouts(
            records_df.withColumn("turn", when(col("is_header"), 0))
        ):
            yield layout, _parse_records(records_df, layout)


def _read_lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read the files as lines. A file's header is its line with the lowest non-null ``turn``."""
    line = col("value")
    is_header_candidate = (col("_metadata.file_block_start") == 0) & has_content(line)
    return spark.read.text(_to_hadoop_paths(files)).select(
        col("_metadata.file_path").alias("file"),
        line.alias("text"),
        when(is_header_candidate, monotonically_increasing_id()).alias("turn"),
        has_unclosed_quote(line).alias("is_unclosed"),
    )


def _detect_layouts(text_df: DataFrame) -> list[Row]:
    """Group files by ``header`` and ``has_open_quote``, with each group's maximum text length."""
    return (
        text_df.groupBy("file")
        .agg(
            min_by("text", "turn").alias("header"),
            array_contains(collect_set("is_unclosed"), True).alias("has_open_quote"),
            F.max(octet_length("text")).alias("longest"),
        )
        .filter(isnotnull("header"))
        .groupBy("header", "has_open_quote")
        .agg(collect_list("file").alias("files"), F.max("longest").alias("longest"))
        .collect()
    )


def _scan_layout(spark: SparkSession, layout: Row) -> DataFrame:
    records_df = spark.read.options(**_csv_options(layout)).csv(
        _to_hadoop_paths(layout.files), _schema(layout)
    )
    return records_df.selectExpr(
        "*", "_metadata.file_path AS file", "string(NULL) AS unclosed"
    )


def _parse_records(records_df: DataFrame, layout: Row) -> DataFrame:
    return records_df.filter(col("file").isin(layout.files) & ~col("is_header")).select(
        inline(array(from_csv("text", _schema(layout), _csv_options(layout)))),
        "file",
        when(col("is_unclosed"), col("text")).alias("unclosed"),
    )


def _with_origin(records_df: DataFrame, layout: Row) -> DataFrame:
    headers = _header_names(layout)
    field_names = _fields(layout)
    header_matches = (
        lower(name) == header.lower()
        for name, header in zip(field_names, headers)
        if header
    )
    is_header = reduce(and_, header_matches, lit(any(headers)))
    error_reason = (
        when(isnotnull("unclosed"), "unclosed_quote")
        .when(isnotnull("misfit"), "wrong_field_count")
        .when(is_header, "repeated_header")
    )
    text = coalesce("unclosed", "misfit", when(is_header, concat_ws(",", *field_names)))
    return records_df.select(
        struct("file", error_reason.alias("defect"), text.alias("text")), *field_names
    )


def _header_names(layout: Row) -> list[str]:
    return next(csv.reader([layout.header]))


def _fields(layout: Row) -> list[str]:
    return [f"field{position}" for position in range(len(_header_names(layout)))]


def _schema(layout: Row) -> str:
    return ", ".join(f"{name} string" for name in [*_fields(layout), "misfit"])


def _csv_options(layout: Row) -> dict[str, str]:
    return {
        "header": "true",
        "escape": '"',
        # If unset, this defaults to the NUL character, which is then dropped from quoted fields.
        "charToEscapeQuoteEscaping": '"',
        "columnNameOfCorruptRecord": "misfit",
        # The parser fails the whole job on a record with more fields than this.
        "maxColumns": str(layout.longest + 20480),
    }


def _to_hadoop_paths(files: Sequence[str]) -> list[str]:
    return [escape_glob(unquote(file)) for file in files]

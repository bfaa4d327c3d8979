"""Read the vendor's CSV files with strict validation against the bar schema.

Spark's CSV reader is permissive: it accepts other date formats and ``"2,050"`` as a number, drops
the first line unchecked and treats repeated headers as data. Files are therefore read as lines,
split with ``from_csv`` and cast here, which also preserves the exact text of rejected lines.

A file is stored either under its own name or as part files in a ``file_name=<name>`` subdirectory.
There the name is URL-encoded with ``~`` for ``%``, and long names continue in nested directories.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    from_csv,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from wickline.functions.prices import finite_or_null
from wickline.plans.joins import join_lookup
from wickline.plans.scratch import materialize
from wickline.schemas import BAR_SCHEMA, PRICE_COLUMNS, VENDOR_COLUMN_NAMES

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"

# The pattern a field must match to be parsed as each type. The cast then rejects overflows and
# invalid calendar dates.
_TYPE_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?|NaN",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?",
}

_INFERRED_TYPE_NAMES = {
    "bigint": "bigint",
    "double": "double",
    "timestamp_ntz": "timestamp",
}
_COMPATIBLE_TYPES = {
    "bigint": ["bigint"],
    "double": ["bigint", "double"],
    "timestamp_ntz": ["timestamp"],
}

_COLUMN_TYPES = {field.name: field.dataType.simpleString() for field in BAR_SCHEMA}

# File systems limit directory names to 255 bytes.
_MAX_NAME_SEGMENT_LENGTH = 240
_FILE_NAME_PATH_PATTERN = r"/file_name=([^/]+(?:/more\d+=-[^/]*)*)/[^/]+$"

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_BAR_LINE_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(BAR_SCHEMA) - 1}}}\z"
)
_EMPTY_OR_HEADER_PATTERN = r'(?i)\A(?:\z|("?)timestamp\1(?:,|\z))'


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read every line of every file under ``directory`` as ``file_name`` and ``line_text``."""
    return _select_lines_with_file_name(
        spark.read.text(str(directory), recursiveFileLookup=True)
    )


def stream_lines(
    spark: SparkSession, directory: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of files as they arrive, with the same schema as ``read_lines``."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _select_lines_with_file_name(
        reader.text(str(directory), recursiveFileLookup=True)
    )


def fingerprint(spark: SparkSession, directory: str, by_header: bool = False) -> str:
    """Return a short fingerprint that changes whenever the result of ``parse_files`` does."""
    # Parsing by header depends on line order, which only the parsed values reflect.
    lines_df = (
        parse_files_by_header(spark, directory)
        if by_header
        else read_lines(spark, directory)
    )
    checksum = F.sum(xxhash64(*lines_df.columns).cast("decimal(38, 0)"))
    return "{} lines, checksum {}".format(*lines_df.agg(count("*"), checksum).first())


def write_lines(lines_df: DataFrame, directory: str) -> None:
    """Restore files from an archive table of ``file_name``, ``line_no`` and ``line_text``.

    A large file is written as consecutive part files by multiple tasks.
    """
    encoded_name = translate(
        replace(url_encode("file_name"), lit("*"), lit("%2A")), "%", "~"
    )
    max_name_length = lines_df.agg(F.max(length(encoded_name))).first()[0] or 0
    partition_cols = {
        "file_name": substring(encoded_name, 1, _MAX_NAME_SEGMENT_LENGTH)
    } | {
        f"more{level}": concat(
            lit("-"), substring(encoded_name, start + 1, _MAX_NAME_SEGMENT_LENGTH)
        )
        for level, start in enumerate(
            range(_MAX_NAME_SEGMENT_LENGTH, max_name_length, _MAX_NAME_SEGMENT_LENGTH)
        )
    }
    (
        lines_df.withColumns(partition_cols)
        .repartitionByRange(*partition_cols, "line_no")
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line_text")
        .write.partitionBy(*partition_cols)
        .mode("append")
        .text(str(directory))
    )


def parse_files(
    spark: SparkSession, directory: str, by_header: bool = False
) -> DataFrame:
    """Parse all files under ``directory``, mapping fields to columns by position or by header."""
    return (
        parse_files_by_header(spark, directory)
        if by_header
        else parse_lines(read_lines(spark, directory))
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add the typed bar columns, an ``outcome`` and, for rejected lines, a ``reason``.

    Empty lines and headers are skipped wherever they appear. Any other line is accepted if it has
    nine fields that are each empty or well formed. Values are not trimmed, and NaN becomes null.
    """
    return _cast_and_validate_fields(
        _with_parsed_fields(lines_df), lit("wrong_field_count")
    )


def parse_files_by_header(spark: SparkSession, directory: str) -> DataFrame:
    """Parse files under ``directory`` like ``parse_lines``, using each first line as the header.

    The header must name each bar column exactly once, in any order and case, or all of the file's
    lines are rejected. Extra columns are ignored, but each line must match the header's field count.
    """
    text_df = spark.read.text(str(directory), recursiveFileLookup=True)
    lines_df = join_lookup(
        _select_lines_with_file_name(text_df, _file()),
        materialize(_parse_header_layouts(text_df)),
        ["file"],
        "left",
    )
    values = {
        name: _unquote_cell(get("cells", col("places")[name])) for name in _COLUMN_TYPES
    }
    fields = struct(*(value.alias(name) for name, value in values.items()))
    has_valid_header = isnotnull("width")
    is_empty_or_header = (col("line_text") == "") | lower(values["ts"]).eqNullSafe(
        VENDOR_COLUMN_NAMES["ts"]
    )
    parsed_df = _with_raw_cells(lines_df).select(
        "file_name",
        "line_text",
        "width",
        (has_valid_header & is_empty_or_header).alias("is_filler"),
        when(col("is_whole") & (size("cells") == col("width")), fields).alias("fields"),
    )
    malformed_reason = when(has_valid_header, "wrong_field_count").otherwise(
        "bad_header"
    )
    return _cast_and_validate_fields(parsed_df, malformed_reason).drop("width")


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values per file and column, and flag schema drift.

    Only lines with nine fields count. A column has ``drifted`` if its inferred type is incompatible
    with the bar schema.
    """
    is_data = ~col("is_filler") & isnotnull("fields")
    fields = array(*(col("fields")[name] for name in _COLUMN_TYPES))
    has_value = col("is_data") & isnotnull("text")
    counts_df = (
        _with_parsed_fields(lines_df)
        .select(
            "file_name",
            is_data.alias("is_data"),
            posexplode(fields).alias("place", "text"),
        )
        .groupBy("file_name", "place")
        .agg(
            count_if(has_value).alias("n_values"),
            count_if(col("is_data") & isnull("text")).alias("n_empty"),
            *(
                count(when(has_value, _try_cast_field(col("text"), dtype))).alias(
                    f"n_{dtype}"
                )
                for dtype in _TYPE_PATTERNS
            ),
        )
    )

    candidate_types = (
        when((col("n_values") > 0) & (col(f"n_{dtype}") == col("n_values")), type_name)
        for dtype, type_name in _INFERRED_TYPE_NAMES.items()
    )
    drift_checks = (
        when(
            col("column_name") == name,
            ~col("inferred_type").isin(_COMPATIBLE_TYPES[dtype]),
        )
        for name, dtype in _COLUMN_TYPES.items()
        if dtype in _COMPATIBLE_TYPES
    )
    return counts_df.select(
        "file_name",
        get(lit(list(_COLUMN_TYPES)), "place").alias("column_name"),
        "n_values",
        "n_empty",
        coalesce(*candidate_types, lit("string")).alias("inferred_type"),
    ).withColumn("drifted", (col("n_values") > 0) & coalesce(*drift_checks, lit(False)))


def _cast_and_validate_fields(
    lines_df: DataFrame, malformed_reason: Column
) -> DataFrame:
    """Cast and validate ``fields``, rejecting lines where it is null with ``malformed_reason``."""
    typed_df = lines_df.withColumns(
        {
            name: _try_cast_field(col("fields")[name], dtype)
            for name, dtype in _COLUMN_TYPES.items()
        }
    )
    cast_errors = (
        when(col("fields")[name].isNotNull() & isnull(name), f"bad_{name}")
        for name, dtype in _COLUMN_TYPES.items()
        if dtype in _TYPE_PATTERNS
    )
    rejection_reason = coalesce(when(isnull("fields"), malformed_reason), *cast_errors)
    is_empty_or_header = col("is_filler")
    outcome = (
        when(is_empty_or_header, SKIPPED)
        .when(isnull("reason"), ACCEPTED)
        .otherwise(REJECTED)
    )
    return (
        typed_df.withColumn("reason", when(~is_empty_or_header, rejection_reason))
        .withColumns(
            {
                "outcome": outcome,
                **{name: finite_or_null(name) for name in PRICE_COLUMNS},
            }
        )
        .drop("fields", "is_filler")
    )


def _select_lines_with_file_name(text_df: DataFrame, *extra_cols: Column) -> DataFrame:
    partition_path = regexp_extract("_metadata.file_path", _FILE_NAME_PATH_PATTERN, 1)
    name_from_partitions = translate(
        regexp_replace(partition_path, r"/more\d+=-", ""), "~", "%"
    )
    name_from_metadata = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    file_name = url_decode(
        when(partition_path != "", name_from_partitions).otherwise(name_from_metadata)
    )
    return text_df.select(
        file_name.alias("file_name"), col("value").alias("line_text"), *extra_cols
    )


def _file() -> Column:
    """Return a join key shared by a file's parts but not by same-named files in other directories."""
    path = col("_metadata.file_path")
    parent_dir = left(path, length(path) - length("_metadata.file_name"))
    return when(path.contains("/file_name="), parent_dir).otherwise(path).alias("file")


def _parse_header_layouts(text_df: DataFrame) -> DataFrame:
    """Return the field count and bar column positions of each ``file`` with a valid header."""
    sort_key = struct("_metadata.file_name", monotonically_increasing_id()).alias(
        "order"
    )
    headers_df = (
        _select_lines_with_file_name(
            text_df.filter("_metadata.file_block_start = 0"), _file(), sort_key
        )
        .groupBy("file")
        .agg(min_by("line_text", "order").alias("line_text"))
    )
    header_names = {name: VENDOR_COLUMN_NAMES.get(name, name) for name in _COLUMN_TYPES}
    matched_headers = F.filter("cells", lambda cell: cell.isin(*header_names.values()))
    positions = (
        (array_position("cells", header_names[name]) - 1).cast("int").alias(name)
        for name in header_names
    )
    return (
        _with_raw_cells(headers_df)
        .withColumn(
            "cells", transform("cells", lambda cell: lower(_unquote_cell(cell)))
        )
        .filter(
            col("is_whole")
            & (sort_array(matched_headers) == lit(sorted(header_names.values())))
        )
        .select(
            "file", size("cells").alias("width"), struct(*positions).alias("places")
        )
    )


def _with_raw_cells(lines_df: DataFrame) -> DataFrame:
    """Add still-quoted ``cells`` up to the first parse error, and ``is_whole`` if there is none."""
    cells = regexp_extract_all(
        concat("line_text", lit(",")), lit(rf"\G({_FIELD_PATTERN}),")
    )
    is_fully_parsed = array_join("cells", ",") == col("line_text")
    return lines_df.withColumn("cells", cells).withColumn("is_whole", is_fully_parsed)


def _unquote_cell(cell: Column) -> Column:
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(
        ~cell.isin("", '""'), when(cell.startswith('"'), unquoted).otherwise(cell)
    )


def _with_parsed_fields(lines_df: DataFrame) -> DataFrame:
    """Add ``is_filler`` (empty line or header) and, for nine-field lines, the unquoted ``fields``.

    The field count is checked first, because ``from_csv`` fails the job on a line with too many.
    """
    line = col("line_text")
    string_schema = ", ".join(f"{name} string" for name in _COLUMN_TYPES)
    fields = when(
        line.rlike(_BAR_LINE_PATTERN), from_csv(line, string_schema, {"escape": '"'})
    )
    return lines_df.withColumns(
        {"is_filler": line.rlike(_EMPTY_OR_HEADER_PATTERN), "fields": fields}
    )


def _try_cast_field(text: Column, dtype: str) -> Column:
    """Cast a field to ``dtype``, returning null if it is not a valid value of that type."""
    if dtype not in _TYPE_PATTERNS:
        return text
    return when(text.rlike(rf"\A(?:{_TYPE_PATTERNS[dtype]})\z"), text.try_cast(dtype))

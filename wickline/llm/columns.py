"""Column expressions and naming helpers shared by the corpus operators."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    size,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitise_text(text_col: str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(text_col).cast("string")), lit(""))


def text_bytes(text_col: str) -> Column:
    """Return the text's raw bytes, replacing null with an empty binary value."""
    return coalesce(col(text_col).cast("binary"), lit(b""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def row_key(id_col: str, *content_cols: Column | str) -> Column:
    """Build a non-null join key whose content hash separates rows with duplicate or null ids."""
    return F.struct(col(id_col).alias("id"), xxhash64(*content_cols).alias("content"))


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from JSON, which Spark parses once during plan optimisation."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def replace_spans(data: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each sorted, disjoint ``(start, end)`` span in the binary ``data``."""

    def extract_gaps(bound_data: Column) -> Column:
        starts = concat(array(lit(0)), spans["end"])
        ends = concat(spans["start"], array(length(bound_data)))
        return zip_with(
            starts,
            ends,
            lambda start, end: bound_data.substr(start + 1, end - start).cast("string"),
        )

    replaced = array_join(let(data, extract_gaps), replacement).cast("binary")
    return when(size(spans) > 0, replaced).otherwise(data)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add every field of ``struct`` as a top-level column."""
    temp_col = unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def attach(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``lookup_df`` on ``key`` and add the matching value as ``output_col``.

    ``lookup_df`` must have the two columns ``(key, value)`` and unique keys. Spark broadcasts it if
    it is small at runtime, and otherwise splits the skewed partitions of ``df``.
    """
    key_col = unique_column_name(df, "_joint")
    value_col = unique_column_name(df, "_value")
    joined_df = df.withColumn(key_col, key).join(
        lookup_df.toDF(key_col, value_col), key_col, "left"
    )
    return joined_df.withColumn(output_col, col(value_col)).drop(key_col, value_col)

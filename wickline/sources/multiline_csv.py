"""Parallel record boundary detection for CSV files with line breaks in quoted fields.

A reader starting mid-file cannot tell whether a line begins inside quotes, which is why Spark's own
reader processes such a file in one task. Here each split is parsed speculatively for both start
states (Ge et al., "Speculative Distributed CSV Data Parsing", 2019). A scan over one summary row
per split then resolves the actual state, and only the lines of multiline records are regrouped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    every,
    expr,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)

from wickline.plans.joins import join_lookup
from wickline.plans.scratch import materialize

MAX_RECORD_BYTES = 16 << 20

# A quote only opens at the start of a field. Inside quotes, a doubled quote is an escaped quote.
_OPEN_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:{_OPEN_FIELD_PATTERN}"|(?!"))[^,\r]*+[,\r])*+{_OPEN_FIELD_PATTERN}\z'
)
_FIELD_PATTERN = rf'(?:{_OPEN_FIELD_PATTERN}"?)?+[^,\r]*+'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def has_content(line: Column) -> Column:
    """Return whether a line contains anything other than whitespace and control characters."""
    return line.rlike(r"[^\x00-\x20]")


def has_unclosed_quote(line: Column) -> Column:
    """Return whether a line that starts a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(_ENDS_IN_QUOTES_PATTERN)


def read_multiline_records(
    spark: SparkSession, paths: Sequence[str], max_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Return ``(file, text, is_header, is_unclosed)`` for every non-blank record.

    Line breaks inside quotes are preserved. If a quote is still open at the end of the file, or
    once its record exceeds ``max_bytes``, the record's lines are returned individually, and those
    that open a quote are flagged ``is_unclosed``. The result does not depend on how the files are
    split. Splits end at line feeds, so a file without any cannot be read in parallel.
    """
    lines_df = materialize(_assign_record_numbers(_read_lines(spark, paths)))
    record_key = ["file", "record"]
    is_single_line = col("begins") & ~col("ends_inside")
    multiline_df = lines_df.filter(~is_single_line)
    invalid_keys_df = materialize(
        multiline_df.groupBy(*record_key)
        .agg(
            F.sum(octet_length("text") + 1).alias("size"),
            every("ends_inside").alias("open"),
        )
        .filter(col("open") | (col("size") > max_bytes))
        .select(*record_key)
    )
    sorted_lines = sort_array(collect_list(struct("split", "turn", "text")))["text"]
    merged_df = (
        join_lookup(multiline_df, invalid_keys_df, record_key, "anti")
        .groupBy(*record_key)
        .agg(array_join(sorted_lines, "\n").alias("text"), lit(True).alias("begins"))
    )
    columns = (*record_key, "text", "begins")
    complete_df = (
        lines_df.filter(is_single_line)
        .select(*columns)
        .union(merged_df)
        .select("*", lit(False))
    )
    unmerged_df = join_lookup(multiline_df, invalid_keys_df, record_key, "semi").filter(
        has_content(col("text"))
    )
    records_df = complete_df.union(
        unmerged_df.select(*columns, has_unclosed_quote(col("text")))
    )
    return _split_on_carriage_returns(records_df.toDF(*columns, "is_unclosed"))


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines and flag whether each ends inside quotes, for both possible start states."""
    text = col("value")
    return spark.read.text(list(paths), lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("turn"),
        text.alias("text"),
        has_unclosed_quote(text).alias("if_outside"),
        has_unclosed_quote(concat(lit('"'), text)).alias("if_inside"),
    )


def _assign_record_numbers(lines_df: DataFrame) -> DataFrame:
    """Add each line's 1-based ``record`` number and its ``begins`` and ``ends_inside`` flags.

    The flags mark lines that start a record and lines that end inside quotes, respectively.
    Blank lines between records are dropped.
    """
    split_window = Window.partitionBy("file", "split").orderBy("turn")
    speculative_df = _compose_quote_transitions(lines_df, split_window)
    for state_col, initial_state in (("if_outside", False), ("if_inside", True)):
        starts_inside = lag(state_col, 1, initial_state).over(split_window)
        speculative_df = speculative_df.withColumn(
            state_col,
            struct(
                starts_inside.alias("continues"),
                (~starts_inside & has_content(col("text"))).alias("begins"),
                col(state_col).alias("ends_inside"),
            ),
        )
    running_window = split_window.rowsBetween(Window.unboundedPreceding, 0)
    states_with_counts = {
        state_col: col(state_col).withField(
            "n_begun", count_if(col(state_col)["begins"]).over(running_window)
        )
        for state_col in ("if_outside", "if_inside")
    }
    speculative_df = materialize(speculative_df.withColumns(states_with_counts))
    resolved_state = when(col("starts_inside"), col("if_inside")).otherwise(
        col("if_outside")
    )
    return (
        speculative_df.join(
            _resolve_split_start_states(speculative_df), ["file", "split"]
        )
        .filter(resolved_state["begins"] | resolved_state["continues"])
        .select(
            "file",
            "split",
            "turn",
            "text",
            (col("n_earlier") + resolved_state["n_begun"]).alias("record"),
            resolved_state["begins"].alias("begins"),
            resolved_state["ends_inside"].alias("ends_inside"),
        )
    )


def _resolve_split_start_states(speculative_df: DataFrame) -> DataFrame:
    """Return whether each split ``starts_inside`` quotes and how many records start before it."""
    split_summary_df = speculative_df.groupBy("file", "split").agg(
        max_by("if_outside.ends_inside", "turn").alias("if_outside"),
        max_by("if_inside.ends_inside", "turn").alias("if_inside"),
        F.max("if_outside.n_begun").alias("n_if_outside"),
        F.max("if_inside.n_begun").alias("n_if_inside"),
    )
    file_window = Window.partitionBy("file").orderBy("split")
    record_count = expr("if(starts_inside, n_if_inside, n_if_outside)")
    return (
        _compose_quote_transitions(split_summary_df, file_window)
        .withColumn("starts_inside", lag("if_outside", 1, False).over(file_window))
        .withColumn("n_earlier", F.sum(record_count).over(file_window) - record_count)
        .select("file", "split", "starts_inside", "n_earlier")
    )


def _compose_quote_transitions(
    transitions_df: DataFrame, window: WindowSpec
) -> DataFrame:
    """Make ``if_outside`` and ``if_inside`` relative to the window's start instead of the row's.

    Each transition preserves the quote state, toggles it, or resets it to a constant. The state
    after a row is therefore the last reset value (or the initial state if there was no reset),
    inverted once for each toggle since.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    if_outside = col("if_outside")
    if_inside = col("if_inside")
    is_flipped = col("_flipped")
    base_state = last(
        when(if_outside == if_inside, if_outside != is_flipped), ignorenulls=True
    )

    def get_end_state(initial_state: bool) -> Column:
        return coalesce("_unflipped", lit(initial_state)) != is_flipped

    return (
        transitions_df.withColumn(
            "_flipped", count_if(if_outside & ~if_inside).over(running_window) % 2 == 1
        )
        .withColumn("_unflipped", base_state.over(running_window))
        .withColumns(
            {"if_outside": get_end_state(False), "if_inside": get_end_state(True)}
        )
        .drop("_flipped", "_unflipped")
    )


def _split_on_carriage_returns(records_df: DataFrame) -> DataFrame:
    """Split records on unquoted carriage returns, whether or not a line feed follows."""
    text = col("text")
    segments = F.filter(regexp_extract_all(text, lit(_RECORD_PATTERN), 0), has_content)
    exploded = posexplode(when(text.contains("\r"), segments).otherwise(array(text)))
    return records_df.select("*", exploded.alias("place", "piece")).selectExpr(
        "file",
        "piece AS text",
        "record = 1 AND begins AND place = 0 AS is_header",
        "is_unclosed",
    )

"""Helpers for inspecting Spark query plans."""

import io
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        df.collect()
        with redirect_stdout(io.StringIO()) as output:
            df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


@contextmanager
def tables_written() -> Iterator[list[tuple[str, DataFrame]]]:
    """Record each Parquet write as a (table name or ``scratch``, DataFrame) pair."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, path: str) -> None:
        writes.append((Path(path).parent.name.partition("-")[0], writer._df))
        original_parquet(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", parquet_spy):
        yield writes


def get_initial_plan(df: DataFrame) -> str:
    """Return the physical plan of a DataFrame without executing it."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()

"""Helpers for comparing tables regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    """Run a statement in DuckDB with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, allowing a small floating-point tolerance."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name])


def _sort_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table if isinstance(table, pa.Table) else table.toArrow()
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    assert actual.is_null().equals(
        expected.is_null()
    ), f"{name} has nulls in other places"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
    elif pa.types.is_floating(actual.type):
        actual_values = actual.drop_null().to_numpy()
        expected_values = expected.drop_null().to_numpy()
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-9, atol=1e-8, err_msg=name
        )
    elif not actual.equals(expected):
        pairs = zip(actual.to_pylist(), expected.to_pylist())
        actual_value, expected_value = next(
            pair for pair in pairs if pair[0] != pair[1]
        )
        raise AssertionError(
            f"{name} has {actual_value!r} where {expected_value!r} was expected"
        )

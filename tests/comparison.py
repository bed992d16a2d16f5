"""Helpers for comparing Spark results with DuckDB results over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``input_dir``."""
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        file_pattern = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def is_close(actual: object, expected: object, tolerance: float = 1e-8) -> bool:
    """Return whether two values are equal, comparing floats within ``tolerance``, including inside lists."""
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    return actual == expected


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-8,
) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        if actual_row != expected_row:
            cells = zip(actual.column_names, actual_row, expected_row)
            mismatches = {
                name: (a, b) for name, a, b in cells if not is_close(a, b, tolerance)
            }
            assert not mismatches, f"row {expected_row[:4]} differs in {mismatches}"


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, input_dir: str) -> None:
    """Assert that ``actual`` matches the result of a DuckDB query over the tables in ``input_dir``."""
    with connect(input_dir) as connection:
        assert_same_rows(actual, connection.sql(sql).to_arrow_table())

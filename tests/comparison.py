"""Helpers for comparing a DataFrame with expected rows or a DuckDB query result, ignoring row order."""

import math
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from stormlake.sources.inputs import SCHEMAS, input_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the data directory's input tables registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(input_path(data_dir, table)).create_view(table)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, converting timestamps to naive UTC datetimes."""
    return _to_tuples(df.toArrow())


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the DuckDB query result, and return the row count."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _column_names_and_types(actual.schema) == _column_names_and_types(
        expected.schema
    )
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
    return actual.num_rows


def assert_same_rows(actual, expected, tolerance: float = 2e-7) -> None:
    """Assert that two collections contain the same rows, including duplicates. NaN is treated as equal to NaN."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} rows, expected {len(expected)})"
    assert len(actual) == len(expected)


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def _column_names_and_types(schema: pa.Schema) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in schema]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-9)
    return a == b


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error does not change the row order."""
    exact_values = [
        v.isoformat() if isinstance(v, datetime) else repr(v)
        for v in row
        if not _is_approximate(v)
    ]
    return exact_values, [f"{v:.5g}" for v in row if _is_approximate(v)]


def _is_approximate(value) -> bool:
    return isinstance(value, float)

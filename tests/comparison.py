"""Helpers for comparing a DataFrame with DuckDB results over the same exports."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# Spark type names mapped to their DuckDB equivalents.
DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with one view per table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC regardless of the system time zone."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in df.toArrow().columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    float_values = [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]
    return exact_values, [value is None for value in row], float_values


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(expected)
        )
    return found == expected


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order. Doubles use a tolerance because summation order can vary."""
    found = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for found_row, expected_row in zip(found, expected):
        rows_match = len(found_row) == len(expected_row) and all(
            map(_values_match, found_row, expected_row)
        )
        assert (
            rows_match
        ), f"{found_row} != {expected_row} ({len(found)} rows, expected {len(expected)})"
    assert len(found) == len(expected), f"{len(found)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    result = connect(data_dir).sql(query)
    assert df.columns == list(result.columns)
    assert [DUCKDB_TYPES[dtype] for _, dtype in df.dtypes] == [
        str(dtype) for dtype in result.types
    ]
    assert_rows(df, result.fetchall())

"""Helpers for comparing DataFrames with DuckDB query results or expected rows, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from starmill.sources.tables import SOURCE_COLUMNS

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(source_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the source tables registered as views."""
    connection = duckdb.connect()
    for table in SOURCE_COLUMNS:
        path = Path(source_dir, f"{table}.parquet")
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def fetch_sql_rows(query: str, source_dir: str | Path) -> list[tuple]:
    """Run a DuckDB query against the source tables and return its rows."""
    with connect_duckdb(source_dir) as connection:
        return connection.sql(query).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, tolerating floating-point error from summation order."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_values_match, got, wanted))
        ), f"{got} != {wanted} ({len(actual)} against {len(expected)} rows)"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, source_dir: str | Path) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    with connect_duckdb(source_dir) as connection:
        expected = connection.sql(query)
        expected_types = [
            _SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in expected.types
        ]
        assert df.dtypes == list(
            zip(expected.columns, expected_types)
        ), f"{df.dtypes} != {expected.columns} {expected_types}"
        assert_rows_equal(df, expected.fetchall())


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-6)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    """Sort by rounded values first so floating-point noise does not change the order; exact values break ties."""
    rounded_values = [
        (value is not None, round(value, 3) if isinstance(value, float) else value)
        for value in row
    ]
    return rounded_values, [value for value in row if isinstance(value, int | float)]

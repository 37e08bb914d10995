"""Assertions that compare results with expected rows or with a query's reference SQL."""

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from claimlake.schemas import RAW_TABLES
from claimlake.sqlspec import get_query_sql

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with exact values first, so floating-point error cannot reorder rows."""
    ordered = sorted(row, key=lambda value: value is None or isinstance(value, float))
    return tuple(
        f"{value:.6e}" if isinstance(value, float) else repr(value) for value in ordered
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right


def _sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    rows = map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows)
    return sorted(
        rows, key=lambda row: (_sort_key(row), [value is None for value in row])
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that ``actual`` and ``expected`` contain the same rows, ignoring order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the raw tables registered as views."""
    connection = duckdb.connect()
    for name in RAW_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(name)
    return connection


def assert_matches_sql(result_df: DataFrame, query: Callable, data_dir: str) -> None:
    """Assert that ``result_df`` has the same schema and rows as the query's reference SQL."""
    with connect(data_dir) as connection:
        expected = connection.sql(get_query_sql(query))
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types)), (
            result_df.dtypes,
            expected_types,
        )
        assert_same_rows(result_df, expected.fetchall())

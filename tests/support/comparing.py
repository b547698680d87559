"""Helpers for comparing query results with expected rows, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(df.select(*columns or ["*"]).collect())


def sort_rows(rows: Iterable) -> list[tuple]:
    """Sort rows by non-float values first so floating-point error does not affect the order."""

    def sort_key(row: tuple) -> tuple:
        exact = [repr(value) for value in row if not isinstance(value, float)]
        rounded = [
            repr(round(value, 7) + 0) if isinstance(value, float) else ""
            for value in row
        ]
        return exact, rounded

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_glob = (
            f"{table_path}/*.parquet" if table_path.is_dir() else str(table_path)
        )
        connection.read_parquet(file_glob).create_view(table_path.stem)
    return connection


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the schema and rows match `query` run in DuckDB on the tables in `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, types)), (
            actual_df.dtypes,
            types,
        )
        expected_rows = expected.fetchall()
        assert expected_rows, "two empty results prove nothing"
        assert_same_rows(actual_df.collect(), expected_rows)

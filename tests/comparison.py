"""Helpers for comparing results as multisets of rows, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tripmill.sources.tables import INPUT_TABLES, table_path


def load_into_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Load the input tables found in `data_dir` into an in-memory DuckDB database."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(table_path(data_dir, name))
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE TABLE {name} AS FROM read_parquet(?)", [str(file_pattern)]
            )
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in `data_dir` and return its rows."""
    with load_into_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `actual` has the same column names and rows as the DuckDB query result."""
    with load_into_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        assert_rows_equal(actual, expected.fetchall())


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_equal(*pair) for pair in pairs
        ), f"found {actual_row}, wanted {expected_row}"
    unmatched = actual_rows[len(expected_rows) :] + expected_rows[len(actual_rows) :]
    assert len(actual_rows) == len(expected_rows), f"unmatched: {unmatched[:3]}"


def _sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    rows = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for i, value in enumerate(row) if i not in float_indices
        ]
        return exact_values, [
            "" if row[i] is None else f"{row[i] + 0.0:.7g}"
            for i in sorted(float_indices)
        ]

    return sorted(rows, key=sort_key)


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected

"""Assertion helpers for comparing Spark results with DuckDB results or expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from marginloom.sources.schemas import SCHEMAS

Rows = DataFrame | Iterable[Sequence]


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the raw tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
                )
        result = conn.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that `result` matches the query output, checking column order but ignoring row order."""
    columns, rows = run_sql(data_dir, query)
    assert result.columns == columns
    assert_same_rows(result, rows)


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows are equal, ignoring order. Only floats are compared with a tolerance."""
    actual = _collect_sorted(actual)
    expected = _collect_sorted(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        rows_match = all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def _collect_sorted(rows: Rows) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(actual, datetime) and isinstance(expected, datetime):
        # Spark returns naive local datetimes, while DuckDB returns timezone-aware ones.
        return actual.timestamp() == expected.timestamp()
    return actual == expected

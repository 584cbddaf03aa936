"""Helpers for comparing a DataFrame with a DuckDB query result or with rows computed in Python."""

import math
from datetime import datetime
from pathlib import Path

import duckdb


def run_sql(sql: str, data_dir) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"create view {path.stem} as select * from '{files}'")
        return connection.sql(sql).to_arrow_table().to_pylist()


def collect_records(df) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_matches_sql(df, sql: str, data_dir) -> None:
    assert_same_rows(collect_records(df), run_sql(sql, data_dir))


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-8
) -> None:
    """Assert that both lists have the same rows, columns and value types, ignoring row order."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {actual_row}"


def _row_sort_key(row: dict) -> list[str]:
    exact_values = (
        value for value in row.values() if isinstance(value, int | str | datetime)
    )
    return [str(_strip_timezone(value)) for value in exact_values]


def _strip_timezone(value):
    """Drop the timezone from a datetime, since Spark returns UTC-aware timestamps and DuckDB returns naive ones."""
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _values_match(actual, expected, tolerance: float) -> bool:
    if type(actual) is not type(expected):
        return False
    if isinstance(actual, list):
        return len(actual) == len(expected) and all(
            _values_match(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return _strip_timezone(actual) == _strip_timezone(expected)

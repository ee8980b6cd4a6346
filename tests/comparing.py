"""Assertion helpers for comparing job output with independently computed rows."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the columns and rows match DuckDB's result for `query` on the same tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        expected = connection.sql(query)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-8,
) -> None:
    """Assert that the rows match in any order, comparing floats within `tolerance`."""
    actual_rows, expected_rows = (
        sorted(map(_normalize_value, collect_rows(rows)), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _is_close(row, expected_row, tolerance), f"{row} != {expected_row}"


def collect_rows(table: DataFrame | Iterable[Sequence]) -> list[tuple]:
    if isinstance(table, DataFrame):
        return list(
            zip(
                *(column.to_pylist() for column in table.toArrow().columns), strict=True
            )
        )
    return [tuple(row) for row in table]


def _normalize_value(value: Any) -> Any:
    if isinstance(value, list | tuple):
        return tuple(_normalize_value(item) for item in value)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    """Order by non-float values, then rounded floats, so rounding error does not reorder rows."""
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [float(f"{value:.7g}") for value in row if isinstance(value, float)]


def _is_close(value: Any, expected: Any, tolerance: float) -> bool:
    if (
        isinstance(value, tuple)
        and isinstance(expected, tuple)
        and len(value) == len(expected)
    ):
        return all(
            _is_close(a, b, tolerance) for a, b in zip(value, expected, strict=True)
        )
    if isinstance(value, float) and isinstance(expected, float):
        return math.isclose(value, expected, rel_tol=tolerance, abs_tol=tolerance)
    return value == expected

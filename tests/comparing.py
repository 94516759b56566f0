"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB SQL statement against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(statement))


def read_rows(data_dir: str, table: str) -> list[tuple]:
    return as_tuples(pq.read_table(f"{data_dir}/{table}.parquet"))


def as_tuples(rows) -> list[tuple]:
    """Convert a DataFrame, Arrow table or list of rows to plain tuples, recursively dropping field names."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    return [_to_plain_value(row) for row in rows]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows in any order, comparing floats within `tolerance`."""
    actual = sorted(as_tuples(actual), key=_sort_key)
    expected = sorted(as_tuples(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: pa.Table, statement: str, data_dir: str) -> None:
    """Assert that `actual` has the same columns, types and rows as the SQL statement's result."""
    expected = run_sql(statement, data_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual, expected)


def _to_plain_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_plain_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> list:
    exact_values = [
        repr(value)
        for value in row
        if not isinstance(value, (float, tuple)) and value is not None
    ]
    return [
        exact_values,
        [f"{value + 0.0:.6f}" for value in row if isinstance(value, float)],
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected

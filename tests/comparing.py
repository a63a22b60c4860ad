"""Assertions that compare Spark results with DuckDB results or expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def _sort_key(value):
    if isinstance(value, float):
        return (1, "nan" if math.isnan(value) else f"{value + 0.0:.8e}")
    if isinstance(value, (list, tuple)):
        return (2, [_sort_key(item) for item in value])
    return (0, "") if value is None else (1, str(value))


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_values_equal, a, b))
    return type(a) is type(b) and a == b


def assert_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that `actual` contains exactly the expected rows, ignoring order."""
    actual_rows = sorted(map(tuple, actual.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual.columns}: got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    expected = connection.sql(sql)
    assert actual.columns == expected.columns
    assert_rows(actual, expected.fetchall())

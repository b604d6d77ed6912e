"""Helpers for comparing results with each other and with DuckDB."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(extract_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the extract."""
    connection = duckdb.connect()
    for path in Path(extract_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [math.inf if math.isnan(v) else v for v in row if isinstance(v, float)]
    return non_floats, floats


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-8)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    left, right = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left_row, right_row in zip(left, right):
        matches = len(left_row) == len(right_row) and all(
            map(_values_match, left_row, right_row)
        )
        assert (
            matches
        ), f"got {left_row}, expected {right_row} ({len(left)} and {len(right)} rows)"
    assert len(left) == len(right), f"got {len(left)} rows, expected {len(right)}"


def assert_matches_sql(actual: DataFrame, sql: str, extract_dir: str) -> int:
    """Assert that columns and rows match DuckDB's result for ``sql`` and return the row count."""
    with connect_duckdb(extract_dir) as connection:
        relation = connection.sql(sql)
        assert actual.columns == list(relation.columns)
        expected = relation.fetchall()
    assert_same_rows(actual, expected)
    return len(expected)


def physical_plan(rows: DataFrame) -> str:
    """Return the formatted ``explain`` output. After ``collect``, this is the executed plan."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )

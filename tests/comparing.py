"""Assertion helpers for comparing a DataFrame with expected rows or a DuckDB query result."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as a sorted list of tuples, converting timestamps to naive UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in _cast_to_utc(column).to_pylist()
        ]
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def assert_rows_equal(actual: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a small tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if len(a) != len(b) or not all(map(_values_match, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, the first (found, expected) being {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match a DuckDB query over `data_dir`, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        duckdb_to_spark_types = {"VARCHAR": "string", "INTEGER": "int"}
        expected_types = [
            duckdb_to_spark_types.get(str(dtype), str(dtype).lower())
            for dtype in relation.types
        ]
        assert actual.dtypes == list(zip(relation.columns, expected_types))
        expected = collect_sorted_rows(relation.to_arrow_table())
    assert_rows_equal(actual, expected)
    return len(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _cast_to_utc(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us", "UTC"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [f"{value:.7g}" for value in row if isinstance(value, float)]

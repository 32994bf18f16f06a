"""Helpers for collecting DataFrames and comparing them with reference SQL run in DuckDB."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from shoptally.catalog import Job, read_reference_sql


def records(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as sorted tuples, optionally selecting a subset of columns."""
    return _sort_rows(records(df.select(*columns) if columns else df))


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def connect(export_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each exported table registered as a view."""
    connection = duckdb.connect()
    for table_path in Path(export_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(files)).create_view(table_path.stem)
    return connection


def run_reference_sql(job: Job, export_dir: str) -> list[dict]:
    """Run a job's reference SQL and return the rows."""
    return connect(export_dir).sql(read_reference_sql(job)).to_arrow_table().to_pylist()


def assert_matches_sql(df: DataFrame, sql: str, export_dir: str) -> None:
    """Assert that schema and rows match the SQL result. Only doubles may differ by rounding."""
    expected_table = connect(export_dir).sql(sql).to_arrow_table()
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected_table.schema).simpleString()
    )
    actual = collect_rows(df)
    expected = _sort_rows(expected_table.to_pylist())
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value) for value in expected_row
            )


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def _sort_rows(rows: list[dict]) -> list[tuple]:
    def nulls_first(row: tuple) -> list:
        return [(value is not None, value) for value in row]

    return sorted((tuple(row.values()) for row in rows), key=nulls_first)

"""Helpers to compare Spark results with reference queries run in DuckDB."""

import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from cuadra.sources.schemas import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each extract in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_equals_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result.

    Row order is only checked if the query ends with ``ORDER BY``.
    """
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)
    if not re.search(r"^ORDER BY .*\n?\Z", sql, re.MULTILINE):
        sort_keys = [
            (f.name, "ascending")
            for f in actual.schema
            if not pa.types.is_floating(f.type)
        ]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        actual.to_pylist(), expected.to_pylist(), strict=True
    ):
        assert actual_row == {
            name: _approx_if_float(value) for name, value in expected_row.items()
        }


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _approx_if_float(value: object) -> object:
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value

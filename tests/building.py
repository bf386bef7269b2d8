"""Helpers to build small test inputs and collect results. All test people and ids are fictional."""

from collections.abc import Callable
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cuadra import Extracts
from cuadra.sources.schemas import SCHEMAS


@cache
def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def build_arrow_table(ddl: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table, filling omitted columns with nulls.

    Dates may be given as ISO strings, and decimals as integers or strings.
    """
    schema = arrow_schema(ddl)
    return pa.Table.from_pylist(
        [_cast_value(row, pa.struct(schema)) for row in rows], schema
    )


def table(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    column_names = arrow_schema(ddl).names
    records = [dict(zip(column_names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        build_arrow_table(ddl, records), StructType.fromDDL(ddl)
    )


def write_extracts(folder: Path, **tables: list[dict]) -> str:
    for table_name in SCHEMAS | tables:
        append_extract_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def append_extract_file(folder: Path | str, table_name: str, rows: list[dict]) -> None:
    """Atomically add a part file to an extract by writing a temporary file and renaming it."""
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        build_arrow_table(SCHEMAS[table_name], rows), table_dir / "_unfinished"
    )
    (table_dir / "_unfinished").rename(table_dir / f"part-{part_number}.parquet")


def catalog(**fields: dict[int, str]) -> list[dict]:
    return [
        {"campo": field, "codigo": code, "nombre": name}
        for field, names_by_code in fields.items()
        for code, name in names_by_code.items()
    ]


def make_numbered_rows(key: str, *rows: dict, **defaults: Any) -> list[dict]:
    """Build rows with a sequential ``key`` starting at 1. Row values override ``defaults``."""
    return [
        {key: row_number, **defaults, **row} for row_number, row in enumerate(rows, 1)
    ]


def make_records(columns: str, *rows: tuple, **defaults: Any) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated ``columns``, adding ``defaults``."""
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]


def ask(
    query: Callable[..., DataFrame], source: Extracts, **parameters: Any
) -> DataFrame:
    return query(source.spark, source.folder, **parameters)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving the DataFrame's order."""
    return [tuple(row[name] for name in columns or df.columns) for row in df.collect()]


def collect_column(df: DataFrame, column: str, by: str | None = None) -> list:
    """Collect one column's values, sorted on the ``by`` column if given."""
    rows = df.collect()
    return [
        row[column] for row in (sorted(rows, key=lambda row: row[by]) if by else rows)
    ]


def read_lines(folder: Path | str) -> list[str]:
    """Read the lines of a folder's part files in filename order."""
    files = sorted(Path(str(folder).removeprefix("file:")).glob("part-*"))
    return [
        line for file in files for line in file.read_text(encoding="utf-8").splitlines()
    ]


def _cast_value(value: Any, dtype: pa.DataType) -> Any:
    if value is None:
        return None
    if pa.types.is_struct(dtype):
        return {
            name: _cast_value(field, dtype.field(name).type)
            for name, field in value.items()
        }
    if pa.types.is_list(dtype):
        return [_cast_value(element, dtype.value_type) for element in value]
    if pa.types.is_decimal(dtype):
        return Decimal(value)
    if isinstance(value, str) and pa.types.is_date(dtype):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(dtype):
        return datetime.fromisoformat(value)
    return value

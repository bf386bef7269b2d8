"""Row counts and control totals used to validate a job run."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cuadra.functions.columns import ColumnOrName
from cuadra.functions.money import total

Metrics = dict[str, Any]


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All of them must have the same columns."""
    return reduce(DataFrame.unionByName, tables)


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Apply :func:`union_tables`, prepending each row's source table name as ``label_col``."""
    return union_tables(
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def control_totals(rows: DataFrame, **amounts: ColumnOrName) -> DataFrame:
    """Return one row with ``row_count`` and the sum of each amount (0 if it has no values)."""
    return rows.agg(*_count_and_sums(amounts))


def observe_totals(
    rows: DataFrame, **amounts: ColumnOrName
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an observation that collects its :func:`control_totals` on write.

    Write the result directly: Spark avoids double-counting retried tasks only in the final stage.
    """
    observation = Observation()
    return rows.observe(observation, *_count_and_sums(amounts)), observation


def count_rows_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, including empty ones."""
    counts = {name: control_totals(df) for name, df in tables.items()}
    return union_with_label(counts, "table_name")


def count_rows_as_columns(**tables: DataFrame) -> DataFrame:
    """Return one row with each table's row count in a column named after the table."""
    labels_df = union_tables(
        df.select(F.lit(name).alias("_table")) for name, df in tables.items()
    )
    return labels_df.agg(
        *(F.count_if(F.col("_table") == name).alias(name) for name in tables)
    )


def reconcile_row_counts(source_df: DataFrame, output_df: DataFrame) -> DataFrame:
    """Return one row reporting whether the source is non-empty and the row counts match."""
    count_diff = F.col("source_rows") - F.col("output_rows")
    return count_rows_as_columns(
        source_rows=source_df, output_rows=output_df
    ).withColumns(
        {
            "missed_rows": count_diff,
            "is_complete": (F.col("source_rows") > 0) & (count_diff == 0),
        }
    )


def _count_and_sums(amounts: Mapping[str, ColumnOrName]) -> list[Column]:
    sums = (total(amount).alias(name) for name, amount in amounts.items())
    return [F.count("*").alias("row_count"), *sums]

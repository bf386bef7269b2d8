"""Small tables defined inline in code, such as rate tables."""

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Build a typed DataFrame from literals in the query plan, without starting a Python worker."""
    values = F.array(
        *(F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows)
    )
    return spark.tvf.inline(values.cast(f"array<struct<{schema}>>"))

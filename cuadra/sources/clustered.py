"""Directory partitioning on low-cardinality columns and sorted files, in place of indexes."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.sources.store import Release


@dataclass(frozen=True)
class ClusteredLayout:
    """A table layout partitioned by ``partition_by``, with each file sorted by ``sort_by``.

    Raw strings are unsafe as directory names because file systems differ on case, accents and
    length. String columns are therefore stored unchanged in the data files, and the table is
    partitioned by a sanitized ``<column>_folder`` column instead.
    """

    partition_by: Sequence[str]
    sort_by: str

    def write(self, df: DataFrame, release: Release, table: str) -> None:
        """Overwrite a table, splitting large partitions into files by sort key range."""
        sanitized_cols = {
            f"{name}_folder": _safe_partition_name(F.col(name))
            for name in self._texts(df)
        }
        partition_cols = [
            f"{c}_folder" if f"{c}_folder" in sanitized_cols else c
            for c in self.partition_by
        ]
        sort_key = F.asc_nulls_last(self.sort_by)
        # Use the input partition ID as a tiebreaker so that skewed keys are split too.
        sorted_df = (
            df.withColumn("_origin", F.spark_partition_id())
            .repartitionByRange(*self.partition_by, sort_key, "_origin")
            .drop("_origin")
            .withColumns(sanitized_cols)
            .sortWithinPartitions(*partition_cols, sort_key)
        )
        sorted_df.write.partitionBy(*partition_cols).parquet(
            release.new_folder(table, sorted_df.schema)
        )

    def find(self, stored: DataFrame, **values: Any) -> DataFrame:
        """Filter by the given column values, using null-safe equality and partition pruning."""
        string_cols = self._texts(stored)
        for name, value in values.items():
            stored = stored.filter(F.col(name).eqNullSafe(value))
            if name in string_cols:
                partition_value = _safe_partition_name(F.lit(value).cast("string"))
                stored = stored.filter(
                    F.col(f"{name}_folder").eqNullSafe(partition_value)
                )
        return stored.drop(*(f"{name}_folder" for name in string_cols))

    def _texts(self, df: DataFrame) -> list[str]:
        return [name for name in self.partition_by if dict(df.dtypes)[name] == "string"]


def _safe_partition_name(value: Column) -> Column:
    """Return a sanitized prefix of the value, followed by a hash of all of it for uniqueness."""
    prefix = F.regexp_replace(F.substring(value, 1, 32), "[^A-Za-z0-9]", "_")
    return F.concat(prefix, F.lit("-"), F.hex(F.xxhash64(value)))

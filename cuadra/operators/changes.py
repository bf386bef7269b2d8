"""Inserts, updates and upserts, each as a function from one snapshot of a table to the next."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cuadra.operators.rows import get_latest_per_key


def upsert_by_key(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``source`` into ``target``, replacing rows with matching keys and keeping the rest."""
    return target.join(source.select(*keys), list(keys), "left_anti").unionByName(
        source
    )


def update_by_key(
    target: DataFrame,
    matches: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Update the rows whose key is in ``matches``. All assignments read pre-update values."""
    matched_keys = matches.select(*keys).distinct().withColumn("_hit", F.lit(True))
    updated_cols = {
        name: F.when(F.col("_hit"), value.cast(target.schema[name].dataType)).otherwise(
            F.col(name)
        )
        for name, value in assignments.items()
    }
    return (
        target.join(matched_keys, list(keys), "left")
        .withColumns(updated_cols)
        .select(*target.columns)
    )


def select_newer_rows(
    target: DataFrame, batch: DataFrame, key: str, version: str
) -> DataFrame:
    """Return the batch rows that change a versioned table, with ``action`` INSERTED or REPLACED.

    Stale and already applied rows are excluded, so merging a batch is idempotent.
    Only the key and version columns of ``target`` are read.
    """
    stored_version = F.col("_stored_version")
    return (
        get_latest_per_key(batch, key, version)
        .join(target.select(key, F.col(version).alias("_stored_version")), key, "left")
        .filter(stored_version.isNull() | (F.col(version) > stored_version))
        .withColumn(
            "action", F.when(stored_version.isNull(), "INSERTED").otherwise("REPLACED")
        )
        .drop("_stored_version")
    )


def apply_defaults(
    df: DataFrame, schema: StructType, defaults: Mapping[str, Any]
) -> DataFrame:
    """Conform ``df`` to ``schema``, filling each missing column with its default or with null.

    A default can be any constant, such as the process date. Nulls in the input are preserved.
    """
    input_cols = set(df.columns)
    if unknown_cols := (input_cols | set(defaults)) - set(schema.names):
        raise ValueError(f"The table has no columns {sorted(unknown_cols)}.")
    return df.select(
        *(
            (
                F.col(field.name)
                if field.name in input_cols
                else F.lit(defaults.get(field.name))
            )
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )

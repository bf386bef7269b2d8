"""Row selection: the latest record per key, and the top N distinct rows of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_OVERFETCH_FACTOR = 8


def get_latest_per_key(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """Return the row with the highest ``version_col`` per key. Tied rows must be exact duplicates.

    Uses an aggregation instead of a window, so a key with many rows is reduced before the shuffle.
    """
    latest_values = (
        F.max_by(name, version_col).alias(name) for name in df.columns if name != key
    )
    return df.groupBy(key).agg(*latest_values)


def get_latest_where(
    df: DataFrame, key: str, version_col: str, condition: Column
) -> DataFrame:
    """Return the rows of :func:`get_latest_per_key` that satisfy ``condition``.

    Filtering first could return a superseded row. However, a non-matching row matters only if its
    version could supersede a matching row, so most of them can be pruned before the shuffle.
    """
    min_version = df.filter(condition).agg(F.min(version_col)).scalar()
    candidates = df.filter(condition | (F.col(version_col) > min_version))
    return get_latest_per_key(candidates, key, version_col).filter(condition)


def take_distinct_rows(
    df: DataFrame, limit: int, order_by: Sequence[Column]
) -> DataFrame:
    """Return the first ``limit`` distinct rows, numbered in ``row_no``. The order must be total.

    Duplicates sort next to each other, so overfetching the top rows usually avoids a full shuffle.
    If that yields too few distinct rows, the whole table is deduplicated instead.
    """
    candidates = df.orderBy(*order_by).limit(limit * _OVERFETCH_FACTOR).distinct()
    if candidates.count() < limit:
        candidates = df.distinct()
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return (
        candidates.orderBy(*order_by)
        .limit(limit)
        .select(row_number.alias("row_no"), "*")
    )

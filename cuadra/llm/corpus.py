"""Utilities for reading, deduplicating, filtering and sampling corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.bloom import MAX_USEFUL_KEYS, bloom_might_contain
from cuadra.runtime.scratch import materialize_and_count

# This many ids produce a broadcast hash table of a few dozen MB; larger sets use a shuffle join.
MAX_BROADCAST_IDS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return one row per non-null ``key``, keeping the row with the greatest ``content``.

    Duplicate detection shuffles only the keys, so a table with unique keys avoids a full shuffle.
    """
    rows = rows.filter(F.col(key).isNotNull())
    duplicate_keys = rows.groupBy(key).count().filter(F.col("count") > 1).select(key)
    if duplicate_keys.isEmpty():
        return rows
    row_struct = F.struct("*")
    deduplicated = (
        filter_by_ids(rows, duplicate_keys, "left_semi")
        .groupBy(key)
        .agg(
            F.max_by(row_struct, F.struct(content, F.to_json(row_struct))).alias("row")
        )
    )
    return filter_by_ids(rows, duplicate_keys, "left_anti").union(
        deduplicated.select("row.*")
    )


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = F.coalesce("text", F.lit("")).alias("text")
    return documents.select(F.col("doc_id").cast("long"), text)


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Apply :func:`select_id_and_text`, then :func:`deduplicate_by_key`."""
    return deduplicate_by_key(select_id_and_text(documents))


def filter_by_ids(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join ``rows`` to the single column of ``ids``, broadcasting it if it is small.

    Larger id sets use a Bloom filter, provided they fit in one of bounded size. Only rows that
    pass the filter are then shuffled; an anti join scans the input again for the remaining rows.
    """
    (key,) = ids.columns
    ids, count = materialize_and_count(ids, F.lit(True))
    build_side = (
        F.broadcast(ids) if count <= MAX_BROADCAST_IDS else ids.hint("shuffle_hash")
    )
    if not MAX_BROADCAST_IDS < count <= MAX_USEFUL_KEYS:
        return rows.join(build_side, rows[key] == ids[key], how)
    might_match = bloom_might_contain(ids, key, count)
    joined = rows.filter(might_match).join(build_side, rows[key] == ids[key], how)
    return (
        joined.union(rows.filter(~might_match))
        if how.lower().endswith("anti")
        else joined
    )


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(rows: DataFrame, size: int) -> DataFrame:
    """Deterministically sample ``size`` distinct rows, or all of them if there are fewer."""
    sample_key = uniform(*rows.columns)
    fraction = (2 * size + 100) / max(
        rows.agg(F.approx_count_distinct(sample_key)).first()[0], 1
    )
    return rows.filter(sample_key < fraction).distinct().orderBy(sample_key).limit(size)

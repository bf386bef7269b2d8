"""Skew-tolerant deduplication and the many-to-one join used by every lookup."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Hot keys are split so that this many splits add up to one average-sized shuffle partition.
_SPLITS_PER_PARTITION = 8
# Fraction of rows sampled to detect hot keys. Results are always computed from all rows.
_SAMPLE_FRACTION = 0.02
# A deduplication task holds all its rows in memory, at many times their shuffled size.
_ROWS_PER_TASK = 400_000


def lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
    broadcast_limit: int | None = None,
) -> DataFrame:
    """Join facts to a table with one or a few rows per key: inner, left, left_semi or left_anti.

    The lookup table is broadcast if it passes :func:`fits_broadcast`. Otherwise both sides are
    shuffled and the keys from :func:`find_hot_keys` are salted. If ``keys_like`` is given, it is
    sampled for hot keys instead: pass the raw scan when ``fact_df`` is expensive to compute. This
    only affects partition balance, never the result.
    """
    if fits_broadcast(lookup_df, broadcast_limit):
        return fact_df.join(F.broadcast(lookup_df), key, how)
    hot_keys = (
        None
        if fact_df.isStreaming
        else find_hot_keys(fact_df if keys_like is None else keys_like, key)
    )
    if hot_keys is None:
        return fact_df.join(lookup_df, key, how)
    # The first non-key column is usually the row ID; the partition ID spreads even duplicate rows.
    salt_hash = F.xxhash64(F.spark_partition_id(), *fact_df.drop(key).columns[:1])
    fact_df, lookup_df = _salt_hot_keys(fact_df, lookup_df, key, hot_keys, salt_hash)
    return fact_df.join(lookup_df, [key, "_salt"], how).drop("_salt")


def lookup_deduplicated(
    fact_df: DataFrame, lookup_df: DataFrame, key: str, row_id: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left :func:`lookup`, deduplicating the facts on ``key`` and ``row_id``.

    The join's shuffle already co-locates duplicates, so they are dropped right after it and the
    facts are shuffled only once. A separate, earlier shuffle is needed only if the duplicates of a
    single row cause skew by themselves. Tasks are sized as in :func:`deduplicate`. Large inputs are
    deduplicated during the sort that the join needs, so a task holds each row only once.
    """
    if fits_broadcast(lookup_df):
        return deduplicate(fact_df, key, row_id).join(F.broadcast(lookup_df), key, how)
    shuffle_plan = _plan_shuffle(fact_df, key, row_id)
    join_keys = [key]
    fact_df = shuffle_plan.thinned(fact_df, key, row_id)
    if shuffle_plan.hot is not None:
        fact_df, lookup_df = _salt_hot_keys(
            fact_df, lookup_df, key, shuffle_plan.hot, F.xxhash64(row_id)
        )
        join_keys.append("_salt")
    fact_df = shuffle_plan.dealt(fact_df, *join_keys)
    lookup_df = shuffle_plan.dealt(lookup_df, *join_keys)
    if shuffle_plan.has_hot_copies:
        return (
            fact_df.dropDuplicates([*join_keys, row_id])
            .join(lookup_df, join_keys, how)
            .drop("_salt")
        )
    if shuffle_plan.tasks:
        lookup_df = _deduplicate_by_sort(
            lookup_df, *join_keys, *lookup_df.drop(*join_keys).columns
        )
        return (
            _deduplicate_by_sort(fact_df, *join_keys, row_id)
            .join(lookup_df, join_keys, how)
            .drop("_salt")
        )
    return (
        fact_df.join(lookup_df, join_keys, how)
        .dropDuplicates([*lookup_df.columns, row_id])
        .drop("_salt")
    )


def deduplicate(df: DataFrame, *dedup_keys: str) -> DataFrame:
    """Keep one row per combination of ``dedup_keys``, using tasks of bounded size.

    Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partitions.
    Here the task count scales with the row count, so memory per task does not grow with the table.
    """
    if not fits_broadcast(df):
        shuffle_plan = _plan_shuffle(df, *dedup_keys)
        df = shuffle_plan.dealt(shuffle_plan.thinned(df, *dedup_keys), *dedup_keys)
    return df.dropDuplicates(list(dedup_keys))


def deduplicate_and_sort(
    df: DataFrame, *dedup_keys: str, order: Sequence[str]
) -> DataFrame:
    """Deduplicate as in :func:`deduplicate` and sort by ``order``, in a single shuffle.

    Duplicates must agree on ``order``. They then land in the same range partition and are dropped
    during its sort, while other ties can span many partitions. Only rows with enough duplicates to
    fill one split of a task are deduplicated beforehand.
    """
    key_hash = F.xxhash64(*dedup_keys)
    sampled_rows_per_task = _SAMPLE_FRACTION * _ROWS_PER_TASK
    sample_counts = _sample_key_counts(df.select(key_hash.alias("_digest")), "_digest")
    hash_if_hot = F.when(
        F.col("count") > sampled_rows_per_task / _SPLITS_PER_PARTITION,
        F.col("_hot_key"),
    )
    sample_size, hot_hashes = sample_counts.agg(
        F.sum("count"), F.collect_list(hash_if_hot)
    ).first()
    if hot_hashes:
        is_hot = key_hash.isin(hot_hashes)
        df = df.filter(~is_hot).union(
            df.filter(is_hot).dropDuplicates(list(dedup_keys))
        )
    partitioned_df = _repartition_by_range(
        df, math.ceil((sample_size or 0) / sampled_rows_per_task), *order, key_hash
    )
    # The window keys include every range partitioning column, so the window needs no extra shuffle.
    window_keys = dict.fromkeys([*order, *dedup_keys, "_digest"])
    deduped_df = _deduplicate_by_sort(
        partitioned_df.withColumn("_digest", key_hash), *window_keys
    )
    return deduped_df.drop("_digest").sortWithinPartitions(*order)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key is in ``keys_df``, or all rows if it is too large to broadcast.

    A small set of requests then costs only a scan of a large table instead of a full aggregation.
    """
    keys = keys_df.select(key)
    return df.join(F.broadcast(keys), key, "left_semi") if fits_broadcast(keys) else df


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether ``df`` fits in ``max_bytes``, by default the session's broadcast threshold.

    The size is Spark's estimate from file sizes and projected columns, so no job is run. Spark
    multiplies the sizes of joined tables; for key joins their sum is the more realistic estimate.
    """

    def estimate_size(plan: Any) -> int:
        plan_size = int(str(plan.stats().sizeInBytes()))
        children = plan.children()
        child_sizes = [
            estimate_size(children.apply(index)) for index in range(children.size())
        ]
        return min(plan_size, sum(child_sizes)) if child_sizes else plan_size

    if max_bytes is None:
        max_bytes = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimate_size(df._jdf.queryExecution().optimizedPlan()) <= max_bytes


def find_hot_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return each ``_hot_key``, including null, that needs two or more splits (``_pieces``).

    Returns None if there are no hot keys. The total number of splits is bounded, so there are at
    most four hot keys per shuffle partition and the result is safe to broadcast. It is collected
    once here because the frequencies come from a sample and later steps must all see the same ones.
    """
    spark = df.sparkSession
    hot_keys = _compute_hot_key_splits(
        _sample_key_counts(df, key), F.lit(spark._jconf.numShufflePartitions())
    ).toArrow()
    return spark.createDataFrame(hot_keys) if hot_keys.num_rows else None


@dataclass(frozen=True)
class _ShufflePlan:
    """Plan for co-locating duplicates. ``tasks`` is None if Spark's own tasks are small enough."""

    tasks: int | None
    hot: DataFrame | None
    has_hot_copies: bool

    def dealt(self, df: DataFrame, *columns: str) -> DataFrame:
        """Repartition into ``tasks`` partitions, if set. Spark does not coalesce a fixed count."""
        return df.repartition(self.tasks, *columns) if self.tasks else df

    def thinned(self, df: DataFrame, *dedup_keys: str) -> DataFrame:
        """Deduplicate per input partition if the duplicates of one row would overload a task."""
        if not (self.tasks and self.has_hot_copies):
            return df
        tagged_df = df.withColumn("_origin", F.spark_partition_id())
        partition_keys = [*dedup_keys, "_origin"]
        return (
            self.dealt(tagged_df, *partition_keys)
            .dropDuplicates(partition_keys)
            .drop("_origin")
        )


def _plan_shuffle(df: DataFrame, key: str, *row_id_cols: str) -> _ShufflePlan:
    """Estimate the task count and detect hot keys and heavily duplicated rows from one sample."""
    spark = df.sparkSession
    sample_counts = _sample_key_counts(df, key, *row_id_cols)
    shuffle_partitions = spark._jconf.numShufflePartitions()
    task_estimate = F.ceil(F.sum("count") / (_SAMPLE_FRACTION * _ROWS_PER_TASK))
    stats = (
        _compute_hot_key_splits(
            sample_counts,
            F.greatest(task_estimate, F.lit(shuffle_partitions)),
            _copy_pieces=F.max("count"),
        )
        .unionByName(
            sample_counts.agg(task_estimate.alias("_tasks")), allowMissingColumns=True
        )
        .toArrow()
    )
    required_tasks, duplicate_splits = (
        max(stats[name].drop_null().to_pylist(), default=0)
        for name in ("_tasks", "_copy_pieces")
    )
    hot_keys = stats.filter(stats["_pieces"].is_valid()).select(["_hot_key", "_pieces"])
    # Spark coalesces small partitions, but keeps one per core.
    min_partitions = min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return _ShufflePlan(
        tasks=(
            max(required_tasks, shuffle_partitions)
            if required_tasks > min_partitions
            else None
        ),
        hot=spark.createDataFrame(hot_keys) if hot_keys.num_rows else None,
        has_hot_copies=duplicate_splits > 1,
    )


def _repartition_by_range(
    df: DataFrame, num_partitions: int, *order: Column | str
) -> DataFrame:
    """Range-partition into ``num_partitions``, unless Spark's default yields at least as many."""
    spark = df.sparkSession
    if num_partitions > min(
        spark._jconf.numShufflePartitions(), spark.sparkContext.defaultParallelism
    ):
        return df.repartitionByRange(num_partitions, *order)
    return df.repartitionByRange(*order)


def _deduplicate_by_sort(df: DataFrame, *dedup_keys: str) -> DataFrame:
    """Deduplicate on ``dedup_keys`` by sorting, because ``dropDuplicates`` hashes twice."""
    row_number = F.row_number().over(Window.partitionBy(*dedup_keys).orderBy(F.lit(0)))
    return df.withColumn("_copy", row_number).filter("_copy = 1").drop("_copy")


def _sample_key_counts(df: DataFrame, key: str, *row_id_cols: str) -> DataFrame:
    """Return the sampled ``count`` per ``_hot_key``, further grouped by any ``row_id_cols``."""
    keys_df = df.select(F.col(key).alias("_hot_key"), *row_id_cols)
    return (
        keys_df.sample(fraction=_SAMPLE_FRACTION, seed=1)
        .groupBy(*keys_df.columns)
        .count()
    )


def _compute_hot_key_splits(
    sample_counts: DataFrame, num_partitions: Column, **size_exprs: Column
) -> DataFrame:
    """Return a sample's hot keys, with split counts in ``_pieces`` and for any ``size_exprs``."""
    size_exprs = {"_pieces": F.sum("count")} | size_exprs
    splits_per_row = sample_counts.agg(
        _SPLITS_PER_PARTITION * num_partitions / F.sum("count")
    ).scalar()
    return (
        sample_counts.groupBy("_hot_key")
        .agg(*(size_expr.alias(name) for name, size_expr in size_exprs.items()))
        # Subtract 1: a single occurrence is no evidence of skew, however small the sample.
        .withColumns(
            {
                name: ((F.col(name) - 1) * splits_per_row).cast("int")
                for name in size_exprs
            }
        )
        .filter("_pieces > 1")
    )


def _salt_hot_keys(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: DataFrame,
    salt_hash: Column,
) -> tuple[DataFrame, DataFrame]:
    """Salt each hot key's fact rows by ``salt_hash`` and replicate its lookup rows for every salt.

    The salt is deterministic, so a task retried after an executor loss sends every row to the same
    partition as before.
    """

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(
            F.broadcast(hot_keys), F.col(key).eqNullSafe(F.col("_hot_key")), "left"
        )
        return joined_df.select(*df.columns, salt.alias("_salt"))

    num_splits = F.coalesce("_pieces", F.lit(1))
    fact_salt = F.pmod(salt_hash, num_splits).cast("int")
    lookup_salts = F.explode(F.sequence(F.lit(0), num_splits - 1))
    return add_salt(fact_df, fact_salt), add_salt(lookup_df, lookup_salts)

"""Order-dependent operations that never put a whole table, or one large group, in a single task.

Gap-free keys and running totals range-partition the rows, compute a result within each partition
and then add an offset for the preceding partitions. The partitions are materialized first because
Spark derives range boundaries from a sample, and every later step must see the same boundaries.
"""

from collections.abc import Sequence
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadra.functions.money import total, zero_if_null
from cuadra.operators.skew import find_hot_keys
from cuadra.runtime.scratch import materialize

KeyMode = Literal["always", "when_omitted", "when_null"]

_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)
_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)


def add_row_index(rows: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add a zero-based row index in ``order_by`` order. The ordering must have no ties."""
    partitioned_df = materialize(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_slice": F.spark_partition_id(), name: F.monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned_df.groupBy("_slice").agg(F.min(name), F.count("*"))
    partition_ids, offsets, preceding_rows = [], [], 0
    for partition_id, first_id, row_count in sorted(
        partition_stats.collect()
    ):  # One row per shuffle partition.
        partition_ids.append(partition_id)
        offsets.append(preceding_rows - first_id)
        preceding_rows += row_count
    offsets_df = rows.sparkSession.createDataFrame(
        pa.table(
            {
                "_slice": pa.array(partition_ids, "int32"),
                "_shift": pa.array(offsets, "int64"),
            }
        )
    )
    return (
        partitioned_df.join(F.broadcast(offsets_df), "_slice")
        .withColumn(name, F.col(name) + F.col("_shift"))
        .drop("_slice", "_shift")
    )


def get_next_key(in_use: DataFrame, key: str, initial_value: int, step: int) -> int:
    """Return the highest key in use plus ``step``, or ``initial_value`` if there are no keys."""
    max_key = in_use.agg(F.max(key)).first()[0]
    return initial_value if max_key is None else max_key + step


def assign_surrogate_keys(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    *,
    start: int = 1,
    step: int = 1,
    mode: KeyMode = "when_null",
) -> DataFrame:
    """Assign the deterministic surrogate keys ``start``, ``start + step`` and so on.

    ``always`` overwrites existing keys, ``when_omitted`` assigns keys only if the input lacks the
    column, and ``when_null`` also fills nulls in an existing column.
    """
    if step < 1:
        raise ValueError("The step of a sequence must be at least 1.")

    def add_keys(df: DataFrame) -> DataFrame:
        return add_row_index(df, order_by, key).withColumn(
            key, F.col(key) * step + start
        )

    if mode == "always" or key not in rows.columns:
        return add_keys(rows)
    if mode == "when_omitted":
        return rows
    is_null_key = F.col(key).isNull()
    return rows.filter(~is_null_key).unionByName(add_keys(rows.filter(is_null_key)))


def running_total(
    rows: DataFrame, key: str, order_by: Sequence[str], amount: str, name: str
) -> DataFrame:
    """Add the cumulative sum of ``amount`` per key, up to and including the current row.

    Only hot keys are range-partitioned; all other keys use a single window.
    """
    rows = materialize(rows)
    running_sum = F.sum(amount).over(
        Window.partitionBy(key).orderBy(*order_by).rowsBetween(*_RUNNING_FRAME)
    )
    hot_keys = find_hot_keys(rows, key)
    if hot_keys is None:
        return rows.withColumn(name, zero_if_null(running_sum))
    is_hot = F.col(key).eqNullSafe(F.col("_hot_key"))
    regular_df, skewed_df = (
        rows.join(F.broadcast(hot_keys), is_hot, how)
        for how in ("left_anti", "left_semi")
    )
    return regular_df.withColumn(name, zero_if_null(running_sum)).unionByName(
        _add_partitioned_running_total(skewed_df, key, order_by, amount, name)
    )


def add_row_number_per_key(
    rows: DataFrame, key: str, order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a one-based row number within each key."""
    with_ones_df = rows.withColumn("_one", F.lit(1))
    return running_total(with_ones_df, key, order_by, "_one", name).drop("_one")


def sort_with_group_totals(
    rows: DataFrame, key: str, number: str, **totals: str
) -> DataFrame:
    """Deduplicate and sort by non-null ``key`` and ``number``, adding per-key totals to each row.

    Deduplication and aggregation reuse the shuffle that the sort already needs. Hot keys take an
    extra step: their totals are computed up front so that the sort can split them across tasks.
    """
    hot_keys = find_hot_keys(rows, key)
    if hot_keys is None:
        deduped_df = rows.repartitionByRange(key).dropDuplicates([key, number])
        partitioned_df = deduped_df.withColumns(
            dict.fromkeys(["_part", *totals], F.lit(None))
        )
    else:
        deduped_df = rows.dropDuplicates([key, number])
        hot_key_totals = (
            deduped_df.join(
                F.broadcast(hot_keys), F.col(key) == F.col("_hot_key"), "left_semi"
            )
            .groupBy(key, F.lit(True).alias("_is_hot"))
            .agg(*(total(amount).alias(name) for name, amount in totals.items()))
        )
        # Safe to broadcast: one row per hot key, and the number of hot keys is bounded.
        partitioned_df = (
            deduped_df.join(F.broadcast(hot_key_totals), key, "left")
            .withColumn("_part", F.when(F.col("_is_hot"), F.col(number)))
            .repartitionByRange(key, "_part")
        )
    group_window = (
        Window.partitionBy(key, "_part").orderBy(number).rowsBetween(*_ALL_ROWS)
    )
    total_exprs = {
        name: F.coalesce(name, zero_if_null(F.sum(amount).over(group_window)))
        for name, amount in totals.items()
    }
    return (
        partitioned_df.withColumns(total_exprs)
        .orderBy(key, "_part", number)
        .select(*rows.columns, *totals)
    )


def _add_partitioned_running_total(
    rows: DataFrame, key: str, order_by: Sequence[str], amount: str, name: str
) -> DataFrame:
    partitioned_df = materialize(
        rows.repartitionByRange(key, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy("_slice", key)
        .agg(F.sum(amount).alias("_subtotal"))
        .select(
            F.col("_slice").alias("_into_slice"),
            F.col(key).alias("_for_key"),
            F.sum("_subtotal").over(preceding_window).alias("_carry"),
        )
        .filter(F.col("_carry").isNotNull())
    )
    partition_window = Window.partitionBy("_slice", key).orderBy(*order_by)
    running_sum = F.sum(amount).over(partition_window.rowsBetween(*_RUNNING_FRAME))
    join_condition = (F.col("_slice") == F.col("_into_slice")) & F.col(key).eqNullSafe(
        F.col("_for_key")
    )
    # Each partition boundary splits at most one key, so there are fewer offsets than partitions.
    return (
        partitioned_df.withColumn(name, running_sum)
        .join(F.broadcast(offsets_df), join_condition, "left")
        .select(
            *rows.columns, (zero_if_null(name) + zero_if_null("_carry")).alias(name)
        )
    )

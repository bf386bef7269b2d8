"""Exact and approximate column statistics.

Approximations use fixed-size, mergeable sketches, so a table is scanned once and none of its rows
are shuffled. Sketches are merged in two stages, first per bucket and then across buckets, because a
single task could not merge the sketches of a million input tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.functions.money import MONEY, decimal_literal, total, zero_if_null
from cuadra.operators.checks import nullify_empty_strings

_NUM_SKETCH_BUCKETS = 512
_HLL_PRECISION = 14  # 2**14 registers: a standard error of 0.8%.
_QUANTILE_SKETCH_SIZE = 8192  # A rank error of about 0.04%.


def profile(df: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct counts, min and max for every column in one scan.

    Empty strings count as null. Min and max use the column's own type and are then cast to string.
    """
    columns = df.columns
    value_counts = (
        nullify_empty_strings(df)
        .groupingSets([[name] for name in columns], *columns)
        .agg(F.count("*").alias("_rows"), F.grouping(columns[0]).alias("_other_column"))
    )
    row_count = total(F.when(F.col("_other_column") == 0, F.col("_rows")))

    def build_column_stats(name: str) -> Column:
        value = F.col(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - total(F.when(value.isNotNull(), F.col("_rows")))).alias(
                "null_count"
            ),
            F.count(value).alias("distinct_count"),
            F.min(value).cast("string").alias("min_value"),
            F.max(value).cast("string").alias("max_value"),
        )

    return value_counts.agg(
        F.array(*map(build_column_stats, columns)).alias("lines")
    ).select(F.inline("lines"))


def approx_profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and a ``distinct_estimate`` for every column."""
    partial_aggs = [F.count("*").alias("_rows")]
    column_stats = []
    for index, name in enumerate(df.columns):
        non_null_col = f"_filled_{index}"
        sketch_col = f"_sketch_{index}"
        partial_aggs += [
            F.count(name).alias(non_null_col),
            _distinct_sketch(name).alias(sketch_col),
        ]
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                total("_rows").alias("row_count"),
                (total("_rows") - total(non_null_col)).alias("null_count"),
                zero_if_null(distinct_estimate(sketch_col)).alias("distinct_estimate"),
            )
        )
    merged_df = _aggregate_by_bucket(df, [], *partial_aggs).agg(
        F.array(*column_stats).alias("lines")
    )
    return merged_df.select(F.inline("lines"))


def build_distinct_sketches(df: DataFrame, group_col: str, column: str) -> DataFrame:
    """Build an HLL ``sketch`` of ``column`` per group. Any set of groups can be merged later."""
    partial_df = _aggregate_by_bucket(
        df, [group_col], _distinct_sketch(column).alias("sketch")
    )
    return partial_df.groupBy(group_col).agg(F.hll_union_agg("sketch").alias("sketch"))


def distinct_estimate(sketch_col: str) -> Column:
    """Return an aggregate that estimates the distinct count of the union of the sketches."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def approx_amount_percentiles(
    df: DataFrame, group_col: str, amount_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the approximate percentile ``amount`` and exact ``row_count`` per group and ``pct``.

    Null amounts are excluded. The sketch stores whole cents, so every ``amount`` occurs in the data.
    """
    cents = (F.col(amount_col) * 100).cast("long")
    ranks = F.array(*(F.lit(percentile / 100) for percentile in percentiles))
    partial_df = _aggregate_by_bucket(
        df.filter(F.col(amount_col).isNotNull()),
        [group_col],
        F.count("*").alias("row_count"),
        F.kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged_df = partial_df.groupBy(group_col).agg(
        F.sum("row_count").alias("row_count"),
        F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    quantiles = F.arrays_zip(
        F.lit(list(percentiles)).cast("array<bigint>").alias("pct"),
        F.kll_sketch_get_quantile_bigint("sketch", ranks).alias("cents"),
    )
    return merged_df.select(group_col, "row_count", F.inline(quantiles)).select(
        group_col,
        "pct",
        "row_count",
        (F.col("cents") * decimal_literal("0.01")).cast(MONEY).alias("amount"),
    )


def find_frequent_values(df: DataFrame, column: str, min_frequency: float) -> DataFrame:
    """Return every value whose relative frequency exceeds ``min_frequency``.

    Values below half that frequency are never returned. The result includes ``total_rows`` and
    ``rows_estimate``, whose error is at most a tenth of ``min_frequency * total_rows``.
    """
    max_items_tracked = F.lit(round(40 / min_frequency))
    k = F.lit(round(2 / min_frequency))
    partial_df = _aggregate_by_bucket(
        df,
        [],
        F.count("*").alias("total_rows"),
        F.call_function(
            "approx_top_k_accumulate", F.col(column), max_items_tracked
        ).alias("sketch"),
    )
    # Combining zero sketches fails; grouping by a constant yields no rows for empty input instead.
    merged_df = partial_df.groupBy(F.lit(column)).agg(
        F.sum("total_rows").alias("total_rows"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), k)
    return merged_df.select(
        F.inline(top_k).alias(column, "rows_estimate"), "total_rows"
    ).filter(F.col("rows_estimate") > F.col("total_rows") * min_frequency * 0.75)


def _distinct_sketch(column: str) -> Column:
    value = F.col(column)
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _HLL_PRECISION
    )


def _aggregate_by_bucket(
    df: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    bucketed_df = df.withColumn("_lane", F.spark_partition_id() % _NUM_SKETCH_BUCKETS)
    return bucketed_df.groupBy(*group_cols, "_lane").agg(*aggregates)

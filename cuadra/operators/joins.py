"""Joins that replace per-row queries: unique match, child totals, brackets and current records."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.functions.columns import ColumnOrName, as_column, decode
from cuadra.functions.money import Amount, zero_if_null
from cuadra.operators.intervals import MAX_BRACKET_BROADCAST_BYTES, BracketIndex
from cuadra.operators.skew import lookup, prefilter_by_keys

FOUND = "FOUND"
NOT_FOUND = "NOT_FOUND"
AMBIGUOUS = "AMBIGUOUS"


def join_unique_match(
    requests: DataFrame, candidates: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Classify each request by whether its key matches zero, one or multiple candidates.

    Adds ``match_count``, ``status`` and the candidate's ``value_col``, which is null unless the
    match is unique. Candidates are aggregated first, so duplicate keys never fan out the join.
    """
    candidate_counts = (
        prefilter_by_keys(candidates, requests, key)
        .groupBy(key)
        .agg(F.count("*").alias("match_count"), F.min(value_col).alias(value_col))
    )
    match_count = zero_if_null("match_count")
    return lookup(requests, candidate_counts, key, "left").select(
        *requests.columns,
        match_count.alias("match_count"),
        decode(match_count, {0: NOT_FOUND, 1: FOUND}, AMBIGUOUS).alias("status"),
        F.when(match_count == 1, F.col(value_col)).alias(value_col),
    )


def join_child_totals(
    parents: DataFrame, children: DataFrame, key: str, **totals: Column
) -> DataFrame:
    """Add counts and sums over each parent's children, defaulting to 0 instead of null.

    Children are aggregated before the join, so a parent with most of them does not cause skew.
    """
    child_totals = children.groupBy(key).agg(
        *(agg_expr.alias(name) for name, agg_expr in totals.items())
    )
    return parents.join(child_totals, key, "left").withColumns(
        {name: zero_if_null(name) for name in totals}
    )


def join_bracket(
    fact_df: DataFrame,
    brackets: DataFrame,
    amount_col: str,
    fallback_low: Amount,
    *,
    broadcast_limit: int = MAX_BRACKET_BROADCAST_BYTES,
) -> DataFrame:
    """Add the ``rate`` of the bracket containing the amount, from ``low`` to ``high`` inclusive.

    An unmatched amount falls back to the bracket that starts at ``fallback_low``. The column
    ``brackets_applying`` counts the applicable brackets; ``rate`` is null unless the count is 1.

    Fact rows never fan out, even when brackets overlap, and the bracket table can be of any
    size: see :class:`BracketIndex`.
    """
    count = F.count("*").cast("int")
    fallback_agg = F.struct(
        count.alias("brackets"), F.when(count == 1, F.max("rate")).alias("rate")
    )
    fallback = (
        brackets.filter(F.col("low") == fallback_low)
        .coalesce(1)
        .agg(fallback_agg)
        .scalar()
    )
    matched = F.struct("_interval.brackets", "_interval.rate")
    return (
        BracketIndex(brackets, broadcast_limit)
        .locate(fact_df, amount_col, "_interval")
        .withColumn(
            "_applying", F.when(matched.brackets > 0, matched).otherwise(fallback)
        )
        .select(*fact_df.columns, "_applying.*")
        .toDF(*fact_df.columns, "brackets_applying", "rate")
    )


def is_current(end_date: ColumnOrName, as_of: date) -> Column:
    """Return whether a history record is current: its end date is null or after ``as_of``."""
    end_date = as_column(end_date)
    return end_date.isNull() | (end_date > as_of)

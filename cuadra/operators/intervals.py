"""Range lookup that matches amounts to brackets without a cross join.

A sweep line over the bracket endpoints splits the number line into disjoint intervals and counts
the brackets covering each. Where exactly one does, the running sum of rates is that bracket's rate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadra.functions.arrays import count_leading_matches, evaluate_once
from cuadra.operators.ordered import running_total
from cuadra.operators.skew import fits_broadcast, lookup
from cuadra.runtime.scratch import materialize

# Bracket tables up to this size are sent to every task as one array, regardless of the session's
# broadcast threshold.
MAX_BRACKET_BROADCAST_BYTES = 8 * 1024 * 1024

# Bounds are inclusive, so events at the same point sort as: bracket start, amount, bracket end.
_OPENS, _AMOUNT, _CLOSES = range(3)
_ENDPOINT_ORDER = ["point", "turn"]
# Each bracket has weight 1, plus this value if its rate is null, so one sum encodes both counts.
_NULL_RATE_WEIGHT = 1 << 32


class BracketIndex:
    """Disjoint-interval index of brackets with ``low``, ``high`` and a decimal or integer ``rate``.

    A bracket with a null bound or with ``high < low`` matches nothing. If the brackets fit within
    ``broadcast_limit`` bytes, amounts are located by binary search without shuffling the fact
    table. Larger bracket tables are merged with the distinct amounts in one distributed sort.
    """

    def __init__(
        self, brackets: DataFrame, broadcast_limit: int = MAX_BRACKET_BROADCAST_BYTES
    ) -> None:
        self._is_small = fits_broadcast(brackets, broadcast_limit)
        endpoint_pair = F.array(
            _build_endpoint("low", _OPENS), _build_endpoint("high", _CLOSES)
        )
        endpoints = brackets.filter("low <= high").select(F.inline(endpoint_pair))
        deltas = {
            "interval_no": F.lit(1),
            "weight": F.sum("weight"),
            "rate": F.sum("rate"),
        }
        sweep = (endpoints.coalesce(1) if self._is_small else endpoints).groupBy(
            _ENDPOINT_ORDER
        )
        sweep = sweep.agg(
            *(delta.alias(f"{name}_change") for name, delta in deltas.items())
        )
        for name in deltas:
            sweep = self._summed(sweep, f"{name}_change", name)
        interval_starts = sweep.select(
            "interval_no",
            *_ENDPOINT_ORDER,
            (F.col("weight") % _NULL_RATE_WEIGHT).cast("int").alias("brackets"),
            F.when(F.col("weight") == 1, F.col("rate")).cast(
                endpoints.schema["rate"].dataType
            ),
        ).toDF("interval_no", *_ENDPOINT_ORDER, "brackets", "rate")
        self._starts = (
            interval_starts if self._is_small else materialize(interval_starts)
        )

    def intervals(self) -> DataFrame:
        """Return each ``interval_no`` with its ``brackets`` count and, if that is 1, the ``rate``.

        An interval runs from ``starts_at`` (inclusive only if ``start_included``) to the start of
        the next interval. Interval 0 lies below all brackets and has no lower bound.
        """
        unbounded_df = self._starts.sparkSession.sql(
            "SELECT 0L AS interval_no, 0 AS brackets"
        )
        start_cols = F.col("point").alias("starts_at"), (F.col("turn") == _OPENS).alias(
            "start_included"
        )
        bounded_df = self._starts.select("interval_no", *start_cols, "brackets", "rate")
        return bounded_df.unionByName(unbounded_df, allowMissingColumns=True)

    def locate(self, fact_df: DataFrame, amount_col: str, output_col: str) -> DataFrame:
        """Add a struct with ``interval_no``, ``brackets`` and ``rate``; null below all brackets."""
        return (self._search if self._is_small else self._merge)(
            fact_df, amount_col, output_col
        )

    def _search(
        self, fact_df: DataFrame, amount_col: str, output_col: str
    ) -> DataFrame:
        def is_start_reached(interval: Column) -> Column:
            at_inclusive_start = (interval.point == F.col(amount_col)) & (
                interval.turn == _OPENS
            )
            return (interval.point < F.col(amount_col)) | at_inclusive_start

        sorted_intervals = self._starts.agg(
            F.sort_array(F.collect_list(F.struct("*")))
        ).scalar()
        matched = evaluate_once(
            F.col(output_col),
            lambda arr: F.get(arr, count_leading_matches(arr, is_start_reached) - 1),
        )
        return fact_df.withColumn(output_col, sorted_intervals).withColumn(
            output_col, matched
        )

    def _merge(self, fact_df: DataFrame, amount_col: str, output_col: str) -> DataFrame:
        amounts = fact_df.select(amount_col, F.lit(_AMOUNT), F.lit(0)).distinct()
        events = self._starts.select(*_ENDPOINT_ORDER, F.lit(1).alias("begun")).union(
            amounts
        )
        indexed_amounts = self._summed(events, "begun", "interval_no").filter(
            F.col("turn") == _AMOUNT
        )
        intervals = self._starts.select("interval_no", F.struct("*").alias(output_col))
        matched_df = (
            lookup(indexed_amounts, intervals, "interval_no")
            .select("point", output_col)
            .toDF(amount_col, output_col)
        )
        return lookup(fact_df, matched_df, amount_col, "left").select(
            *fact_df.columns, output_col
        )

    def _summed(self, df: DataFrame, delta_col: str, output_col: str) -> DataFrame:
        if self._is_small:
            return df.withColumn(
                output_col, F.sum(delta_col).over(Window.orderBy(_ENDPOINT_ORDER))
            )
        return running_total(
            df.withColumn("line", F.lit(0)),
            "line",
            _ENDPOINT_ORDER,
            delta_col,
            output_col,
        )


def _build_endpoint(bound_col: str, event_type: int) -> Column:
    weight = F.when(F.isnull("rate"), _NULL_RATE_WEIGHT + 1).otherwise(1)
    rate = F.col("rate")
    if event_type == _CLOSES:
        weight, rate = -weight, -rate
    sort_cols = F.col(bound_col).alias("point"), F.lit(event_type).alias("turn")
    return F.struct(*sort_cols, weight.alias("weight"), rate.alias("rate"))

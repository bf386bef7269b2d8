"""Array search and prefix-sum expressions that avoid a full array scan per element."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``expr``, evaluating ``expr`` only once per row.

    Spark inlines an expression into each lambda that references it and re-evaluates it per element.
    """
    return F.transform(F.array(expr), lambda value: func(value))[0]


def long_array_literal(numbers: Iterable[int]) -> Column:
    """Build an ``array<long>`` from a single literal, so the plan does not grow a node per value."""
    tokens = F.split(F.lit(",".join(map(str, numbers))), ",")
    return F.array_remove(tokens, "").cast("array<long>")


def count_leading_matches(
    values: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Count the elements matching ``predicate`` by binary search. Matches must form a prefix."""
    highest_bit = F.floor(F.log2(F.size(values) + 0.5)).cast("int")

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        is_match = (candidate <= F.size(values)) & predicate(
            F.get(values, candidate - 1)
        )
        return F.when(is_match, candidate).otherwise(count)

    return F.aggregate(
        F.sequence(F.greatest(highest_bit, F.lit(0)), F.lit(0)), F.lit(0), search_step
    )


def chunk_array(values: Column) -> Column:
    """Split an array of n elements into consecutive chunks of about sqrt(n) elements."""

    def split_into_chunks(array: Column) -> Column:
        size = F.greatest(F.size(array), F.lit(1))
        chunk_size = F.ceil(F.sqrt(size)).cast("int")
        starts = F.sequence(F.lit(1), size, chunk_size)
        return F.transform(starts, lambda start: F.slice(array, start, chunk_size))

    return evaluate_once(values, split_into_chunks)


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so the sums are computed per chunk (see :func:`chunk_array`).
    """

    def scan(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial.cast("long")).cast("array<long>"),
            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
        )

    def scan_chunks(chunks: Column) -> Column:
        totals = F.transform(
            chunks, lambda chunk: F.aggregate(chunk, F.lit(0).cast("long"), _add)
        )
        sums = F.zip_with(
            chunks,
            F.slice(scan(totals, F.lit(0)), 1, F.size(chunks)),
            lambda chunk, offset: F.slice(scan(chunk, offset), 2, F.size(chunk)),
        )
        return F.flatten(sums)

    return evaluate_once(chunk_array(numbers), scan_chunks)


def _add(left: Column, right: Column) -> Column:
    return left + right

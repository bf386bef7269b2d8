"""Helpers for column references and conditional (CASE WHEN) expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, as Spark's built-in functions do."""
    return F.col(col) if isinstance(col, str) else col


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Returns false if there are none."""
    return reduce(or_, [*conditions] or [F.lit(False)])


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value for the first true condition. Null conditions are treated as false."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(default) if expr is None else expr.otherwise(default)


def decode(
    code: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up a code in a small static mapping. Null and unmapped codes return ``default``."""
    code = as_column(code)
    return first_match(
        ((code == key, value) for key, value in mapping.items()), default
    )


def band_by_upper_bound(
    amount: ColumnOrName, bands: Mapping[Any, Any], default: Any
) -> Column:
    """Return the value for the smallest upper bound >= ``amount``, or ``default`` if none."""
    amount = as_column(amount)
    return first_match(
        ((amount <= bound, bands[bound]) for bound in sorted(bands)), default
    )


def band_by_lower_bound(
    amount: ColumnOrName, bands: Mapping[Any, Any], default: Any
) -> Column:
    """Return the value for the largest lower bound <= ``amount``, or ``default`` if none."""
    amount = as_column(amount)
    bounds_desc = sorted(bands, reverse=True)
    return first_match(
        ((amount >= bound, bands[bound]) for bound in bounds_desc), default
    )

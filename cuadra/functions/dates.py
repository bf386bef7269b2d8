"""Date helpers. None of them read the system clock; the processing date is always a parameter."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadra.functions.columns import ColumnOrName, as_column


def in_year(col: ColumnOrName, year: int) -> Column:
    """Check whether a date or timestamp is in ``year``, using a range for predicate pushdown."""
    col = as_column(col)
    return (col >= date(year, 1, 1)) & (col < date(year + 1, 1, 1))


def add_months_keep_month_end(day: ColumnOrName, months: Column | int) -> Column:
    """Add months, preserving month ends: 28 February + 1 month is 31 March."""
    day = as_column(day)
    shifted = F.add_months(day, months)
    return F.when(day == F.last_day(day), F.last_day(shifted)).otherwise(shifted)


def years_between(start: ColumnOrName, end: ColumnOrName | date) -> Column:
    """Return fractional years as ``months_between / 12``. Partial months assume 31 days."""
    end = F.lit(end) if isinstance(end, date) else as_column(end)
    return F.months_between(end, as_column(start), roundOff=False) / 12


def completed_years(start: ColumnOrName, end: ColumnOrName | date) -> Column:
    """Return the whole years from ``start`` to ``end``, truncated toward zero."""
    return years_between(start, end).cast("long")


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of the month. Use it as a grouping key and format after aggregating."""
    return F.trunc(as_column(day), "month")


def day_text(day: ColumnOrName) -> Column:
    """Format a date as ``dd/MM/yyyy``, e.g. ``31/12/2025``."""
    return F.date_format(as_column(day), "dd/MM/yyyy")


def format_time(timestamp: ColumnOrName) -> Column:
    """Format the wall-clock time of a timestamp, e.g. ``09:30:00``.

    Avoids ``date_format``, which applies the session time zone and shifts times in a DST gap.
    """
    return F.substring(
        F.substring_index(as_column(timestamp).cast("string"), " ", -1), 1, 8
    )

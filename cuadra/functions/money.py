"""Exact decimal arithmetic and number formatting. Rounding is always half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadra.functions.columns import ColumnOrName, as_column

Amount = Decimal | int

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


def decimal_literal(number: Amount | float | str) -> Column:
    """Create a decimal literal, so a parameter such as ``0.19`` never promotes money to double."""
    return F.lit(Decimal(str(number)))


def round_to_integer(amount: ColumnOrName) -> Column:
    """Round the amount to the nearest integer."""
    return F.round(as_column(amount)).cast("long")


def percent_of(amount: ColumnOrName, percent: Column | Amount) -> Column:
    """Return ``amount * percent / 100`` without rounding."""
    percent = percent if isinstance(percent, Column) else decimal_literal(percent)
    return as_column(amount) * (percent * decimal_literal("0.01"))


def zero_if_null(amount: ColumnOrName) -> Column:
    """Replace null with zero, preserving the column type."""
    return F.coalesce(as_column(amount), F.lit(0).cast("tinyint"))


def total(amount: ColumnOrName) -> Column:
    """Sum the amounts, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(as_column(amount)))


def rounded_quotient(dividend: Column, divisor: Column, scale: int) -> Column:
    """Divide and round once to ``scale`` decimal places. Returns null if the divisor is 0.

    Decimal division and ``avg`` round to their own scale, and double rounding can be off by a
    cent. Subtracting the remainder first makes the division exact.
    """
    denominator = F.abs(divisor) * 2
    numerator = F.abs(dividend) * decimal_literal(2 * 10**scale) + F.abs(divisor)
    unscaled = F.try_divide(
        numerator - F.try_mod(numerator, denominator), denominator
    ).cast("decimal(30,0)")
    quantum = decimal_literal(Decimal(1).scaleb(-scale))
    return unscaled * F.when((dividend < 0) == (divisor < 0), quantum).otherwise(
        -quantum
    )


def amount_text(
    amount: ColumnOrName, scale: int = 0, symbol: str = "", separators: str = ",."
) -> Column:
    """Round and format an amount, e.g. ``-$1,200.50``, with no padding or truncation.

    ``separators`` is the thousands separator followed by the decimal separator. Null stays null.
    """
    rounded = F.round(as_column(amount), scale)
    digits = F.format_number(F.abs(rounded), scale)
    if separators != ",.":
        digits = F.translate(digits, ",.", separators)
    return F.concat(F.when(rounded < 0, f"-{symbol}").otherwise(symbol), digits)


def pesos(amount: ColumnOrName) -> Column:
    """Format an amount as whole pesos, e.g. ``$1,234,567``."""
    return amount_text(amount, symbol="$")


def format_plain_number(number: ColumnOrName) -> Column:
    """Format a number without trailing fractional zeros, e.g. ``5.5``, ``0.25``, ``10``."""
    return F.regexp_replace(
        as_column(number).cast("string"), r"\.0*$|(\.\d*[1-9])0+$", "$1"
    )


def format_percent(percent: ColumnOrName) -> Column:
    """Format a percentage, e.g. ``5.5%``."""
    return F.concat(format_plain_number(percent), F.lit("%"))

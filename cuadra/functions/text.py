"""String helpers for names, identifiers and email addresses. Null parts concatenate as empty."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadra.functions.columns import ColumnOrName, any_of, as_column

# Matches a well-formed email address.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"

_PLAIN_WORDS = r"\A[ \p{L}\p{N}]*+\z"
_NON_SPACE_DELIMITER = r"([^ \p{L}\p{N}])"


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null. Whitespace-only strings are unchanged."""
    return F.nullif(as_column(text), F.lit(""))


def concat_with_separator(*cols: ColumnOrName, separator: str = "") -> Column:
    """Concatenate columns as strings. Unlike ``concat_ws``, keeps the separators around nulls."""
    empty = F.lit("")
    strings = (F.coalesce(as_column(col).cast("string"), empty) for col in cols)
    return F.concat_ws(separator, *strings)


def full_name(*parts: ColumnOrName) -> Column:
    """Join name parts with a space. A null middle name leaves two consecutive spaces."""
    return concat_with_separator(*parts, separator=" ")


def format_tax_id(number: ColumnOrName, check_digit: ColumnOrName) -> Column:
    """Format a national id with its stored check digit, e.g. ``12345678-K``."""
    return concat_with_separator(number, check_digit, separator="-")


def grouped_id(number: ColumnOrName, min_digits: int = 1) -> Column:
    """Format an id with thousands separators, zero-padded to ``min_digits``: ``07,654,321``."""
    digits = F.format_number(as_column(number), 0)
    padding = f"{10**min_digits - 1:,}".replace("9", "0")
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(len(padding))), padding)


def title_case(text: ColumnOrName) -> Column:
    """Capitalise each alphanumeric sequence: ``o'neil-paz`` becomes ``O'Neil-Paz``.

    ``initcap`` only splits words on spaces, so a temporary space is added after other delimiters.
    """
    text = as_column(text)
    spaced = F.initcap(F.regexp_replace(text, _NON_SPACE_DELIMITER, "$1 "))
    return F.when(text.rlike(_PLAIN_WORDS), F.initcap(text)).otherwise(
        F.regexp_replace(spaced, f"{_NON_SPACE_DELIMITER} ", "$1")
    )


def normalize_text(text: ColumnOrName) -> Column:
    """Uppercase, trim, collapse whitespace and strip Spanish accents (composed or decomposed)."""
    unaccented = F.translate(
        F.regexp_replace(F.upper(text), r"\p{M}", ""), "ÁÉÍÓÚÜÑ", "AEIOUUN"
    )
    return F.trim(F.regexp_replace(unaccented, r"\s+", " "))


def substring_or_null(text: ColumnOrName, start: int, length: int) -> Column:
    """Return a substring, or null if ``start`` is out of range. Negative counts from the end."""
    text = as_column(text).cast("string")
    return F.when(F.length(text) >= abs(start), F.substring(text, start, length))


def contains_any(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any keyword. Matching is case- and accent-sensitive."""
    text = as_column(text)
    return any_of(text.contains(keyword) for keyword in keywords)


def is_email(text: ColumnOrName) -> Column:
    """Check whether the entire string is an email address. A trailing newline is rejected."""
    return as_column(text).rlike(rf"\A{EMAIL_PATTERN}\z")


def email_domain(text: ColumnOrName) -> Column:
    """Return everything after the first ``@`` without validating it, or null if there is none."""
    text = as_column(text)
    position = F.instr(text, "@")
    return F.when(position > 0, F.substr(text, position + 1))

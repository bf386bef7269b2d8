"""Declarative table constraints. Parquet enforces none, so checks and loads apply them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.functions.columns import any_of

TableLoader = Callable[[str], DataFrame]
"""A function that loads a table by name."""


@dataclass(frozen=True)
class Required:
    """The column must not be null. Empty strings are treated as null."""

    column: str
    kind: ClassVar[str] = "NOT_NULL"

    @property
    def name(self) -> str:
        return f"{self.column}_required"

    def broken(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class Check:
    """A predicate on the column must not be false. A null result passes."""

    name: str
    column: str
    holds: Callable[[Column], Column]
    kind: ClassVar[str] = "CHECK"

    def broken(self) -> Column:
        return ~self.holds(F.col(self.column))


@dataclass(frozen=True)
class Limit:
    """A measure of the column's value, such as its length, must not exceed ``allowed``."""

    column: str
    allowed: int
    measure: Callable[[Column], Column]
    kind: ClassVar[str] = "LIMIT"

    @property
    def name(self) -> str:
        return f"{self.column}_fits"

    def actual(self) -> Column:
        return self.measure(F.col(self.column)).cast("long")

    def broken(self) -> Column:
        return self.actual() > self.allowed


@dataclass(frozen=True)
class ForeignKey:
    """The column's value must exist in the referenced parent column. Nulls are allowed."""

    column: str
    parent: str
    parent_column: str
    broadcast_limit: int | None = None
    kind: ClassVar[str] = "FOREIGN_KEY"

    @property
    def name(self) -> str:
        return f"{self.column}_in_{self.parent}"

    def parent_keys(self, load_table: TableLoader) -> DataFrame:
        """Return the distinct parent keys as a single-column DataFrame."""
        return load_table(self.parent).select(self.parent_column).distinct()


@dataclass(frozen=True)
class PrimaryKey:
    """The columns must be non-null, and their combination must be unique."""

    columns: Sequence[str]
    kind: ClassVar[str] = "PRIMARY_KEY"

    @property
    def column(self) -> str:
        return ",".join(self.columns)


@dataclass(frozen=True)
class Unique:
    """The combination of ``columns`` must be unique in rows matching the SQL predicate ``among``.

    Rows with a null in any of these columns are exempt.
    """

    columns: str | Sequence[str]
    among: str = "true"
    kind: ClassVar[str] = "UNIQUE"

    @property
    def names(self) -> Sequence[str]:
        return [self.columns] if isinstance(self.columns, str) else self.columns

    @property
    def column(self) -> str:
        return ",".join(self.names)

    def applies(self) -> Column:
        """Return whether the row is subject to the uniqueness check."""
        return F.expr(self.among) & ~any_of(map(F.isnull, self.names))


RowRule = Required | Check | Limit
"""A constraint that is evaluated on each row independently."""

Constraint = RowRule | ForeignKey | PrimaryKey | Unique


def required(*columns: str) -> list[Required]:
    """Create a :class:`Required` constraint for each column."""
    return [Required(column) for column in columns]


def at_least(name: str, column: str, minimum: Any) -> Check:
    """Require the value to be at least ``minimum``."""
    return Check(name, column, lambda value: value >= minimum)


def in_range(name: str, column: str, low: Any, high: Any) -> Check:
    """Require the value to be between ``low`` and ``high``, inclusive."""
    return Check(name, column, lambda value: value.between(low, high))


def one_of(name: str, column: str, *allowed: Any) -> Check:
    """Require the value to exactly match one of the ``allowed`` values."""
    return Check(name, column, lambda value: value.isin(*allowed))


def max_length(column: str, characters: int) -> Limit:
    """Limit a string's length to ``characters`` code points."""
    return Limit(column, characters, F.length)


def max_digits(column: str, digits: int) -> Limit:
    """Limit a number to ``digits`` digits before the decimal point."""
    return Limit(
        column, digits, lambda value: F.length(F.floor(F.abs(value)).cast("string"))
    )

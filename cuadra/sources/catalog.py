"""The catalog: a single table combining all small lookup tables, keyed by column name and code."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.operators.constraints import ForeignKey, TableLoader
from cuadra.operators.skew import lookup

# The catalog does not grow with data volume. Up to this size it is broadcast regardless of the
# session threshold, because shuffling a fact table on low-cardinality codes causes severe skew.
MAX_CATALOG_BYTES = 8 * 1024 * 1024


class Catalog:
    """Resolves code columns to their names through lookup joins."""

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows

    def entries(self, column: str) -> DataFrame:
        """Return the catalog rows for a column. Nested fields are matched by their leaf name."""
        return self._rows.filter(F.col("campo") == column.rpartition(".")[2])

    def named(self, rows: DataFrame, **columns: str) -> DataFrame:
        """Add name columns, e.g. ``named(staff, city="codcomuna")``, dropping unmatched rows."""
        return self._join(rows, columns, "inner")

    def named_if_known(self, rows: DataFrame, **columns: str) -> DataFrame:
        """Like :meth:`named`, but use a left join so null or unknown codes get a null name."""
        return self._join(rows, columns, "left")

    def _join(self, rows: DataFrame, columns: dict[str, str], how: str) -> DataFrame:
        for alias, code_column in columns.items():
            lookup_df = self.entries(code_column).selectExpr(
                "codigo AS _code", f"nombre AS {alias}"
            )
            keyed_df = rows.withColumn("_code", F.col(code_column))
            rows = lookup(
                keyed_df, lookup_df, "_code", how, broadcast_limit=MAX_CATALOG_BYTES
            )
        return rows.drop("_code")


@dataclass(frozen=True)
class KnownCode(ForeignKey):
    """Foreign key constraint requiring every non-null code to exist in the catalog."""

    parent: str = "catalogo"
    parent_column: str = "codigo"
    broadcast_limit: int | None = MAX_CATALOG_BYTES

    def parent_keys(self, load_table: TableLoader) -> DataFrame:
        return (
            Catalog(load_table(self.parent))
            .entries(self.column)
            .select(self.parent_column)
        )

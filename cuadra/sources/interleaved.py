"""A Z-order file layout that supports point lookups on several columns without indexes.

Sorting by one column spreads the values of the others across all files. Instead, each value is
mapped to its rank among sampled quantiles, and rows are sorted by the interleaved bits of those
ranks. Each row group then covers a narrow range of every column, regardless of the distribution.
With two columns, Parquet min/max statistics prune a lookup to about the square root of the number
of row groups. Bloom filters and dictionary filtering skip most of the remainder.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cuadra.functions.arrays import count_leading_matches
from cuadra.operators.skew import deduplicate_and_sort
from cuadra.sources.store import Release, Snapshot

_RANK_BITS = 10
_SAMPLE_SIZE = 16 << _RANK_BITS
# String prefixes preserve sort order, so they work as quantile boundaries and keep the sample small.
_BOUNDARY_PREFIX_LENGTH = 64


@dataclass(frozen=True)
class ZOrderLayout:
    """A layout for lookups on any of up to six ``columns``, with ``group_rows`` rows per row group."""

    columns: Sequence[str]
    group_rows: int = 100_000

    def __post_init__(self) -> None:
        if not 0 < len(self.columns) * _RANK_BITS < 64:
            raise ValueError("A layout serves one to six lookup columns.")

    def write(self, df: DataFrame, release: Release, table: str) -> None:
        """Overwrite a table with deduplicated, Z-ordered rows. Skewed values span multiple files."""
        rank_cols = {f"_rank_{i}": rank for i, rank in enumerate(self._ranks(df))}
        bit_exprs = (
            f"shiftleft(bigint(getbit({name}, {bit})), {bit * len(rank_cols) + offset})"
            for offset, name in enumerate(rank_cols)
            for bit in range(_RANK_BITS)
        )
        z_value = F.expr(" + ".join(bit_exprs)).alias("_cell")
        z_value_df = df.withColumns(rank_cols).select(*df.columns, z_value)
        sort_cols = ["_cell", *self.columns]
        sorted_df = deduplicate_and_sort(z_value_df, *df.columns, order=sort_cols).drop(
            "_cell"
        )
        options = {
            f"parquet.bloom.filter.expected.ndv#{c}": self.group_rows
            for c in self.columns
        }
        writer = sorted_df.write.option(
            "parquet.block.row.count.limit", self.group_rows
        )
        writer.options(**options).parquet(release.new_folder(table, sorted_df.schema))
        release.marks[f"{table} lookup columns"] = list(self.columns)

    def _ranks(self, df: DataFrame) -> list[Column]:
        """Return a quantile rank expression for each lookup column. Nulls get rank 0.

        A value that spans several quantiles gets their midpoint, which separates it from
        adjacent rare values.
        """

        def truncate_if_string(name: str) -> Column:
            is_string = dict(df.dtypes)[name] == "string"
            return (
                F.substring(name, 1, _BOUNDARY_PREFIX_LENGTH).alias(name)
                if is_string
                else F.col(name)
            )

        def quantiles_as_json(name: str) -> Column:
            values = F.col(name)
            indices = F.sequence(F.lit(1), F.lit((1 << _RANK_BITS) - 1))
            quantiles = F.transform(
                indices,
                lambda i: F.get(values, F.shiftright(i * F.size(values), _RANK_BITS)),
            )
            return F.to_json(F.array_compact(quantiles))

        fraction = min(_SAMPLE_SIZE / max(df.count(), 1), 1.0)
        sample_df = df.select(*map(truncate_if_string, self.columns)).sample(
            fraction, seed=1
        )
        sorted_values_df = sample_df.agg(
            *(F.sort_array(F.collect_list(c)).alias(c) for c in self.columns)
        )
        quantiles_row = sorted_values_df.select(
            *map(quantiles_as_json, self.columns)
        ).first()

        def quantile_rank(name: str, boundaries_json: str) -> Column:
            boundaries = F.from_json(
                F.lit(boundaries_json), ArrayType(df.schema[name].dataType)
            )
            lower_rank = count_leading_matches(
                boundaries, lambda boundary: boundary < F.col(name)
            )
            upper_rank = count_leading_matches(
                boundaries, lambda boundary: boundary <= F.col(name)
            )
            return F.shiftright(lower_rank + upper_rank, 1)

        return [*map(quantile_rank, self.columns, quantiles_row)]


def find_rows_by_value(
    snapshot: Snapshot, table: str, column: str, value: Any
) -> DataFrame:
    """Return the rows of a Z-ordered table where ``column`` equals ``value``. None matches nulls."""
    df = snapshot.read(table)
    if column not in (lookup_cols := snapshot.marks.get(f"{table} lookup columns", [])):
        raise LookupError(
            f"{table} is laid out for lookups by {lookup_cols}, not by {column!r}."
        )
    return df.filter(F.isnull(column) if value is None else F.col(column) == value)

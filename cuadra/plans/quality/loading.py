"""Validate and load related tables in dependency order, parents before children."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import chain
from operator import call

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cuadra.functions.columns import first_match
from cuadra.operators.checks import (
    DUPLICATE,
    REASONS_COLUMN,
    RowConstraints,
    reject_repeats,
    find_duplicate_values,
    validate_rows,
)
from cuadra.operators.constraints import TableLoader, Unique
from cuadra.operators.totals import Metrics, count_rows_as_columns
from cuadra.operators.uniqueness import CONFLICT_COLUMNS, reject_clashes
from cuadra.runtime.session import run_concurrently
from cuadra.sources.extracts import Extracts
from cuadra.sources.literal import literal_table
from cuadra.sources.store import PublishRefused, Release, Snapshot, Store

SUMMARY_TABLE = "load_summary"
_SUMMARY_SCHEMA = "table_name string, rows_in bigint, loaded bigint, rejected bigint"


@dataclass(frozen=True)
class TableLoad:
    """A target table, its candidate rows and the constraints they must satisfy.

    ``unique`` is a column name or a sequence of unique keys. Uniqueness is enforced as if the
    otherwise valid rows were inserted one by one, ordered by their first column. ``complete`` can
    populate generated columns after validation, when ``reasons`` shows which rows passed. If
    computing the candidates requires a shuffle, ``raw`` holds the pre-shuffle rows, which are then
    used for hot key detection.
    """

    name: str
    candidates: DataFrame
    constraints: RowConstraints
    complete: Callable[[DataFrame], DataFrame] = lambda df: df
    raw: DataFrame | None = None
    unique: str | Sequence[Unique] = ()

    def screened(self, parents: TableLoader) -> DataFrame:
        """Validate the candidate rows and return them with their rejection ``reasons``."""
        validated_df = validate_rows(
            self.candidates, self.constraints, parents, self.raw
        )
        reject_duplicates = (
            reject_repeats if isinstance(self.unique, str) else reject_clashes
        )
        return (
            reject_duplicates(validated_df, self.unique, validated_df.columns[0])
            if self.unique
            else validated_df
        )


def load_tables(
    source: Extracts, target: Store, *stages: Sequence[TableLoad], **parents: DataFrame
) -> Metrics:
    """Atomically replace each table, its ``<table>_rejected`` quarantine and ``load_summary``.

    Tables within a stage load concurrently. A foreign key to a table from an earlier stage is
    checked against its accepted rows only, so rejections cascade from parent to child. Any other
    parent table is resolved from ``parents`` or the extracts. The candidate rows are counted
    independently in parallel, and nothing is published unless the written row counts match and
    all unique constraints hold.
    """
    with target.release() as release:

        def load_table(table: TableLoad) -> tuple[str, DataFrame]:
            validated_df = table.complete(
                table.screened(_make_table_resolver(source, parents))
            )
            output_names = table.name, f"{table.name}_rejected"
            accepted_df, _ = release.split(
                validated_df, REASONS_COLUMN, *output_names, evidence=CONFLICT_COLUMNS
            )
            if table.unique:
                _verify_unique_keys(release, table, accepted_df)
            return table.name, accepted_df

        def load_stages() -> None:
            for stage in stages:
                parents.update(run_concurrently(source.spark, load_table, stage))

        def count_candidates() -> Row:
            return count_rows_as_columns(
                **{table.name: table.candidates for table in chain(*stages)}
            ).first()

        _, input_counts = run_concurrently(
            source.spark, call, [load_stages, count_candidates]
        )
        summary_rows = _verify_row_counts(release, input_counts.asDict())
        release.replace(
            SUMMARY_TABLE, literal_table(source.spark, _SUMMARY_SCHEMA, summary_rows)
        )
    return release.figures


def get_accepted_rows(
    source: Extracts, *stages: Sequence[TableLoad], **parents: DataFrame
) -> dict[str, DataFrame]:
    """Return the rows :func:`load_tables` would accept, by table, without generated columns."""
    for stage in stages:
        for table in stage:
            validated_df = table.screened(_make_table_resolver(source, parents))
            parents[table.name] = validated_df.filter(F.isnull(REASONS_COLUMN)).drop(
                REASONS_COLUMN
            )
    return parents


def union_loaded_and_rejected(stored: Snapshot, tables: Iterable[str]) -> DataFrame:
    """Union the tables with their quarantine tables, adding ``table_name`` and ``loaded``.

    Columns missing from a table are filled with nulls.
    """
    combined_df = None
    for table in tables:
        for name in (table, f"{table}_rejected"):
            df = stored.read(name).withColumn("table_name", F.lit(table))
            combined_df = (
                df
                if combined_df is None
                else combined_df.unionByName(df, allowMissingColumns=True)
            )
    return combined_df.withColumn("loaded", F.isnull(REASONS_COLUMN))


def load_status() -> Column:
    """Classify each row of :func:`union_loaded_and_rejected` as LOADED, DUPLICATE or INVALID."""
    statuses = [
        (F.col("loaded"), "LOADED"),
        (F.col(REASONS_COLUMN) == DUPLICATE, DUPLICATE),
    ]
    return first_match(statuses, "INVALID")


def _verify_unique_keys(
    release: Release, table: TableLoad, written_df: DataFrame
) -> None:
    keys = [Unique(table.unique)] if isinstance(table.unique, str) else table.unique
    duplicate_counts = count_rows_as_columns(
        **{key.column: find_duplicate_values(written_df, key) for key in keys}
    ).first()
    if any(duplicate_counts):
        raise PublishRefused(
            release,
            f"Unique values repeat in {table.name}",
            **duplicate_counts.asDict(),
        )


def _make_table_resolver(
    source: Extracts, parents: dict[str, DataFrame]
) -> TableLoader:
    return lambda name: parents[name] if name in parents else source.table(name)


def _verify_row_counts(release: Release, offered: dict[str, int]) -> list[tuple]:
    written_counts = count_rows_as_columns(
        **{name: release.read(name) for name in release.figures}
    ).first()
    summary_rows = [
        (name, n, written_counts[name], written_counts[f"{name}_rejected"])
        for name, n in offered.items()
    ]
    if mismatches := {
        name: loaded + rejected - n
        for name, n, loaded, rejected in summary_rows
        if loaded + rejected != n
    }:
        raise PublishRefused(release, "Rows were lost or doubled", **mismatches)
    return summary_rows

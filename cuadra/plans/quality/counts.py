"""Row counts for verifying loads and jobs, and exact column profiling."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cuadra.functions.dates import in_year
from cuadra.operators.skew import deduplicate
from cuadra.operators.statistics import profile
from cuadra.operators.totals import (
    reconcile_row_counts,
    count_rows_by_table,
    union_with_label,
)
from cuadra.plans import PROCESS_DATE
from cuadra.plans.cards.points import compute_points_for_year
from cuadra.plans.cards.transactions import TRANSACTION_KEY
from cuadra.plans.clinic.fines import compute_fines_for_year, filter_late_payments
from cuadra.plans.workforce.logins import derive_logins
from cuadra.sources.extracts import Extracts
from cuadra.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class TableSelection:
    """The columns or struct fields to select from an extract, and a SQL row filter."""

    table: str
    columns: Sequence[str] = ("*",)
    where: str = "true"


# Staging tables, identified by their nro_fila column, are counted by their own load jobs.
COUNTED_TABLES = tuple(
    table for table, columns in SCHEMAS.items() if "nro_fila" not in columns
)
PROFILED_TABLES = {
    "asesoria": TableSelection("asesoria"),
    "empresa": TableSelection(
        "cliente", ("numrun", "empresa.*"), where="empresa IS NOT NULL"
    ),
}


def table_row_counts(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = COUNTED_TABLES
) -> DataFrame:
    """Return the stored row count of each extract, with a label such as ``cliente: 2000``."""
    source = Extracts(spark, data_dir)
    counts = count_rows_by_table({table: source.table(table) for table in tables})
    return counts.selectExpr("*", "concat(table_name, ': ', row_count) AS label")


def reconcile_counts(
    spark: SparkSession, data_dir: str, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Compare expected and actual output row counts for the login, points and fines jobs."""
    source = Extracts(spark, data_dir)
    employees = source.table("empleado")
    transactions = source.table("transaccion_tarjeta").filter(
        in_year("fecha_transaccion", as_of.year)
    )
    late_payments = filter_late_payments(source.table("atencion"), as_of.year - 1)
    counts_by_job = {
        "employee_logins": reconcile_row_counts(
            employees, derive_logins(employees, source.catalog, as_of)
        ),
        "card_points_detail": reconcile_row_counts(
            deduplicate(transactions, *TRANSACTION_KEY),
            compute_points_for_year(source, as_of.year),
        ),
        "late_payment_fines": reconcile_row_counts(
            deduplicate(late_payments, "ate_id"),
            compute_fines_for_year(source, as_of.year - 1),
        ),
    }
    return union_with_label(counts_by_job, "job_name")


def profile_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Mapping[str, TableSelection] = PROFILED_TABLES
) -> DataFrame:
    """Compute exact column statistics, by default for companies and their engagements."""
    source = Extracts(spark, data_dir)
    profiles = {
        name: profile(
            source.table(selection.table)
            .filter(selection.where)
            .select(*selection.columns)
        )
        for name, selection in tables.items()
    }
    return union_with_label(profiles, "table_name")

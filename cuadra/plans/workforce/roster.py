"""Employee roster reports: personal details, branch assignments and tenure."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.columns import any_of, decode
from cuadra.functions.dates import (
    completed_years,
    add_months_keep_month_end,
    years_between,
)
from cuadra.functions.money import Amount, pesos, round_to_integer
from cuadra.functions.text import (
    full_name,
    concat_with_separator,
    format_tax_id,
    title_case,
)
from cuadra.operators.joins import is_current
from cuadra.plans import PROCESS_DATE
from cuadra.plans.names import (
    FORMAL_NAME_COLUMNS,
    SHORT_NAME_COLUMNS,
    FULL_NAME_COLUMNS,
)
from cuadra.sources.extracts import Extracts

ACTIVE = "S"

# Seniority cohorts by hire year.
COHORTS = {2018: "Antiguo", 2019: "Antiguo", 2020: "Medio", 2021: "Medio"}
DEFAULT_COHORT = "Nuevo"


def get_active_staff(source: Extracts) -> DataFrame:
    """Return the employees flagged as active."""
    return source.table("empleado").filter(F.col("activo") == ACTIVE)


def get_current_marital_statuses(staff: DataFrame, as_of: date) -> DataFrame:
    """Return one row per employee and distinct current status in their marital history.

    ``id_estado_civil`` is overwritten with that status, and ``current_records`` counts its current
    records. The history is an array column on the employee row, so no shuffle is needed.
    """
    current_records = F.filter(
        "historial_civil", lambda record: is_current(record["fecha_termino"], as_of)
    )
    matching_statuses = F.filter(
        "_statuses", lambda status: status == F.col("id_estado_civil")
    )
    return (
        staff.withColumn("_statuses", current_records["id_estado_civil"])
        .withColumn("id_estado_civil", F.explode(F.array_distinct("_statuses")))
        .withColumn("current_records", F.size(matching_statuses).cast("long"))
        .drop("_statuses")
    )


def worker_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    low: Amount = 650_000,
    high: Amount = 3_000_000,
) -> DataFrame:
    """Return employees in a salary range with their city and job category."""
    source = Extracts(spark, data_dir)
    staff_in_range = source.table("empleado").filter(
        F.col("sueldo_base").between(low, high)
    )
    return (
        source.catalog.named(
            staff_in_range, city="codcomuna", worker_type="id_categoria_emp"
        )
        .orderBy(F.desc("city"), "sueldo_base", "id_emp")
        .select(
            "id_emp",
            format_tax_id("numrun_emp", "dvrun_emp").alias("rut"),
            title_case(full_name(*FORMAL_NAME_COLUMNS)).alias("full_name"),
            title_case("city").alias("city"),
            title_case("worker_type").alias("worker_type"),
            pesos("sueldo_base").alias("salary"),
        )
    )


def hire_cohorts(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2018, 1, 1),
    last_day: date = date(2022, 12, 31),
    low: Amount = 500_000,
    high: Amount = 750_000,
) -> DataFrame:
    """Return employees within the hire date and salary ranges, with their seniority cohort."""
    return (
        Extracts(spark, data_dir)
        .table("empleado")
        .filter(F.col("fecha_contrato").between(first_day, last_day))
        .filter(F.col("sueldo_base").between(low, high))
        .orderBy("fecha_contrato", "id_emp")
        .select(
            "id_emp",
            full_name(*SHORT_NAME_COLUMNS).alias("employee_name"),
            "fecha_contrato",
            "sueldo_base",
            decode(F.year("fecha_contrato"), COHORTS, DEFAULT_COHORT).alias("cohort"),
        )
    )


def employee_name_search(
    spark: SparkSession,
    data_dir: str,
    *,
    prefixes: Sequence[str] = ("M", "A"),
    suffix: str = "z",
) -> DataFrame:
    """Search active employees by first name prefix and surname suffix."""
    return (
        get_active_staff(Extracts(spark, data_dir))
        .filter(any_of(map(F.col("pnombre").startswith, prefixes)))
        .filter(F.col("appaterno").endswith(suffix))
        .orderBy(*SHORT_NAME_COLUMNS, "id_emp")
        .withColumn("full_name", full_name(*FORMAL_NAME_COLUMNS))
        .select("id_emp", "full_name", "sueldo_base", "fecha_contrato")
    )


def employees_by_pension_fund(
    spark: SparkSession, data_dir: str, *, funds: Sequence[int] = (210, 222)
) -> DataFrame:
    """Return active employees in the given pension funds, with insurer, salary and bonus."""
    source = Extracts(spark, data_dir)
    members = get_active_staff(source).filter(F.col("id_afp").isin(list(funds)))
    return (
        source.catalog.named(members, pension_fund="id_afp", insurer="id_salud")
        .orderBy("pension_fund", F.desc_nulls_first("sueldo_base"), "id_emp")
        .select(
            "id_emp",
            full_name(*SHORT_NAME_COLUMNS).alias("employee_name"),
            "pension_fund",
            "insurer",
            "sueldo_base",
            "bono_jefatura",
        )
    )


def branch_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all employees sorted by branch, descending salary and surname. Nulls sort highest."""
    staff = Extracts(spark, data_dir).table("empleado")
    return staff.select("id_emp", "id_sucursal", "sueldo_base", "appaterno").orderBy(
        F.asc_nulls_last("id_sucursal"),
        F.desc_nulls_first("sueldo_base"),
        F.asc_nulls_last("appaterno"),
        "id_emp",
    )


def staff_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's full name and filing name (surnames first)."""
    filing_name = concat_with_separator(
        full_name("appaterno", "apmaterno"), "pnombre", separator=", "
    )
    staff = Extracts(spark, data_dir).table("empleado")
    return staff.select(
        "id_emp",
        full_name(*FULL_NAME_COLUMNS).alias("full_name"),
        filing_name.alias("filing_name"),
    )


def marital_records(
    spark: SparkSession, data_dir: str, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Return each employee's current marital statuses as of the process date."""
    source = Extracts(spark, data_dir)
    statuses = get_current_marital_statuses(source.table("empleado"), as_of)
    enriched = source.catalog.named(statuses, marital_status="id_estado_civil")
    return enriched.select(
        "id_emp", "id_estado_civil", "marital_status", "current_records"
    )


def probation_ends(spark: SparkSession, data_dir: str, *, months: int = 3) -> DataFrame:
    """Return each employee's probation end date. Month-end hire dates map to month-end dates."""
    staff = Extracts(spark, data_dir).table("empleado")
    end_date = add_months_keep_month_end("fecha_contrato", months).alias(
        "probation_end"
    )
    return staff.select("id_emp", "fecha_contrato", end_date)


def staff_seniority(
    spark: SparkSession, data_dir: str, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Return each employee's age and tenure, in completed years and rounded to the nearest year."""
    tenure = years_between("fecha_contrato", as_of)
    staff = Extracts(spark, data_dir).table("empleado")
    return staff.select(
        "id_emp",
        completed_years("fecha_nac", as_of).alias("age"),
        F.floor(tenure).alias("completed_service"),
        round_to_integer(tenure).alias("nearest_service"),
    )

"""Salary reports, including projected bonuses and raises."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.columns import band_by_upper_bound
from cuadra.functions.dates import years_between
from cuadra.functions.money import (
    MONEY,
    Amount,
    decimal_literal,
    percent_of,
    format_percent,
    format_plain_number,
    rounded_quotient,
    total,
    round_to_integer,
    zero_if_null,
)
from cuadra.functions.text import full_name, grouped_id, format_tax_id, title_case
from cuadra.plans import PROCESS_DATE
from cuadra.plans.names import FORMAL_NAME_COLUMNS
from cuadra.plans.workforce.roster import get_active_staff, get_current_marital_statuses
from cuadra.sources.extracts import Extracts

# Members of this insurer get a bonus of this percentage of their salary.
PUBLIC_INSURER = "FONASA"
PUBLIC_INSURER_PERCENT = 1
# Seniority bonus percentage by tenure upper bound in years; the top rate applies above that.
SENIORITY_PERCENTS = {10: 10}
TOP_SENIORITY_PERCENT = 15


def salary_by_category_branch(
    spark: SparkSession, data_dir: str, *, min_average: Amount = 700_000
) -> DataFrame:
    """Aggregate headcount and salaries by job category and branch.

    Only groups whose average salary exceeds ``min_average`` are returned.
    """
    source = Extracts(spark, data_dir)
    group_keys = ("id_categoria_emp", "id_sucursal")
    salary_stats = (
        source.table("empleado")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("employees"),
            F.count("sueldo_base").alias("salaries"),
            F.max("sueldo_base").alias("max_salary"),
            F.min("sueldo_base").alias("min_salary"),
            F.sum("sueldo_base").alias("total_salary"),
        )
    )
    total_salary = F.col("total_salary")
    salary_count = F.col("salaries")
    metric_columns = (
        "employees",
        "avg_salary",
        "max_salary",
        "min_salary",
        "total_salary",
    )
    return (
        source.catalog.named(
            salary_stats, category="id_categoria_emp", branch="id_sucursal"
        )
        .filter(total_salary > salary_count * decimal_literal(min_average))
        .orderBy(F.try_divide(total_salary, salary_count).desc(), *group_keys)
        .withColumn(
            "avg_salary", rounded_quotient(total_salary, salary_count, 0).cast("long")
        )
        .select(*group_keys, "category", "branch", *metric_columns)
    )


def worker_bonuses(
    spark: SparkSession, data_dir: str, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Compute insurer and seniority bonuses per employee and current marital status.

    Dependants are counted once per current status record, so duplicate records inflate the count.
    """
    source = Extracts(spark, data_dir)
    workers = source.catalog.named(
        get_current_marital_statuses(source.table("empleado"), as_of),
        insurer="id_salud",
        pension_fund="id_afp",
        marital_status="id_estado_civil",
    )
    tenure = F.floor(years_between("fecha_contrato", as_of))
    dependants = zero_if_null(F.array_size(F.array_compact("cargas"))) * F.col(
        "current_records"
    )
    insurer_bonus = F.when(
        F.upper("insurer") == PUBLIC_INSURER,
        percent_of("sueldo_base", PUBLIC_INSURER_PERCENT),
    ).otherwise(0)
    seniority_pct = band_by_upper_bound(
        tenure, SENIORITY_PERCENTS, TOP_SENIORITY_PERCENT
    )
    return workers.orderBy("numrun_emp", "id_estado_civil").select(
        "id_emp",
        F.col("id_estado_civil").alias("status_code"),
        format_tax_id(grouped_id("numrun_emp"), "dvrun_emp").alias("rut"),
        title_case(full_name(*FORMAL_NAME_COLUMNS)).alias("full_name"),
        F.year("fecha_contrato").cast("long").alias("hire_year"),
        tenure.alias("tenure"),
        dependants.alias("dependants"),
        F.substring("insurer", 1, 10).alias("insurer"),
        "sueldo_base",
        round_to_integer(insurer_bonus).alias("insurer_bonus"),
        round_to_integer(percent_of("sueldo_base", seniority_pct)).alias(
            "seniority_bonus"
        ),
        "pension_fund",
        F.substring("marital_status", 1, 8).alias("marital_status"),
    )


def manager_bonus_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary plus manager bonus for active employees with that bonus, highest first."""
    return (
        get_active_staff(Extracts(spark, data_dir))
        .filter(F.col("bono_jefatura").isNotNull())
        .withColumn("simulated_salary", F.col("sueldo_base") + F.col("bono_jefatura"))
        .orderBy(
            F.desc_nulls_first("simulated_salary"),
            F.desc_nulls_first("appaterno"),
            "id_emp",
        )
        .withColumn("full_name", full_name(*FORMAL_NAME_COLUMNS))
        .select(
            "id_emp", "full_name", "sueldo_base", "bono_jefatura", "simulated_salary"
        )
    )


def salary_raise_projection(
    spark: SparkSession,
    data_dir: str,
    *,
    low: Amount = 550_000,
    high: Amount = 800_000,
    percent: Amount = 8,
) -> DataFrame:
    """Project salaries after a percentage raise for employees in a salary range."""
    return (
        Extracts(spark, data_dir)
        .table("empleado")
        .filter(F.col("sueldo_base").between(low, high))
        .orderBy("sueldo_base", "id_emp")
        .select(
            "id_emp",
            full_name(*FORMAL_NAME_COLUMNS).alias("full_name"),
            "sueldo_base",
            format_percent(decimal_literal(percent)).alias("raise_pct"),
            round_to_integer(
                percent_of("sueldo_base", 100 + Decimal(str(percent)))
            ).alias("simulated_salary"),
        )
    )


def above_average_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees who earn more than the overall average salary."""
    staff = Extracts(spark, data_dir).table("empleado")
    totals = staff.agg(
        F.struct(
            F.sum("sueldo_base").alias("payroll"),
            F.count("sueldo_base").alias("salaries"),
        )
    ).scalar()
    above_average = staff.filter(
        F.col("sueldo_base") * totals["salaries"] > totals["payroll"]
    )
    return above_average.select("id_emp", "id_categoria_emp", "sueldo_base")


def bonus_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count manager bonuses by job category and average them per recipient and per employee."""
    total_bonus = total("bono_jefatura")
    recipient_count = F.count("bono_jefatura")
    staff = Extracts(spark, data_dir).table("empleado")
    return staff.groupBy("id_categoria_emp").agg(
        F.count("*").alias("employees"),
        recipient_count.alias("with_bonus"),
        rounded_quotient(total_bonus, recipient_count, 2)
        .cast(MONEY)
        .alias("avg_per_recipient"),
        rounded_quotient(total_bonus, F.count("*"), 2)
        .cast(MONEY)
        .alias("avg_per_employee"),
    )


def commission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's commission rate formatted as a decimal fraction and as a percentage."""
    rate = F.col("vendedor.comision")
    sellers = (
        Extracts(spark, data_dir)
        .table("empleado")
        .filter(F.col("vendedor").isNotNull())
    )
    return sellers.select(
        "id_emp",
        format_plain_number(rate).alias("rate"),
        format_percent(rate * 100).alias("rate_pct"),
    )

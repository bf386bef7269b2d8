"""Payroll for professionals: salary, commission, fee and travel bonus per contract."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.columns import band_by_upper_bound, decode
from cuadra.functions.money import (
    percent_of,
    format_percent,
    pesos,
    round_to_integer,
    zero_if_null,
)
from cuadra.functions.text import full_name, format_tax_id
from cuadra.operators.totals import Metrics
from cuadra.plans import PROCESS_DATE
from cuadra.plans.names import SHORT_NAME_COLUMNS
from cuadra.plans.trial import trial_run
from cuadra.sources.catalog import Catalog
from cuadra.sources.extracts import Extracts
from cuadra.sources.store import Store

# Fee as a percentage of the full salary, by salary upper bound; the top rate applies above that.
FEE_PERCENTS = {1_000_000: 5, 2_000_000: 7, 3_000_000: 10, 5_000_000: 12}
TOP_FEE_PERCENT = 15
# Travel bonus by contract type name (exact match).
TRAVEL_BONUSES = {
    "Indefinido Jornada Completa": 150_000,
    "Indefinido Jornada Parcial": 120_000,
    "Plazo fijo": 60_000,
    "Honorarios": 50_000,
}


def compute_pay_per_contract(staff: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute professionals' pay, with one row per contract of a known type.

    The total is rounded once from unrounded components, so it can differ from the sum of the
    rounded columns.
    """
    professionals = catalog.named_if_known(
        staff.filter(F.col("profesional").isNotNull()),
        profession="profesional.id_profesion",
        insurer="id_salud",
    )
    contracts = professionals.select(
        "*", F.posexplode("contratos").alias("place", "contract")
    )
    salary = F.col("sueldo_base")
    commission_pct = zero_if_null("profesional.porcentaje_comision")
    commission = zero_if_null(percent_of(salary, commission_pct))
    fee_pct = band_by_upper_bound(salary, FEE_PERCENTS, TOP_FEE_PERCENT).cast(
        "decimal(5,2)"
    )
    fee = percent_of(salary, fee_pct)
    travel_bonus = decode("contract_type", TRAVEL_BONUSES, 0).cast("long")
    return catalog.named(contracts, contract_type="contract.id_tipo_contrato").select(
        "id_emp",
        (F.col("place") + 1).cast("long").alias("contract_no"),
        format_tax_id("numrun_emp", "dvrun_emp").alias("rut"),
        full_name(*SHORT_NAME_COLUMNS).alias("full_name"),
        "profession",
        salary,
        "insurer",
        commission_pct.alias("commission_pct"),
        round_to_integer(commission).alias("commission"),
        fee_pct.alias("fee_pct"),
        round_to_integer(fee).alias("fee"),
        travel_bonus.alias("travel_bonus"),
        round_to_integer(salary + commission + fee + travel_bonus).alias("total_pay"),
    )


def format_pay_statement(statement: DataFrame) -> DataFrame:
    """Sort by profession and descending salary, and format amounts and percentages as strings."""
    amount_columns = ("sueldo_base", "commission", "fee", "travel_bonus", "total_pay")
    return (
        statement.orderBy(
            F.asc_nulls_last("profession"),
            F.desc_nulls_first("sueldo_base"),
            F.desc("commission_pct"),
            "rut",
            "contract_no",
        )
        .withColumns({name: pesos(name) for name in amount_columns})
        .withColumns(
            {name: format_percent(name) for name in ("commission_pct", "fee_pct")}
        )
        .withColumnRenamed("sueldo_base", "salary")
    )


def run_payroll(source: Extracts, target: Store, *, as_of: date) -> Metrics:
    """Append the payroll for a process date to ``statement``, skipping dates already loaded."""
    pay = compute_pay_per_contract(source.table("empleado"), source.catalog)
    return target.append_once(
        "statement", pay.withColumn("generated_on", F.lit(as_of)), str(as_of)
    )


def filter_by_process_date(statement: DataFrame, as_of: date) -> DataFrame:
    """Return the stored statement rows for one process date."""
    return statement.filter(F.col("generated_on") == as_of).drop("generated_on")


def payroll_statement(
    spark: SparkSession, data_dir: str, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Return each professional's pay per contract."""
    return filter_by_process_date(
        trial_run(run_payroll, spark, data_dir, as_of=as_of).read("statement"), as_of
    )


def payroll_report(
    spark: SparkSession, data_dir: str, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Return the stored payroll statement, sorted and formatted for display."""
    return format_pay_statement(payroll_statement(spark, data_dir, as_of=as_of))

"""Loan portfolio reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.columns import decode
from cuadra.functions.dates import in_year, month_start
from cuadra.functions.money import Amount, total
from cuadra.operators.joins import join_child_totals
from cuadra.plans import PROCESS_DATE
from cuadra.plans.lending.deferrals import CAR, CONSUMER, MORTGAGE
from cuadra.plans.lending.schedule import LOAN_KEY
from cuadra.sources.extracts import Extracts

LOAN_TYPES = {MORTGAGE: "Hipotecario", CONSUMER: "Consumo", CAR: "Automotriz"}


def loan_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all loans as stored in the extract."""
    return Extracts(spark, data_dir).table("credito_cliente")


def loans_by_amount(
    spark: SparkSession,
    data_dir: str,
    *,
    low: Amount = 1_000_000,
    high: Amount = 10_000_000,
) -> DataFrame:
    """Return loans with a requested amount between ``low`` and ``high``, inclusive."""
    return loan_register(spark, data_dir).filter(
        F.col("monto_solicitado").between(low, high)
    )


def last_year_loans(
    spark: SparkSession, data_dir: str, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Return loans requested in the calendar year before the process date."""
    return loan_register(spark, data_dir).filter(
        in_year("fecha_solic_cred", as_of.year - 1)
    )


def loan_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan with its loan type name."""
    loan_type = decode("cod_credito", LOAN_TYPES, "Otro").alias("loan_kind")
    return loan_register(spark, data_dir).select(LOAN_KEY, "cod_credito", loan_type)


def monthly_loan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan count and requested amount per month, sorted by month with nulls last."""
    return (
        loan_register(spark, data_dir)
        .groupBy(month_start("fecha_solic_cred").alias("month_key"))
        .agg(F.count("*").alias("loans"), total("monto_solicitado").alias("requested"))
        .orderBy(F.asc_nulls_last("month_key"))
        .withColumn("month_key", F.date_format("month_key", "yyyy-MM"))
    )


def credit_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's loan count and total requested amount, or 0 if they have no loans."""
    source = Extracts(spark, data_dir)
    return join_child_totals(
        source.table("cliente").select("nro_cliente"),
        source.table("credito_cliente"),
        "nro_cliente",
        loans=F.count("*"),
        requested=F.sum("monto_solicitado"),
    )


def mortgage_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer with their latest mortgage date, or null if they have no mortgage."""
    source = Extracts(spark, data_dir)
    latest_mortgages = (
        source.table("credito_cliente")
        .filter(F.col("cod_credito") == MORTGAGE)
        .groupBy("nro_cliente")
        .agg(F.max("fecha_solic_cred").alias("latest_mortgage"))
    )
    customers = source.table("cliente").select("nro_cliente", "renta")
    return customers.join(latest_mortgages, "nro_cliente", "left")


def borrowers_without_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who have a loan but no card."""
    source = Extracts(spark, data_dir)
    borrowers = source.table("credito_cliente").select("nro_cliente").distinct()
    cardholders = source.table("tarjeta_cliente").select("numrun").distinct()
    return (
        source.table("cliente")
        .join(borrowers, "nro_cliente", "left_semi")
        .join(cardholders, "numrun", "left_anti")
        .select("nro_cliente", "numrun", "celular")
    )

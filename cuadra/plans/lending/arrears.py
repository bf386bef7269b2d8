"""Arrears reports and credit freezes for debt collection."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.columns import band_by_upper_bound
from cuadra.operators.changes import update_by_key
from cuadra.operators.skew import lookup
from cuadra.plans import PROCESS_DATE
from cuadra.plans.lending.schedule import INSTALLMENT_KEY, LOAN_KEY
from cuadra.sources.extracts import Extracts

AGING_BUCKETS = {30: "1-30", 60: "31-60", 90: "61-90"}
BLOCKED = "B"


def filter_overdue(installments: DataFrame, as_of: date) -> DataFrame:
    """Return installments due before ``as_of`` that still have an outstanding balance."""
    return installments.filter(
        (F.col("fecha_venc_cuota") < as_of) & (F.col("saldo_por_pagar") > 0)
    )


def aggregate_arrears_by_loan(installments: DataFrame, as_of: date) -> DataFrame:
    """Return each loan's overdue count and balance, and its oldest overdue installment."""
    oldest = F.min(F.struct("fecha_venc_cuota", "nro_cuota"))
    return (
        filter_overdue(installments, as_of)
        .dropDuplicates(INSTALLMENT_KEY)
        .groupBy(LOAN_KEY)
        .agg(
            F.count("*").alias("overdue_count"),
            F.sum("saldo_por_pagar").alias("overdue_balance"),
            oldest["nro_cuota"].alias("oldest_installment"),
            F.datediff(F.lit(as_of), oldest["fecha_venc_cuota"])
            .cast("long")
            .alias("days_overdue"),
        )
    )


def credit_arrears(
    spark: SparkSession, data_dir: str, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Return overdue loans with their oldest overdue installment and borrower's mobile number."""
    source = Extracts(spark, data_dir)
    loans = source.table("credito_cliente").select(LOAN_KEY, "nro_cliente")
    phones = source.table("cliente").select("nro_cliente", "celular")
    arrears = aggregate_arrears_by_loan(source.table("cuota_credito"), as_of)
    arrears_with_owner = arrears.join(loans, LOAN_KEY, "left")
    return lookup(
        arrears_with_owner, phones, "nro_cliente", "left", keys_like=loans
    ).select(LOAN_KEY, "nro_cliente", "celular", *arrears.drop(LOAN_KEY).columns)


def arrears_ageing(
    spark: SparkSession, data_dir: str, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Aggregate overdue loans into aging buckets based on their oldest overdue installment."""
    return (
        aggregate_arrears_by_loan(
            Extracts(spark, data_dir).table("cuota_credito"), as_of
        )
        .groupBy(
            band_by_upper_bound("days_overdue", AGING_BUCKETS, "90+").alias(
                "days_overdue"
            )
        )
        .agg(
            F.count("*").alias("loans"),
            F.sum("overdue_count").alias("installments"),
            F.sum("overdue_balance").alias("balance"),
        )
    )


def credit_freeze(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = PROCESS_DATE,
    grace_days: int = 90
) -> DataFrame:
    """Return all store accounts, blocking those of borrowers more than ``grace_days`` overdue.

    A blocked account's limit is lowered to its balance, leaving no available credit. Limits are
    never raised, and a null limit stays null. A null or negative balance counts as 0.
    """
    source = Extracts(spark, data_dir)
    delinquent = filter_overdue(
        source.table("cuota_credito"), as_of - timedelta(grace_days)
    )
    debtors = source.table("credito_cliente").join(
        delinquent.select(LOAN_KEY).distinct(), LOAN_KEY
    )
    accounts = source.table("cliente").select(
        "nro_cliente", "estado", "credito", "saldo"
    )
    balance = F.greatest("saldo", F.lit(0))
    capped_limit = F.when(F.col("credito") > balance, balance).otherwise(
        F.col("credito")
    )
    freeze_updates = {"estado": F.lit(BLOCKED), "credito": capped_limit}
    return update_by_key(accounts, debtors, ["nro_cliente"], freeze_updates)

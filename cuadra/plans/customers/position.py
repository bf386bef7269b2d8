"""Per-customer summary of loans, balances and card activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.dates import in_year
from cuadra.functions.money import zero_if_null
from cuadra.operators.joins import join_child_totals
from cuadra.operators.skew import lookup_deduplicated
from cuadra.plans import PROCESS_DATE
from cuadra.plans.cards.transactions import TRANSACTION_KEY
from cuadra.plans.lending.schedule import INSTALLMENT_KEY, LOAN_KEY
from cuadra.sources.extracts import Extracts


def customer_position(
    spark: SparkSession, data_dir: str, *, year: int = PROCESS_DATE.year
) -> DataFrame:
    """Return each customer's loans, open balance, cards and card spending for the year.

    Each table is aggregated per customer before joining, so join fan-out cannot inflate totals.
    """
    source = Extracts(spark, data_dir)
    loans = source.table("credito_cliente")
    cards = source.table("tarjeta_cliente")
    position = join_child_totals(
        source.table("cliente").select("nro_cliente", "numrun"),
        loans,
        "nro_cliente",
        credits=F.count("*"),
        credit_requested=F.sum("monto_solicitado"),
    )
    position = join_child_totals(
        position,
        _get_open_installments(source),
        "nro_cliente",
        open_balance=F.sum("saldo_por_pagar"),
    )
    return (
        join_child_totals(position, cards, "numrun", cards=F.count("*"))
        .join(_aggregate_spending_by_holder(source, year), "numrun", "left")
        .withColumns(
            {name: zero_if_null(name) for name in ("transactions", "card_amount")}
        )
        .drop("numrun")
    )


def _get_open_installments(source: Extracts) -> DataFrame:
    open_installments = source.table("cuota_credito").filter(
        F.col("saldo_por_pagar") != 0
    )
    loan_owners = source.table("credito_cliente").select(LOAN_KEY, "nro_cliente")
    return lookup_deduplicated(open_installments, loan_owners, *INSTALLMENT_KEY)


def _aggregate_spending_by_holder(source: Extracts, year: int) -> DataFrame:
    transactions = source.table("transaccion_tarjeta").filter(
        in_year("fecha_transaccion", year)
    )
    cardholders = source.table("tarjeta_cliente").select("nro_tarjeta", "numrun")
    return (
        lookup_deduplicated(transactions, cardholders, *TRANSACTION_KEY)
        .groupBy("numrun")
        .agg(
            F.count("*").alias("transactions"),
            F.sum("monto_transaccion").alias("card_amount"),
            F.max("fecha_transaccion").alias("last_transaction"),
        )
    )

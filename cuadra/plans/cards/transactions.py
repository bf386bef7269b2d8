"""Shared helpers for card jobs: deduplicate transactions and join them to their cardholders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.functions.columns import ColumnOrName
from cuadra.operators.skew import lookup, lookup_deduplicated
from cuadra.plans.customers.identity import deduplicate_by_national_id
from cuadra.sources.extracts import Extracts

TRANSACTION_KEY = ["nro_tarjeta", "nro_transaccion"]

# Catalog names of the transaction types used by the business rules. Matching is exact.
PURCHASE = "Compras Tiendas Retail o Asociadas"
ADVANCE = "Avance en Efectivo"
SUPER_ADVANCE = "Súper Avance en Efectivo"
CASH_TYPES = (ADVANCE, SUPER_ADVANCE)


def get_card_holders(source: Extracts) -> DataFrame:
    """Return each card held by a known customer, with the customer's ``numrun`` and ``dvrun``."""
    cards_df = source.table("tarjeta_cliente").select("nro_tarjeta", "numrun")
    return lookup(
        cards_df, deduplicate_by_national_id(source.table("cliente"), "dvrun"), "numrun"
    )


def deduplicate_and_join_holders(
    transactions_df: DataFrame, source: Extracts, how: str = "inner"
) -> DataFrame:
    """Deduplicate raw transactions and join them to :func:`get_card_holders`.

    Apply filters first, as every input row is shuffled.
    """
    return lookup_deduplicated(
        transactions_df, get_card_holders(source), *TRANSACTION_KEY, how
    )


def month_key(date_col: ColumnOrName) -> Column:
    """Format a date as the ``MMyyyy`` key used in card summaries, such as ``122025``."""
    return F.date_format(date_col, "MMyyyy").alias("month_key")

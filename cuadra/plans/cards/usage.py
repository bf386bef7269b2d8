"""Reports on cards, credit limits and transaction recording."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.dates import completed_years
from cuadra.functions.money import pesos
from cuadra.functions.text import (
    concat_with_separator,
    substring_or_null,
    format_tax_id,
)
from cuadra.operators.rows import take_distinct_rows
from cuadra.operators.skew import lookup
from cuadra.plans import PROCESS_DATE
from cuadra.plans.cards.transactions import TRANSACTION_KEY
from cuadra.plans.customers.identity import deduplicate_by_national_id
from cuadra.sources.extracts import Extracts


def credit_limit_listing(
    spark: SparkSession, data_dir: str, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """List cards with the holder's age and type, available limit and last year's maximum limit."""
    source = Extracts(spark, data_dir)
    customers_df = source.table("cliente")
    holders_df = deduplicate_by_national_id(
        customers_df, "dvrun", "fecha_nacimiento", "cod_tipo_cliente"
    )
    cards_df = lookup(source.table("tarjeta_cliente"), holders_df, "numrun")
    return (
        source.catalog.named_if_known(cards_df, customer_type="cod_tipo_cliente")
        .select(
            "nro_tarjeta",
            format_tax_id("numrun", "dvrun").alias("rut"),
            completed_years("fecha_nacimiento", as_of).alias("age"),
            pesos("cupo_disponible_compra").alias("available_limit"),
            "customer_type",
            pesos("cupo_anio_pasado").alias("last_year_limit"),
        )
        .orderBy(F.asc_nulls_last("age"), "nro_tarjeta")
    )


def largest_transactions(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the top ``count`` transactions by amount as a deterministic preview of the table."""
    amount_col = "monto_total_transaccion"
    transactions_df = (
        Extracts(spark, data_dir)
        .table("transaccion_tarjeta")
        .select(*TRANSACTION_KEY, "fecha_transaccion", amount_col)
        .filter(F.col(amount_col).isNotNull())
    )
    return take_distinct_rows(
        transactions_df, count, [F.desc(amount_col), *map(F.asc, TRANSACTION_KEY)]
    )


def card_limit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each card's available limit with last year's maximum limit."""
    available_limit = F.col("cupo_disponible_compra")
    last_year_limit = F.col("cupo_anio_pasado")
    cards_df = Extracts(spark, data_dir).table("tarjeta_cliente")
    return cards_df.select(
        "nro_tarjeta",
        available_limit.alias("available_limit"),
        last_year_limit.alias("last_year_limit"),
        (available_limit - last_year_limit).alias("limit_change"),
        F.lit("CLP").alias("currency"),
    )


def masked_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask card numbers for statements, showing only the issuer prefix and last four digits."""
    issuer = substring_or_null("nro_tarjeta", 1, 4)
    last_four = substring_or_null("nro_tarjeta", -4, 4)
    cards_df = Extracts(spark, data_dir).table("tarjeta_cliente")
    return cards_df.select(
        "nro_tarjeta",
        concat_with_separator(issuer, last_four, separator=" **** ").alias(
            "masked_number"
        ),
    )


def interest_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean ratio of total amount to pre-interest amount for each transaction type.

    Unlike a ratio of sums, a mean of ratios weights small and large transactions equally.
    """
    source = Extracts(spark, data_dir)
    transactions_df = source.table("transaccion_tarjeta").dropDuplicates(
        TRANSACTION_KEY
    )
    markup = F.try_divide(
        F.col("monto_total_transaccion").cast("double"), "monto_transaccion"
    )
    return (
        source.catalog.named(transactions_df, transaction_type="cod_tptran_tarjeta")
        .groupBy("transaction_type")
        .agg(F.count(markup).alias("transactions"), F.avg(markup).alias("mean_markup"))
    )


def recording_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by the number of days between transaction date and recording date."""
    delay_days = F.datediff(
        F.col("fecha_registro").cast("date"), "fecha_transaccion"
    ).cast("long")
    return (
        Extracts(spark, data_dir)
        .table("transaccion_tarjeta")
        .filter(F.col("fecha_transaccion").isNotNull())
        .dropDuplicates(TRANSACTION_KEY)
        .groupBy(delay_days.alias("days_to_record"))
        .agg(F.count("*").alias("transactions"))
    )

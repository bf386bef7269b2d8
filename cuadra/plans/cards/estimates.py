"""Approximate transaction statistics, computed in one scan without shuffling the raw rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.dates import month_start
from cuadra.operators.skew import lookup
from cuadra.operators.statistics import (
    approx_amount_percentiles,
    distinct_estimate,
    build_distinct_sketches,
    approx_profile_columns,
    find_frequent_values,
)
from cuadra.sources.extracts import Extracts


def approx_column_statistics(
    spark: SparkSession, data_dir: str, *, table: str = "transaccion_tarjeta"
) -> DataFrame:
    """Return row, null and approximate distinct counts for each column of a large table."""
    return approx_profile_columns(Extracts(spark, data_dir).table(table))


def approx_amount_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate amount percentiles per transaction type, for setting bands and brackets."""
    source = Extracts(spark, data_dir)
    transactions_df = source.table("transaccion_tarjeta")
    with_type_df = source.catalog.named(
        transactions_df, transaction_type="cod_tptran_tarjeta"
    )
    return approx_amount_percentiles(
        with_type_df, "transaction_type", "monto_total_transaccion", percents
    )


def approx_active_cardholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active cardholders per month, per year and overall.

    Yearly and overall estimates merge the monthly sketches, so they need no additional scans.
    """
    source = Extracts(spark, data_dir)
    transactions_df = (
        source.table("transaccion_tarjeta")
        .filter(F.col("fecha_transaccion").isNotNull())
        .select("nro_tarjeta", month_start("fecha_transaccion").alias("month"))
    )
    cards_df = source.table("tarjeta_cliente").select("nro_tarjeta", "numrun").dropna()
    periods = [
        F.date_format("month", "yyyy-MM"),
        F.date_format("month", "yyyy"),
        F.lit("ALL"),
    ]
    return (
        build_distinct_sketches(
            lookup(transactions_df, cards_df, "nro_tarjeta"), "month", "numrun"
        )
        .select(F.explode(F.array(*periods)).alias("period_key"), "sketch")
        .groupBy("period_key")
        .agg(distinct_estimate("sketch").alias("holders_estimate"))
    )


def approx_frequent_cards(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Return the cards that account for more than ``share`` of all raw transactions."""
    transactions_df = Extracts(spark, data_dir).table("transaccion_tarjeta")
    return find_frequent_values(transactions_df, "nro_tarjeta", share)

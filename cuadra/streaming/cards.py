"""Streaming computation of points and levies on card transactions from any year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.dates import month_start
from cuadra.functions.money import MONEY_TOTAL, total
from cuadra.operators.skew import lookup
from cuadra.operators.totals import Metrics
from cuadra.plans.cards.levy import LEVY_BASE_COLUMN, filter_cash_advances, with_levy
from cuadra.plans.cards.points import with_points
from cuadra.plans.cards.transactions import TRANSACTION_KEY, get_card_holders, month_key
from cuadra.plans.trial import trial_run
from cuadra.runtime.scratch import temporary_table
from cuadra.sources.extracts import Extracts
from cuadra.sources.store import Release, Store
from cuadra.streaming.runner import (
    BATCH_BYTES,
    ApplyBatch,
    deduplicate_across_batches,
    run_stream,
)


def follow_points(
    source: Extracts,
    target: Store,
    *,
    batch_bytes: int = BATCH_BYTES,
    every: str | None = None,
) -> Metrics:
    """Incrementally update ``points_by_month`` by adding each micro-batch to the stored totals."""

    def merge_batch_totals(batch_df: DataFrame, release: Release) -> None:
        batch_totals_df = (
            with_points(batch_df, source.catalog)
            .groupBy(
                month_start("fecha_transaccion").alias("month_key"), "transaction_type"
            )
            .agg(
                F.count("*").alias("transactions"),
                total("monto_transaccion").alias("amount"),
                F.sum("points").alias("points"),
            )
            .withColumn("month_key", month_key("month_key"))
        )
        merged_totals_df = (
            release.read_or_empty("points_by_month", like=batch_totals_df)
            .unionByName(batch_totals_df)
            .groupBy("month_key", "transaction_type")
            .agg(
                F.sum("transactions").alias("transactions"),
                F.sum("amount").cast(MONEY_TOTAL).alias("amount"),
                F.sum("points").alias("points"),
            )
        )
        release.replace("points_by_month", merged_totals_df)

    transactions_df = _stream_dated_transactions(
        source, "monto_transaccion", batch_bytes
    )
    return _run_holder_stream(
        "points", transactions_df, source, target, merge_batch_totals, every
    )


def follow_levies(
    source: Extracts,
    target: Store,
    *,
    batch_bytes: int = BATCH_BYTES,
    every: str | None = None,
) -> Metrics:
    """Append the levy on each new cash advance to ``levies``.

    Cardholders and cash advance type codes are loaded once at stream start; levy brackets are
    reloaded for every micro-batch.
    """

    def append_levies(batch_df: DataFrame, release: Release) -> None:
        levies_df = with_levy(batch_df, source.catalog)
        columns = (
            *TRANSACTION_KEY,
            "numrun",
            "fecha_transaccion",
            LEVY_BASE_COLUMN,
            "levy",
        )
        release.append("levies", levies_df.select(*columns))

    transactions_df = _stream_dated_transactions(source, LEVY_BASE_COLUMN, batch_bytes)
    advances_df = filter_cash_advances(transactions_df, source.catalog)
    return _run_holder_stream(
        "levies", advances_df, source, target, append_levies, every
    )


def stream_card_points_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all transactions and return their count, amount and points by month and type."""
    return trial_run(follow_points, spark, data_dir).read("points_by_month")


def stream_advance_levy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all transactions and return the levy on each cash advance."""
    return trial_run(follow_levies, spark, data_dir).read("levies")


def _run_holder_stream(
    name: str,
    transactions_df: DataFrame,
    source: Extracts,
    target: Store,
    apply_batch: ApplyBatch,
    every: str | None,
) -> Metrics:
    """Deduplicate transactions, inner join them to cardholders and pass them to ``apply_batch``."""
    with temporary_table(get_card_holders(source), source.spark) as holders_df:

        def apply_with_holders(batch_df: DataFrame, release: Release) -> None:
            apply_batch(lookup(batch_df, holders_df, "nro_tarjeta"), release)

        apply_deduplicated = deduplicate_across_batches(
            apply_with_holders, f"{name}_seen", TRANSACTION_KEY, "fecha_transaccion"
        )
        return run_stream(name, transactions_df, target, apply_deduplicated, every)


def _stream_dated_transactions(
    source: Extracts, amount_column: str, batch_bytes: int
) -> DataFrame:
    return (
        source.stream("transaccion_tarjeta", batch_bytes)
        .filter(F.col("fecha_transaccion").isNotNull())
        .select(
            *TRANSACTION_KEY, "fecha_transaccion", "cod_tptran_tarjeta", amount_column
        )
    )

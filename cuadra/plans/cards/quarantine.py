"""Validate raw card transactions and quarantine invalid rows so that they never fail a run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.checks import REASONS_COLUMN, concat_matching_names
from cuadra.operators.skew import deduplicate, lookup, lookup_deduplicated
from cuadra.operators.totals import Metrics, count_rows_as_columns
from cuadra.plans.cards.transactions import TRANSACTION_KEY
from cuadra.plans.customers.identity import deduplicate_by_national_id
from cuadra.plans.trial import trial_run
from cuadra.sources.extracts import Extracts
from cuadra.sources.store import PublishRefused, Store


def screened_transactions(source: Extracts) -> DataFrame:
    """Return deduplicated transactions with all failed checks in ``reasons`` (null if valid)."""
    raw_df = source.table("transaccion_tarjeta")
    customers_df = deduplicate_by_national_id(source.table("cliente")).withColumn(
        "is_customer", F.lit(True)
    )
    cards_df = lookup(
        source.table("tarjeta_cliente"), customers_df, "numrun", "left"
    ).select("nro_tarjeta", F.col("is_customer").isNotNull().alias("has_holder"))
    with_card_df = lookup_deduplicated(raw_df, cards_df, *TRANSACTION_KEY, "left")
    failure_conditions = {
        "NO_DATE": F.isnull("fecha_transaccion"),
        "NO_AMOUNT": F.isnull("monto_transaccion")
        | F.isnull("monto_total_transaccion"),
        "UNKNOWN_TYPE": F.isnull("transaction_type"),
        "UNKNOWN_CARD": F.isnull("has_holder"),
        "UNKNOWN_HOLDER": ~F.col("has_holder"),
    }
    with_type_df = source.catalog.named_if_known(
        with_card_df, transaction_type="cod_tptran_tarjeta"
    )
    return with_type_df.select(
        *raw_df.columns, concat_matching_names(failure_conditions).alias(REASONS_COLUMN)
    )


def quarantine_transactions(source: Extracts, target: Store) -> Metrics:
    """Overwrite ``clean_transactions`` and ``quarantined_transactions``.

    Raises ``PublishRefused`` unless their combined row count equals the deduplicated source count.
    """
    with target.release() as release:
        clean_df, quarantined_df = release.split(
            screened_transactions(source),
            REASONS_COLUMN,
            "clean_transactions",
            "quarantined_transactions",
        )
        counts = count_rows_as_columns(
            offered=deduplicate(source.table("transaccion_tarjeta"), *TRANSACTION_KEY),
            stored=clean_df.unionByName(quarantined_df.drop(REASONS_COLUMN)),
        ).first()
        if counts.stored != counts.offered:
            raise PublishRefused(
                release, "Rows were lost or doubled", **counts.asDict()
            )
    return release.figures


def transaction_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each card transaction is accepted or quarantined, with all failure reasons."""
    output = trial_run(quarantine_transactions, spark, data_dir)
    return (
        output.read("quarantined_transactions")
        .unionByName(output.read("clean_transactions"), allowMissingColumns=True)
        .select(
            *TRANSACTION_KEY, F.isnull(REASONS_COLUMN).alias("accepted"), REASONS_COLUMN
        )
    )

"""Regulatory levy on cash advances, charged as a percentage that depends on the amount bracket."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.columns import decode
from cuadra.functions.dates import in_year, month_start
from cuadra.functions.money import percent_of, total, round_to_integer, zero_if_null
from cuadra.operators.intervals import BracketIndex
from cuadra.operators.joins import join_bracket, join_child_totals
from cuadra.operators.totals import Metrics
from cuadra.plans import PROCESS_DATE
from cuadra.plans.cards.transactions import (
    CASH_TYPES,
    TRANSACTION_KEY,
    month_key,
    deduplicate_and_join_holders,
)
from cuadra.plans.trial import trial_run
from cuadra.sources.catalog import Catalog
from cuadra.sources.extracts import Extracts
from cuadra.sources.store import PublishRefused, Store

# Amounts below, between or above the brackets use the rate of the bracket with this lower bound.
FALLBACK_BRACKET_START = 600_001

LEVY_BASE_COLUMN = "monto_total_transaccion"
DETAIL_COLUMNS = (
    "numrun",
    "dvrun",
    *TRANSACTION_KEY,
    "fecha_transaccion",
    "transaction_type",
    LEVY_BASE_COLUMN,
    "levy",
)


def filter_cash_advances(transactions_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Filter transactions to advances and super advances."""
    with_type_df = catalog.named(transactions_df, transaction_type="cod_tptran_tarjeta")
    return with_type_df.filter(F.col("transaction_type").isin(*CASH_TYPES)).drop(
        "transaction_type"
    )


def with_levy(advances_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``rate`` and ``levy`` (whole pesos); both are null unless exactly one bracket applies."""
    with_rate_df = join_bracket(
        advances_df,
        _get_levy_brackets(catalog),
        LEVY_BASE_COLUMN,
        FALLBACK_BRACKET_START,
    )
    return with_rate_df.withColumn(
        "levy", round_to_integer(percent_of(LEVY_BASE_COLUMN, F.col("rate")))
    )


def compute_levies_for_year(source: Extracts, year: int) -> DataFrame:
    """Compute the levy on each cash advance in the year; ``numrun`` is null for unknown holders."""
    advances_df = deduplicate_and_join_holders(
        _get_advances_for_year(source, year), source, "left"
    )
    with_type_df = source.catalog.named(
        advances_df, transaction_type="cod_tptran_tarjeta"
    )
    return with_levy(with_type_df, source.catalog).select(*DETAIL_COLUMNS)


def aggregate_monthly_levy(advances_df: DataFrame) -> DataFrame:
    """Sum amounts (all advances) and levies (known cardholders only) by month and type."""
    return (
        advances_df.groupBy(
            month_start("fecha_transaccion").alias("month_key"), "transaction_type"
        )
        .agg(
            F.sum(LEVY_BASE_COLUMN).alias("total_amount"),
            total(F.when(F.col("numrun").isNotNull(), F.col("levy"))).alias(
                "total_levy"
            ),
        )
        .withColumn("month_key", month_key("month_key"))
    )


def rebuild_levy(source: Extracts, target: Store, *, year: int) -> Metrics:
    """Overwrite ``levy_detail``, ``levy_monthly`` and ``advances_without_holder`` in one release.

    Raises ``PublishRefused`` if an amount matches overlapping brackets or needs a fallback bracket
    that is missing.
    """
    reject_reason = F.when(F.col("numrun").isNull(), "UNKNOWN_CARD_OR_HOLDER")
    advances_df = compute_levies_for_year(source, year).withColumn(
        "reason", reject_reason
    )
    is_missing_levy = F.col("levy").isNull() & F.col(LEVY_BASE_COLUMN).isNotNull()
    with target.release() as release:
        detail_df, unmatched_df = release.split(
            advances_df,
            "reason",
            "levy_detail",
            "advances_without_holder",
            total_amount=LEVY_BASE_COLUMN,
            total_levy="levy",
            amounts_without_levy=is_missing_levy.cast("int"),
        )
        release.replace(
            "levy_monthly",
            aggregate_monthly_levy(detail_df.unionByName(unmatched_df.drop("reason"))),
        )
        if release.figures["levy_detail"]["amounts_without_levy"]:
            missing_levy_df = with_levy(
                detail_df.filter(is_missing_levy), source.catalog
            )
            if invalid_count := missing_levy_df.filter(
                F.col("brackets_applying") != 1
            ).count():
                message = "Amounts lie in two brackets or lack their fallback"
                raise PublishRefused(release, message, advances=invalid_count)
    return release.figures


def advance_levy_detail(
    spark: SparkSession, data_dir: str, *, year: int = PROCESS_DATE.year
) -> DataFrame:
    """Return the levy on each advance in the year, even if invalid brackets block publishing."""
    return trial_run(rebuild_levy, spark, data_dir, year=year).read("levy_detail")


def advance_levy_monthly(
    spark: SparkSession, data_dir: str, *, year: int = PROCESS_DATE.year
) -> DataFrame:
    """Return amounts and levies by month and type, even if invalid brackets block publishing."""
    return trial_run(rebuild_levy, spark, data_dir, year=year).read("levy_monthly")


def levy_by_rate(
    spark: SparkSession, data_dir: str, *, year: int = PROCESS_DATE.year
) -> DataFrame:
    """Return the year's advance count, amount range and total levy for each levy rate."""
    source = Extracts(spark, data_dir)
    advances_df = _get_advances_for_year(source, year).filter(
        F.col(LEVY_BASE_COLUMN).isNotNull()
    )
    return (
        with_levy(advances_df.dropDuplicates(TRANSACTION_KEY), source.catalog)
        .groupBy("rate")
        .agg(
            F.count("*").alias("advances"),
            F.min(LEVY_BASE_COLUMN).alias("lowest_amount"),
            F.max(LEVY_BASE_COLUMN).alias("highest_amount"),
            total("levy").alias("total_levy"),
        )
    )


def levy_tariff_review(
    spark: SparkSession, data_dir: str, *, year: int = PROCESS_DATE.year
) -> DataFrame:
    """Return the levy brackets as sorted, disjoint intervals with the year's advance totals.

    Advances in a GAP use the fallback rate, and those in an OVERLAP block publishing.
    """
    source = Extracts(spark, data_dir)
    bracket_index = BracketIndex(_get_levy_brackets(source.catalog))
    advances_df = _get_advances_for_year(source, year).filter(
        F.col(LEVY_BASE_COLUMN).isNotNull()
    )
    with_interval_df = bracket_index.locate(
        advances_df.dropDuplicates(TRANSACTION_KEY), LEVY_BASE_COLUMN, "found"
    )
    status = decode("brackets", {0: "GAP", 1: "COVERED"}, "OVERLAP")
    return join_child_totals(
        bracket_index.intervals().withColumn("status", status),
        with_interval_df.withColumn("interval_no", zero_if_null("found.interval_no")),
        "interval_no",
        advances=F.count("*"),
        total_amount=F.sum(LEVY_BASE_COLUMN),
    ).orderBy("interval_no")


def _get_levy_brackets(catalog: Catalog) -> DataFrame:
    brackets_df = catalog.entries("tramo_aporte")
    return brackets_df.selectExpr("desde AS low", "hasta AS high", "porcentaje AS rate")


def _get_advances_for_year(source: Extracts, year: int) -> DataFrame:
    transactions_df = source.table("transaccion_tarjeta").filter(
        in_year("fecha_transaccion", year)
    )
    return filter_cash_advances(transactions_df, source.catalog)

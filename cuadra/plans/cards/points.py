"""Loyalty points per transaction, and the summaries and statements derived from them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.columns import decode, first_match
from cuadra.functions.dates import in_year, month_start
from cuadra.functions.money import total
from cuadra.operators.ordered import running_total
from cuadra.operators.totals import Metrics
from cuadra.plans import PROCESS_DATE
from cuadra.plans.cards.transactions import (
    ADVANCE,
    PURCHASE,
    SUPER_ADVANCE,
    TRANSACTION_KEY,
    month_key,
    deduplicate_and_join_holders,
)
from cuadra.plans.trial import trial_run
from cuadra.sources.catalog import Catalog
from cuadra.sources.extracts import Extracts
from cuadra.sources.store import Store

BASE_POINTS = 250
# Purchase bands as (low, high, points), with inclusive bounds. An amount that falls
# between two bands, such as 50000.50, earns the base points.
PURCHASE_BANDS = ((20_000, 50_000, 300), (50_001, 100_000, 550), (100_001, None, 700))

DETAIL_COLUMNS = (
    "numrun",
    "dvrun",
    *TRANSACTION_KEY,
    "fecha_transaccion",
    "transaction_type",
    "monto_transaccion",
    "points",
)


def points_earned(transaction_type: Column, amount: Column) -> Column:
    """Return points by amount band for purchases, base points for cash advances, otherwise 0."""
    bands = (
        (amount >= low if high is None else amount.between(low, high), points)
        for low, high, points in PURCHASE_BANDS
    )
    points_by_type = {
        PURCHASE: first_match(bands, BASE_POINTS),
        ADVANCE: BASE_POINTS,
        SUPER_ADVANCE: BASE_POINTS,
    }
    return decode(transaction_type, points_by_type, 0).cast("long")


def with_points(transactions_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``transaction_type`` and ``points``, dropping transactions of an unknown type."""
    points = points_earned(F.col("transaction_type"), F.col("monto_transaccion"))
    with_type_df = catalog.named(transactions_df, transaction_type="cod_tptran_tarjeta")
    return with_type_df.withColumn("points", points)


def compute_points_for_year(source: Extracts, year: int) -> DataFrame:
    """Compute points for the year's transactions with a known cardholder and type.

    Late-arriving transactions are included.
    """
    transactions_df = source.table("transaccion_tarjeta").filter(
        in_year("fecha_transaccion", year)
    )
    return with_points(
        deduplicate_and_join_holders(transactions_df, source), source.catalog
    )


def aggregate_monthly_points(detail_df: DataFrame) -> DataFrame:
    """Sum amounts and points by month for purchases, advances and super advances."""
    sums = []
    types_by_prefix = {
        "purchase": PURCHASE,
        "advance": ADVANCE,
        "super_advance": SUPER_ADVANCE,
    }
    for prefix, transaction_type in types_by_prefix.items():
        matches_type = F.col("transaction_type") == transaction_type
        sums.append(
            total(F.when(matches_type, F.col("monto_transaccion"))).alias(
                f"{prefix}_amount"
            )
        )
        sums.append(
            total(F.when(matches_type, F.col("points"))).alias(f"{prefix}_points")
        )
    return _aggregate_by_month(detail_df, *sums)


def rebuild_points(source: Extracts, target: Store, *, year: int) -> Metrics:
    """Overwrite ``points_detail`` and ``points_monthly`` with the year's data in one release."""
    with target.release() as release:
        points_df = compute_points_for_year(source, year).select(*DETAIL_COLUMNS)
        detail_df = release.replace("points_detail", points_df)
        release.replace("points_monthly", aggregate_monthly_points(detail_df))
    return release.figures


def card_points_detail(
    spark: SparkSession, data_dir: str, *, year: int = PROCESS_DATE.year
) -> DataFrame:
    """Return the loyalty points for each card transaction in the year."""
    return trial_run(rebuild_points, spark, data_dir, year=year).read("points_detail")


def card_points_monthly(
    spark: SparkSession, data_dir: str, *, year: int = PROCESS_DATE.year
) -> DataFrame:
    """Return the year's monthly amounts and points for purchases, advances and super advances."""
    return trial_run(rebuild_points, spark, data_dir, year=year).read("points_monthly")


def late_rows_restatement(
    spark: SparkSession, data_dir: str, *, year: int = PROCESS_DATE.year
) -> DataFrame:
    """Restate each month's points to include transactions recorded after month end."""
    is_late = F.col("fecha_registro").cast("date") > F.last_day("fecha_transaccion")
    return _aggregate_by_month(
        compute_points_for_year(Extracts(spark, data_dir), year),
        F.count_if(~is_late).alias("closed_count"),
        total(F.when(~is_late, F.col("points"))).alias("closed_points"),
        F.count_if(is_late).alias("late_count"),
        total(F.when(is_late, F.col("points"))).alias("late_points"),
        total("points").alias("restated_points"),
    )


def points_running_balance(
    spark: SparkSession, data_dir: str, *, year: int = PROCESS_DATE.year
) -> DataFrame:
    """Return each cardholder's running points balance for the year, across all their cards."""
    points_df = compute_points_for_year(Extracts(spark, data_dir), year).select(
        "numrun", *TRANSACTION_KEY, "fecha_transaccion", "points"
    )
    order_cols = ["fecha_transaccion", *TRANSACTION_KEY]
    return running_total(
        points_df, "numrun", order_cols, amount="points", name="balance"
    )


def _aggregate_by_month(transactions_df: DataFrame, *aggregates: Column) -> DataFrame:
    by_month = transactions_df.groupBy(
        month_start("fecha_transaccion").alias("month_key")
    )
    return by_month.agg(*aggregates).withColumn("month_key", month_key("month_key"))

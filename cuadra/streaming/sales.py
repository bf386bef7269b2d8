"""Incremental monthly sales aggregates that handle out-of-order sales and corrections.

A correction must retract the previous revision, even if that was the month's maximum or minimum.
The stream therefore keeps a sales count per month and amount, and a log of applied revisions.
Each batch appends to the log and rewrites the counts and aggregates of the affected months.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.columns import any_of
from cuadra.functions.dates import month_start
from cuadra.operators.rows import get_latest_per_key
from cuadra.operators.skew import lookup
from cuadra.operators.totals import Metrics
from cuadra.plans.retail.sales import aggregate_monthly_sales
from cuadra.plans.trial import trial_run
from cuadra.sources.extracts import Extracts
from cuadra.sources.store import Release, Store, collect_partitions
from cuadra.streaming.runner import BATCH_BYTES, run_stream

_REVISION_COLUMNS = ("revision", "month", "total")
_MAX_FOLIO_RANGES = 32


def follow_sales(
    source: Extracts,
    target: Store,
    *,
    batch_bytes: int = BATCH_BYTES,
    every: str | None = None,
) -> Metrics:
    """Incrementally update ``monthly_sales``, ``counted_revisions`` and ``sale_amounts``."""
    sales_df = source.stream("venta", batch_bytes).withColumn(
        "month", month_start("fecha_venta")
    )
    return run_stream(
        "sales",
        sales_df.select("folio", *_REVISION_COLUMNS),
        target,
        _apply_sales_batch,
        every,
    )


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available sales and corrections and return the monthly aggregates."""
    return trial_run(follow_sales, spark, data_dir).read("monthly_sales")


def _apply_sales_batch(batch: DataFrame, release: Release) -> None:
    current_df = _get_current_revisions(
        release.read_or_empty("counted_revisions", like=batch), batch
    )
    new_revisions_df = (
        get_latest_per_key(batch, "folio", "revision")
        .join(
            current_df.select("folio", F.struct(*_REVISION_COLUMNS).alias("replaces")),
            "folio",
            "left",
        )
        .filter("replaces IS NULL OR revision > replaces.revision")
    )
    deltas_df = _compute_amount_deltas(
        release.append("counted_revisions", new_revisions_df)
    )
    month_partition = F.date_format("month", "MM-yyyy")
    affected_months = collect_partitions(deltas_df, month_partition)
    if not affected_months and "monthly_sales" in release.tables:
        return
    amounts_df = (
        release.read_parts("sale_amounts", affected_months, like=deltas_df)
        .unionByName(deltas_df)
        .groupBy("month", "total")
        .agg(F.sum("sales").alias("sales"))
        .filter(F.col("sales") != 0)
        .hint("rebalance", "month")
    )
    release.replace_parts("sale_amounts", amounts_df, month_partition, affected_months)
    updated_df = aggregate_monthly_sales(
        release.read_parts("sale_amounts", affected_months, like=amounts_df)
    )
    existing_df = release.read_or_empty("monthly_sales", like=updated_df)
    unchanged_df = existing_df.filter(
        ~F.translate("month_key", "/", "-").isin(*affected_months)
    )
    release.replace("monthly_sales", unchanged_df.unionByName(updated_df))


def _get_current_revisions(log_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the latest applied revision for each folio in the batch."""
    pruned_df = log_df.select("folio", *_REVISION_COLUMNS).filter(
        _folio_range_filter(batch)
    )
    matched_df = lookup(
        pruned_df, batch.select("folio").distinct(), "folio", "left_semi"
    )
    return get_latest_per_key(matched_df, "folio", "revision")


def _folio_range_filter(batch: DataFrame) -> Column:
    """Build a predicate of a few ranges that cover the batch's folios and exclude large gaps.

    Folios increase over time, so the scan skips most log files even if an old sale is corrected.
    """
    min_folio, max_folio = batch.agg(F.min("folio"), F.max("folio")).first()
    bucket_width = (
        1 if min_folio is None else (max_folio - min_folio) // _MAX_FOLIO_RANGES + 1
    )
    ranges_df = batch.groupBy(F.expr(f"folio div {bucket_width}")).agg(
        F.min("folio"), F.max("folio")
    )
    return any_of(
        F.col("folio").between(low, high) for _, low, high in ranges_df.collect()
    )


def _compute_amount_deltas(revisions_df: DataFrame) -> DataFrame:
    """Emit a sales count delta of +1 for each new revision and -1 for the one it replaces."""
    addition = F.struct("month", "total", F.lit(1).alias("sales"))
    retraction = F.struct("replaces.month", "replaces.total", F.lit(-1).alias("sales"))
    return revisions_df.select(F.inline(F.array(addition, retraction))).filter(
        F.col("month").isNotNull()
    )

"""Sales table maintenance: corrections, surrogate keys and sale lines.

A correction resends the full sale with the same folio and a higher revision number. Revisions
can arrive out of order; the latest is the one with the highest number and supersedes the rest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.changes import select_newer_rows
from cuadra.operators.ordered import assign_surrogate_keys, get_next_key
from cuadra.operators.rows import get_latest_per_key, get_latest_where
from cuadra.operators.totals import Metrics
from cuadra.plans.trial import trial_run
from cuadra.runtime.scratch import materialize
from cuadra.sources.extracts import Extracts
from cuadra.sources.keyed import KEYS_PER_RANGE, KeyedTable
from cuadra.sources.store import Store

# Start value and increment of the id_venta sequence.
FIRST_SALE_KEY, SALE_KEY_STEP = 5050, 3


def get_latest_sales(source: Extracts, condition: Column | None = None) -> DataFrame:
    """Return the latest revision per folio. Pass a selective ``condition`` to shuffle less data."""
    if condition is None:
        return get_latest_per_key(source.table("venta"), "folio", "revision")
    return get_latest_where(source.table("venta"), "folio", "revision", condition)


def explode_sale_lines(sales: DataFrame) -> DataFrame:
    """Return one row per sale line, with its ``folio`` and a 1-based ``line_no``."""
    exploded_df = sales.select("folio", F.posexplode("detalle").alias("place", "line"))
    return exploded_df.select(
        "folio", (F.col("place") + 1).cast("long").alias("line_no"), "line.*"
    )


def with_sale_keys(
    sales: DataFrame,
    in_use: DataFrame,
    first: int = FIRST_SALE_KEY,
    step: int = SALE_KEY_STEP,
) -> DataFrame:
    """Fill null ``id_venta`` in arrival order, starting after the highest key in ``in_use``."""
    next_key = get_next_key(in_use, "id_venta", first, step)
    return assign_surrogate_keys(
        sales, "id_venta", ["fecha_registro", "folio"], start=next_key, step=step
    )


def merge_sales(
    batch: DataFrame, target: Store, keys_per_range: int = KEYS_PER_RANGE
) -> Metrics:
    """Upsert new and corrected sales into ``sales``, writing this change set to ``sale_changes``.

    The batch is first compared with the stored revisions in its folio ranges, so only ranges
    that change are rewritten.
    """
    with target.release() as release:
        sales_table = KeyedTable(release, "sales", "folio", keys_per_range)
        changes = select_newer_rows(sales_table.near(batch), batch, "folio", "revision")
        sales_table.upsert(release.replace("sale_changes", changes).drop("action"))
    return release.figures


def upsert_sales(
    source: Extracts, target: Store, *, keys_per_range: int = KEYS_PER_RANGE
) -> Metrics:
    """Upsert the sales from a full or incremental extract into ``sales``."""
    return merge_sales(source.table("venta"), target, keys_per_range)


def rebuild_sale_lines(source: Extracts, target: Store) -> Metrics:
    """Replace ``sale_lines`` with the lines from the latest revision of every sale."""
    with target.release() as release:
        release.replace(
            "sale_lines",
            explode_sale_lines(get_latest_sales(source)),
            total_subtotal="subtotal",
        )
    return release.figures


def sale_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    first: int = FIRST_SALE_KEY,
    step: int = SALE_KEY_STEP
) -> DataFrame:
    """Return each sale's ``id_venta``, assigning gap-free surrogate keys where it is missing."""
    source = Extracts(spark, data_dir)
    is_new = F.isnull("id_venta").alias("is_new")
    sales = materialize(
        get_latest_sales(source).select("folio", "id_venta", is_new, "fecha_registro")
    )
    return with_sale_keys(sales, source.table("venta"), first, step).drop(
        "fecha_registro"
    )


def sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines from the latest revision of every sale, rebuilt as a flat table."""
    return trial_run(rebuild_sale_lines, spark, data_dir).read("sale_lines")

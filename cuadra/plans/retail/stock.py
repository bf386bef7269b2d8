"""Inventory: product delivery ingestion, stock snapshots, alerts and valuation."""

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cuadra.functions.columns import first_match
from cuadra.functions.money import (
    Amount,
    amount_text,
    decimal_literal,
    rounded_quotient,
)
from cuadra.operators.changes import apply_defaults
from cuadra.operators.totals import Metrics, union_tables
from cuadra.plans import PROCESS_DATE
from cuadra.plans.quality.rules import MINIMUM_STOCK
from cuadra.plans.trial import trial_run
from cuadra.sources.extracts import Extracts
from cuadra.sources.schemas import SCHEMAS
from cuadra.sources.store import Store

PRODUCT_DEFAULTS = {"stock_actual": 0, "stock_minimo": 0}

# Stock thresholds and price multipliers: discount above the first two, mark up below the third.
OVERSTOCK, OVERSTOCK_FACTOR = 100, Decimal("0.85")
HIGH_STOCK = 80
HIGH_STOCK_FACTOR = Decimal("0.90")
SCARCE_STOCK = 20
SCARCE_STOCK_FACTOR = Decimal("1.10")


def union_deliveries(
    deliveries: Sequence[DataFrame], defaults: Mapping[str, Any] = PRODUCT_DEFAULTS
) -> DataFrame:
    """Union product deliveries with different schemas, filling missing columns with defaults.

    The default minimum itself violates the minimum-stock rule, so violations are flagged for
    review in ``breaks_minimum`` and no rows are dropped.
    """
    schema = StructType.fromDDL(SCHEMAS["producto"])
    products = union_tables(
        apply_defaults(delivery, schema, defaults) for delivery in deliveries
    )
    return products.withColumn(
        "breaks_minimum", MINIMUM_STOCK.broken().eqNullSafe(True)
    )


def record_stock(source: Extracts, target: Store, *, as_of: date) -> Metrics:
    """Append the daily stock snapshot to ``stock_history``, skipping dates already loaded."""
    stock_levels = source.table("producto").select(
        "id_producto", "stock_actual", "stock_minimo", F.lit(as_of).alias("counted_on")
    )
    return target.append_once("stock_history", stock_levels, str(as_of))


def stock_history(
    spark: SparkSession, data_dir: str, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Dry-run the stock snapshot for the process date and return the resulting history."""
    return trial_run(record_stock, spark, data_dir, as_of=as_of).read("stock_history")


def product_stock_valuation(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = "ZAPATO",
    origin: str = "I",
    exchange_rate: Amount = 950,
    low_stock: int = 40,
    restock_up_to: int = 60,
) -> DataFrame:
    """Value imported products in pesos and add a stock alert, stock-adjusted price and margin."""
    stock, price, usd_cost = map(
        F.col, ("stock_actual", "precio_unitario", "valorcompradolar")
    )
    peso_cost = usd_cost * decimal_literal(exchange_rate)
    margin = rounded_quotient((price - peso_cost) * 100, peso_cost, 2)
    return (
        Extracts(spark, data_dir)
        .table("producto")
        .filter(stock.isNull() | (stock >= 0))
        .filter(F.upper("procedencia") == origin.upper())
        .filter(F.upper("nombre_producto").contains(keyword.upper()))
        .orderBy(F.desc("id_producto"))
        .select(
            "id_producto",
            "nombre_producto",
            _format_cost(usd_cost, 2, "Sin registro").alias("usd_text"),
            peso_cost.cast("decimal(22,2)").alias("peso_cost"),
            _format_cost(peso_cost, 0, "No convertible").alias("peso_text"),
            stock,
            _stock_alert(stock, low_stock, restock_up_to).alias("stock_alert"),
            (price * _price_factor(stock)).cast("decimal(22,4)").alias("final_price"),
            margin.cast("decimal(22,2)").alias("margin_pct"),
        )
    )


def critical_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with at most twice their minimum stock, with a color-coded status."""
    stock = F.col("stock_actual")
    min_stock = F.col("stock_minimo")
    status = first_match(
        [
            (stock <= min_stock, "🟥 CRÍTICO"),
            (stock <= min_stock * decimal_literal("1.5"), "🟨 BAJO"),
        ],
        "🟩 NORMAL",
    )
    return (
        Extracts(spark, data_dir)
        .table("producto")
        .filter(stock <= min_stock * decimal_literal(2))
        .orderBy(stock, "id_producto")
        .select(
            "id_producto",
            "nombre_producto",
            stock,
            min_stock,
            status.alias("stock_status"),
        )
    )


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's ratio of current to minimum stock, or null if the minimum is 0."""
    products = Extracts(spark, data_dir).table("producto")
    cover_ratio = F.try_divide("stock_actual", "stock_minimo").alias("cover")
    return products.select("id_producto", "stock_actual", "stock_minimo", cover_ratio)


def _format_cost(cost: Column, scale: int, null_label: str) -> Column:
    return F.coalesce(F.concat(F.lit("$"), amount_text(cost, scale)), F.lit(null_label))


def _stock_alert(stock: Column, low_stock: int, restock_up_to: int) -> Column:
    # The leading space in two of the labels is intentional.
    alerts = [
        (stock.isNull(), " Sin datos de stock"),
        (stock == 0, "STOCK AGOTADO"),
        (stock < low_stock, " ¡ALERTA stock muy bajo!"),
        (stock <= restock_up_to, "Reabastecer pronto"),
        (stock <= OVERSTOCK, "Stock adecuado"),
    ]
    return first_match(alerts, "Stock óptimo")


def _price_factor(stock: Column) -> Column:
    factors = [
        (stock > OVERSTOCK, OVERSTOCK_FACTOR),
        (stock > HIGH_STOCK, HIGH_STOCK_FACTOR),
        (stock < SCARCE_STOCK, SCARCE_STOCK_FACTOR),
    ]
    return first_match(factors, Decimal(1))

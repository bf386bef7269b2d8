"""Product and supplier search, and price formatting. Keywords are case- and accent-sensitive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.money import Amount, amount_text, pesos
from cuadra.functions.text import empty_to_null, contains_any
from cuadra.operators.skew import lookup
from cuadra.sources.extracts import Extracts

# Inclusive bounds of the mid-price segment: lower prices are economy, higher prices are premium.
MID_PRICE_RANGE = (1000, 2000)


def product_search(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: Sequence[str] = ("Leche", "Jugo", "Agua"),
) -> DataFrame:
    """Find products by any keyword in their name, with brand and category, highest stock first."""
    source = Extracts(spark, data_dir)
    matching_products = source.table("producto").filter(
        contains_any("nombre_producto", keywords)
    )
    return (
        source.catalog.named(
            matching_products, brand="id_marca", category="id_categoria"
        )
        .select(
            "id_producto",
            "nombre_producto",
            "brand",
            "category",
            "precio_unitario",
            "stock_actual",
        )
        .orderBy(F.desc_nulls_first("stock_actual"), "id_producto")
    )


def product_price_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    category_word: str = "Lácteos",
    low: Amount = 400,
    high: Amount = 1500,
) -> DataFrame:
    """Assign a price segment to the products in a category and price range, highest price first."""
    source = Extracts(spark, data_dir)
    price = F.col("precio_unitario")
    segment = (
        F.when(price < MID_PRICE_RANGE[0], "ECONÓMICO")
        .when(price <= MID_PRICE_RANGE[1], "MEDIO")
        .otherwise("PREMIUM")
    )
    products_in_range = source.table("producto").filter(price.between(low, high))
    return (
        source.catalog.named(
            products_in_range, category="id_categoria", brand="id_marca"
        )
        .filter(F.col("category").contains(category_word))
        .select(
            "id_producto", "category", "nombre_producto", "brand", price, "stock_actual"
        )
        .orderBy(price.desc(), "id_producto")
        .withColumn("segment", segment)
    )


def product_sourcing_search(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: Sequence[str] = ("Leche", "Yogurt"),
    low: Amount = 400,
    high: Amount = 1000,
    stock_above: int = 10,
    regions: Sequence[int] = (1, 2),
) -> DataFrame:
    """Find products by keyword, price range, stock threshold and supplier region."""
    source = Extracts(spark, data_dir)
    products = source.table("producto").filter(
        contains_any("nombre_producto", keywords)
        & F.col("precio_unitario").between(low, high)
        & (F.col("stock_actual") > stock_above)
    )
    regional_suppliers = _read_suppliers(source).filter(
        F.col("id_region").isin(list(regions))
    )
    products_with_supplier = lookup(products, regional_suppliers, "id_proveedor")
    return (
        source.catalog.named(products_with_supplier, region_name="id_region")
        .select(
            "id_producto",
            "nombre_producto",
            "supplier_name",
            "region_name",
            "precio_unitario",
            "stock_actual",
        )
        .orderBy("precio_unitario", "id_producto")
    )


def suppliers_by_region(
    spark: SparkSession,
    data_dir: str,
    *,
    regions: Sequence[str] = ("Región de Altavela", "Región del Cierzal"),
) -> DataFrame:
    """Return contact details of customers in the given regions who supply at least one product."""
    source = Extracts(spark, data_dir)
    supplier_ids = (
        source.table("producto").selectExpr("id_proveedor AS nro_cliente").distinct()
    )
    return (
        source.catalog.named(source.table("cliente"), region_name="id_region")
        .filter(F.col("region_name").isin(list(regions)))
        .join(supplier_ids, "nro_cliente")
        .withColumn("supplier_name", F.col("empresa.nombre"))
        .select("nro_cliente", "supplier_name", "region_name", "telefono", "mail")
        .orderBy("region_name", F.asc_nulls_last("supplier_name"), "nro_cliente")
    )


def product_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product with its supplier's name and region, or nulls where unknown."""
    source = Extracts(spark, data_dir)
    products = source.table("producto").select("id_producto", "id_proveedor")
    products_with_supplier = lookup(
        products, _read_suppliers(source), "id_proveedor", "left"
    )
    products_with_region = source.catalog.named_if_known(
        products_with_supplier, region_name="id_region"
    )
    return products_with_region.select(
        "id_producto", "id_proveedor", "supplier_name", "region_name"
    )


def price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each product's price and cost as text, including a price with Chilean separators."""
    products = Extracts(spark, data_dir).table("producto")
    return products.select(
        "id_producto",
        pesos("precio_unitario").alias("price"),
        amount_text("precio_unitario", 2, "$", separators=".,").alias("local_price"),
        amount_text("valorcompradolar", 2, "US$").alias("cost"),
    )


def shelf_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad or truncate each product's point-of-sale code and name to fit a shelf label."""
    products = Extracts(spark, data_dir).table("producto")
    return products.select(
        "id_producto",
        F.lpad(empty_to_null("codproducto"), 8, "0").alias("label_code"),
        F.rpad(empty_to_null("nombre_producto"), 24, ".").alias("label_name"),
    )


def _read_suppliers(source: Extracts) -> DataFrame:
    return source.table("cliente").selectExpr(
        "nro_cliente AS id_proveedor", "empresa.nombre AS supplier_name", "id_region"
    )

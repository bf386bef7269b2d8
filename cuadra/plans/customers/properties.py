"""Rent statistics and estimates for customers' rental properties."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.money import zero_if_null
from cuadra.operators.skew import lookup
from cuadra.runtime.scratch import materialize
from cuadra.sources.extracts import Extracts

PROPERTY_TYPE = "id_tipo_propiedad"
# Inclusive rent per square metre bounds of the mid price class; below is economical, above is high.
MID_RATE_RANGE = (5000, 10_000)


def explode_properties(customers: DataFrame) -> DataFrame:
    """Return one row per property, with its customer number and 1-based ``list_position``."""
    exploded = customers.select(
        "nro_cliente", F.posexplode("propiedades").alias("place", "property")
    )
    position = (F.col("place") + 1).cast("long").alias("list_position")
    return exploded.select("nro_cliente", position, "property.*")


def fit_rent_curves(properties: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log rent on log area for each property type.

    ``intercept`` and ``slope`` are null unless the type's priced properties have at least two
    distinct areas. All types are fitted in a single aggregation.
    """
    log_rent = F.log("valor_arriendo")
    log_area = F.log("superficie")
    has_distinct_areas = F.min("superficie") < F.max("superficie")
    return (
        properties.filter((F.col("valor_arriendo") > 0) & (F.col("superficie") > 0))
        .groupBy(PROPERTY_TYPE)
        .agg(
            F.count("*").alias("training_rows"),
            F.when(has_distinct_areas, F.regr_intercept(log_rent, log_area)).alias(
                "intercept"
            ),
            F.when(has_distinct_areas, F.regr_slope(log_rent, log_area)).alias("slope"),
        )
    )


def rent_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rent of every property with a type and an area, including unpriced ones."""
    properties = explode_properties(Extracts(spark, data_dir).table("cliente")).filter(
        F.col(PROPERTY_TYPE).isNotNull() & (F.col("superficie") > 0)
    )
    curves = materialize(
        fit_rent_curves(properties)
    )  # Gives the planner an accurate, small size.
    return lookup(properties, curves, PROPERTY_TYPE, "left").select(
        "nro_cliente",
        "list_position",
        PROPERTY_TYPE,
        "valor_arriendo",
        zero_if_null("training_rows").alias("training_rows"),
        F.exp(F.col("intercept") + F.col("slope") * F.log("superficie")).alias(
            "estimated_rent"
        ),
    )


def rent_by_property_type(
    spark: SparkSession, data_dir: str, *, min_rate: int = 1000
) -> DataFrame:
    """Return mean rent, area and rent per square metre for property types above ``min_rate``.

    The rate is the mean of the per-property ratios, not a ratio of sums.
    """
    source = Extracts(spark, data_dir)
    rent = F.col("valor_arriendo")
    area = F.col("superficie")
    rate = F.col("rent_per_m2")
    type_stats = (
        explode_properties(source.table("cliente"))
        .groupBy(PROPERTY_TYPE)
        .agg(
            F.count("nro_propiedad").alias("properties"),
            F.try_divide(F.sum(rent).cast("double"), F.count(rent)).alias("avg_rent"),
            F.try_divide(F.sum(area).cast("double"), F.count(area)).alias("avg_area"),
            F.avg(F.try_divide(rent.cast("double"), area)).alias("rent_per_m2"),
        )
    )
    price_class = (
        F.when(rate < MID_RATE_RANGE[0], "Económico")
        .when(rate <= MID_RATE_RANGE[1], "Medio")
        .otherwise("Alto")
    )
    return (
        source.catalog.named(
            type_stats.filter(rate > min_rate), property_type=PROPERTY_TYPE
        )
        .select(
            PROPERTY_TYPE, "property_type", "properties", "avg_rent", "avg_area", rate
        )
        .withColumn("price_class", price_class)
        .orderBy(rate.desc(), PROPERTY_TYPE)
    )

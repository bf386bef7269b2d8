"""Jobs and reports for the consultancy's client companies and their engagements."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.columns import decode, first_match
from cuadra.functions.dates import completed_years, in_year
from cuadra.functions.money import MONEY, rounded_quotient, zero_if_null
from cuadra.functions.text import empty_to_null, format_tax_id
from cuadra.operators.joins import join_child_totals
from cuadra.operators.totals import Metrics
from cuadra.plans import PROCESS_DATE
from cuadra.plans.trial import trial_run
from cuadra.sources.clustered import ClusteredLayout
from cuadra.sources.extracts import Extracts
from cuadra.sources.store import Store
from cuadra.sources.views import define_view

FINISHED_STATUS = "TERMINADA"

# Tier labels, their thresholds in engagements per month, and the offer for each tier.
PREMIUM = "CLIENTE PREMIUM"
REGULAR = "CLIENTE"
INFREQUENT = "CLIENTE POCO CONCURRIDO"
PREMIUM_ABOVE, REGULAR_FROM = 5, 3
OFFERS = {
    PREMIUM: "1 ASESORÍA GRATIS",
    REGULAR: "1 ASESORÍA 20% DE DESCUENTO",
    INFREQUENT: "CAPTAR CLIENTE",
}

RATINGS_VIEW = "advised_companies"
RATINGS_SYNONYM = "empresas_asesoradas"

ENGAGEMENT_LAYOUT = ClusteredLayout(
    partition_by=("end_year", "estado"), sort_by="id_empresa"
)


def rate_companies(
    customers: DataFrame, engagements: DataFrame, as_of: date
) -> DataFrame:
    """Assign a tier to each company with a start date, based on engagements finished last year.

    The estimated refund is 1% of the declared VAT times the average engagements per month.
    """
    year = as_of.year - 1
    start_date = F.col("empresa.fecha_inicio_actividades")
    companies = customers.filter(start_date.isNotNull()).select(
        "nro_cliente",
        format_tax_id("numrun", "dvrun").alias("rut"),
        F.col("empresa.nombre").alias("company_name"),
        completed_years(start_date, as_of).alias("age_years"),
        zero_if_null("empresa.iva_declarado").alias("vat"),
    )
    finished_engagements = engagements.filter(
        (F.col("estado") == FINISHED_STATUS) & in_year("fecha_termino", year)
    )
    companies_with_counts = join_child_totals(
        companies,
        finished_engagements.withColumnRenamed("id_empresa", "nro_cliente"),
        "nro_cliente",
        engagements=F.count_distinct("id_asesoria"),
    )
    count = F.col("engagements")
    monthly_avg = F.col("monthly_average")
    refund = rounded_quotient(
        (F.col("vat") * count).cast("decimal(30,2)"), F.lit(1200), 0
    )
    tier_rules = [
        (monthly_avg > PREMIUM_ABOVE, PREMIUM),
        (monthly_avg >= REGULAR_FROM, REGULAR),
    ]
    return (
        companies_with_counts.orderBy(F.asc_nulls_last("company_name"), "nro_cliente")
        .withColumn(
            "monthly_average", rounded_quotient(count, F.lit(12), 2).cast(MONEY)
        )
        .withColumn("vat_refund", refund.cast("long"))
        .withColumn("tier", first_match(tier_rules, INFREQUENT))
        .withColumns(
            {"offer": decode("tier", OFFERS), "report_year": F.lit(year).cast("long")}
        )
    )


def store_engagements(source: Extracts, target: Store) -> Metrics:
    """Overwrite ``engagements``, partitioned by end year and status and sorted by company."""
    engagements = source.table("asesoria").withColumns(
        {
            "estado": empty_to_null("estado"),
            "end_year": F.year("fecha_termino").cast("long"),
        }
    )
    with target.release() as release:
        ENGAGEMENT_LAYOUT.write(engagements, release, "engagements")
    return {"engagements": {"row_count": release.read("engagements").count()}}


def find_engagements(target: Store, **filters: object) -> DataFrame:
    """Look up engagements by ``end_year``, ``estado`` or ``id_empresa``, using file pruning."""
    return ENGAGEMENT_LAYOUT.find(target.read("engagements"), **filters)


def advised_companies(
    spark: SparkSession, data_dir: str, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Return each company's tier, estimated VAT refund and offer.

    Also registers the result as the view ``advised_companies``, aliased ``empresas_asesoradas``.
    """
    source = Extracts(spark, data_dir)
    ratings = rate_companies(source.table("cliente"), source.table("asesoria"), as_of)
    define_view(ratings, RATINGS_VIEW, RATINGS_SYNONYM)
    return spark.table(RATINGS_VIEW)


def company_tiers(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = PROCESS_DATE,
    min_age_years: int = 1,
) -> DataFrame:
    """Query the ratings view for company, engagement and VAT refund totals per tier.

    Only companies at least ``min_age_years`` old are included.
    """
    advised_companies(spark, data_dir, as_of=as_of)
    return spark.sql(
        f"""
        SELECT tier, count(*) AS companies, sum(engagements) AS engagements,
               sum(vat_refund) AS vat_refund
        FROM {RATINGS_SYNONYM}
        WHERE age_years >= :min_age_years
        GROUP BY tier
        """,
        args={"min_age_years": min_age_years},
    )


def engagement_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write engagements partitioned by end year and status, and return per-partition statistics."""
    return (
        trial_run(store_engagements, spark, data_dir)
        .read("engagements")
        .groupBy("end_year", "estado")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id_empresa").alias("companies"),
            F.min("id_empresa").alias("min_company"),
            F.max("id_empresa").alias("max_company"),
        )
    )


def adviser_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct engagements per adviser."""
    return (
        Extracts(spark, data_dir)
        .table("asesoria")
        .filter(F.col("id_emp").isNotNull())
        .groupBy("id_emp")
        .agg(F.count_distinct("id_asesoria").alias("engagements"))
    )

"""Reports on visits and their payments. Every report deduplicates visits."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.columns import any_of
from cuadra.functions.dates import day_text, month_start, format_time
from cuadra.functions.money import MONEY, rounded_quotient, total
from cuadra.functions.text import full_name
from cuadra.operators.skew import lookup_deduplicated
from cuadra.plans import PROCESS_DATE
from cuadra.plans.customers.identity import deduplicate_by_national_id
from cuadra.plans.names import SHORT_NAME_COLUMNS
from cuadra.plans.quality.rules import PAYMENT_TYPES
from cuadra.sources.extracts import Extracts

WEEKDAYS = ("Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo")


def visit_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join visits to their patient, district and specialty names, dropping unmatched visits."""
    source = Extracts(spark, data_dir)
    raw_visits = source.table("atencion").withColumnRenamed("pac_run", "numrun")
    patients = deduplicate_by_national_id(
        source.table("cliente"), *SHORT_NAME_COLUMNS, "codcomuna"
    )
    visits = lookup_deduplicated(raw_visits, patients, "numrun", "ate_id")
    return source.catalog.named(
        visits, district="codcomuna", specialty="esp_id"
    ).select(
        "ate_id",
        "fecha_atencion",
        full_name(*SHORT_NAME_COLUMNS).alias("patient_name"),
        "district",
        "specialty",
    )


def overdue_visits(
    spark: SparkSession, data_dir: str, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Return charged visits that were paid late, or are past due and still unpaid."""
    due_date = F.col("fecha_venc_pago")
    paid_date = F.col("fecha_pago")
    return (
        _read_visits(spark, data_dir)
        .filter(
            (F.col("monto") > 0)
            & ((paid_date > due_date) | (paid_date.isNull() & (due_date < as_of)))
        )
        .select("ate_id", "pac_run", "monto", due_date, paid_date)
        .distinct()
    )


def diagnosis_search(
    spark: SparkSession,
    data_dir: str,
    *,
    patterns: Sequence[str] = ("cu%", "%RECAÍDA%", "%en estudio"),
    ignore_case: bool = True,
) -> DataFrame:
    """Return visits whose diagnosis matches any of the ``LIKE`` patterns."""
    diagnosis = F.col("diagnostico")
    is_match = any_of(map(diagnosis.ilike if ignore_case else diagnosis.like, patterns))
    matching_visits = _read_visits(spark, data_dir).filter(is_match)
    return matching_visits.select("ate_id", "pac_run", "fecha_atencion").distinct()


def diagnosis_lengths(
    spark: SparkSession, data_dir: str, *, term: str = "control"
) -> DataFrame:
    """Return each non-empty diagnosis's length and the first position of ``term`` (0 if absent)."""
    diagnosed_visits = _read_visits(spark, data_dir).filter(F.col("diagnostico") != "")
    return diagnosed_visits.select(
        "ate_id",
        F.length("diagnostico").cast("long").alias("characters"),
        F.instr("diagnostico", term).cast("long").alias("term_position"),
    ).distinct()


def visit_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each visit's dates for its payment slip."""
    return (
        _read_visits(spark, data_dir)
        .dropDuplicates(["ate_id"])
        .select(
            "ate_id",
            day_text("fecha_atencion").alias("visit_date"),
            format_time("fecha_atencion").alias("visit_time"),
            F.date_format("fecha_atencion", "yyyy-MM").alias("billing_month"),
            F.date_format("fecha_venc_pago", "dd-MM-yyyy").alias("due_date"),
            F.date_format("fecha_pago", "dd/MM/yy").alias("paid_date"),
        )
    )


def charges_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit count and the total, mean, minimum and maximum charge per specialty."""
    source = Extracts(spark, data_dir)
    charges = (
        source.table("atencion")
        .dropDuplicates(["ate_id"])
        .groupBy("esp_id")
        .agg(
            F.count("*").alias("visits"),
            F.sum("monto").alias("total_charge"),
            rounded_quotient(F.sum("monto"), F.count("monto"), 2)
            .cast(MONEY)
            .alias("avg_charge"),
            F.min("monto").alias("min_charge"),
            F.max("monto").alias("max_charge"),
        )
    )
    return source.catalog.named(charges, specialty="esp_id")


def takings_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly payment totals, pivoted by payment type."""
    payment_totals = (
        total(F.when(F.col("tipo_pago") == payment_type, F.col("monto"))).alias(
            payment_type
        )
        for payment_type in PAYMENT_TYPES
    )
    return (
        _read_visits(spark, data_dir)
        .filter(F.col("fecha_pago").isNotNull())
        .select(
            "ate_id", month_start("fecha_pago").alias("month_key"), "tipo_pago", "monto"
        )
        .distinct()
        .groupBy("month_key")
        .agg(*payment_totals)
        .withColumn("month_key", F.date_format("month_key", "yyyy-MM"))
    )


def visits_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per day of the week, with Monday as day 1."""
    return (
        _read_visits(spark, data_dir)
        .filter(F.col("fecha_atencion").isNotNull())
        .dropDuplicates(["ate_id"])
        .groupBy((F.weekday("fecha_atencion") + 1).alias("day_no"))
        .agg(F.count("*").alias("visits"))
        .select(
            F.col("day_no").cast("long"),
            F.element_at(F.lit(list(WEEKDAYS)), F.col("day_no")).alias("weekday"),
            "visits",
        )
    )


def _read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return Extracts(spark, data_dir).table("atencion")

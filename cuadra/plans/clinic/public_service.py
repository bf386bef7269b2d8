"""Assign a public service destination to each doctor with fewer visits than the busiest doctor."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.columns import first_match
from cuadra.functions.dates import in_year
from cuadra.functions.money import zero_if_null
from cuadra.functions.text import (
    contains_any,
    full_name,
    concat_with_separator,
    substring_or_null,
    format_tax_id,
)
from cuadra.operators.totals import Metrics
from cuadra.plans import PROCESS_DATE
from cuadra.plans.names import FULL_NAME_COLUMNS
from cuadra.plans.trial import trial_run
from cuadra.sources.extracts import Extracts
from cuadra.sources.store import Store

log = logging.getLogger(__name__)

MAIL_DOMAIN = "clinica.example"
MAX_EMAIL_LENGTH = 25

# Destination labels.
PRIMARY_CARE = "Servicio de Atención Primaria de Urgencia (SAPU)"
HOSPITAL = "Hospitales del área de la Salud Pública"
FAMILY_CENTRE = "Centros de Salud Familiar (CESFAM)"
UNDETERMINED = "Por determinar - Unidad no reconocida"

# (unit name keywords, low-volume destination, high-volume destination). The first matching rule
# takes precedence, so adult traumatology uses the first rule rather than the last.
DESTINATION_RULES = (
    (("ADULTO", "AMBULATORIA"), PRIMARY_CARE, PRIMARY_CARE),
    (("URGENCIA",), PRIMARY_CARE, HOSPITAL),
    (("CARDIOLOGÍA", "ONCOLÓGICA"), HOSPITAL, HOSPITAL),
    (("CIRUGÍA",), PRIMARY_CARE, HOSPITAL),
    (("CRÍTICO",), HOSPITAL, HOSPITAL),
    (("PSIQUIATRÍA", "SALUD MENTAL"), FAMILY_CENTRE, FAMILY_CENTRE),
    (("TRAUMATOLOGÍA",), PRIMARY_CARE, HOSPITAL),
)
LOW_VISIT_THRESHOLD = 3

_LAST_YEAR = PROCESS_DATE.year - 1


def workload(visits: DataFrame, year: int) -> DataFrame:
    """Count distinct visits in ``year`` per ``med_run``, including null and unknown doctors."""
    year_visits = visits.filter(in_year("fecha_atencion", year)).dropDuplicates(
        ["ate_id"]
    )
    return year_visits.groupBy("med_run").agg(F.count("*").alias("visits"))


def get_max_workload(workloads: DataFrame) -> DataFrame:
    """Return one row with the highest workload as ``max_visits``, or 0 if there are no visits."""
    return workloads.agg(zero_if_null(F.max("visits")).alias("max_visits"))


def get_doctors_with_unit(source: Extracts) -> DataFrame:
    """Return doctors with a known unit, adding its name as ``unit_name``."""
    return source.catalog.named(source.table("empleado"), unit_name="medico.uni_id")


def destination(unit: Column, visits: Column) -> Column:
    """Derive a doctor's destination from their uppercase unit name and visit count."""
    rules = (
        (
            contains_any(unit, keywords),
            F.when(visits <= LOW_VISIT_THRESHOLD, low_dest).otherwise(high_dest),
        )
        for keywords, low_dest, high_dest in DESTINATION_RULES
    )
    return first_match(rules, UNDETERMINED)


def institutional_email(
    unit: Column, surname: Column, national_id: Column, domain: str
) -> Column:
    """Build an email address from two unit letters, two surname letters and three ID digits.

    Addresses are not guaranteed to be unique.
    """
    surname_part = F.coalesce(
        substring_or_null(surname, -3, 2),
        F.when(F.length(surname) == 2, surname),
        concat_with_separator(surname, F.lit("x")),
    )
    unit_part = F.substring(F.trim(unit), 1, 2)
    id_part = substring_or_null(national_id, -3, 3)
    address = concat_with_separator(
        unit_part, surname_part, id_part, F.lit(f"@{domain}")
    )
    return F.substring(F.lower(address), 1, MAX_EMAIL_LENGTH)


def assign_doctors(doctors: DataFrame, workloads: DataFrame, domain: str) -> DataFrame:
    """Assign a destination and email address to each doctor below the maximum workload.

    Doctors with no visits are included.
    """
    eligible_doctors = (
        doctors.join(workloads, F.col("numrun_emp") == F.col("med_run"), "left")
        .withColumns({"visits": zero_if_null("visits"), "unit": F.upper("unit_name")})
        .filter(F.col("visits") < get_max_workload(workloads).scalar())
    )
    email = institutional_email(
        F.col("unit_name"), F.col("appaterno"), F.col("numrun_emp"), domain
    )
    return eligible_doctors.select(
        "id_emp",
        "unit",
        format_tax_id("numrun_emp", "dvrun_emp").alias("rut"),
        full_name(*FULL_NAME_COLUMNS).alias("doctor_name"),
        email.alias("email"),
        "visits",
        destination(F.col("unit"), F.col("visits")).alias("destination"),
    )


def count_doctors_by_destination(assignments: DataFrame) -> DataFrame:
    """Count ``doctors`` per destination, sorted by descending count."""
    counts = assignments.groupBy("destination").agg(F.count("*").alias("doctors"))
    return counts.orderBy(F.desc("doctors"), "destination")


def rebuild_assignments(
    source: Extracts, target: Store, *, year: int, domain: str = MAIL_DOMAIN
) -> Metrics:
    """Overwrite ``assignments`` and its upstream ``workload`` table with results for ``year``."""
    doctors = get_doctors_with_unit(source)
    with target.release() as release:
        workloads = release.replace(
            "workload", workload(source.table("atencion"), year)
        )
        release.replace("assignments", assign_doctors(doctors, workloads, domain))
    max_visits = get_max_workload(workloads).first().max_visits
    if not max_visits:
        log.warning("There were no visits in %d, so no doctor is assigned.", year)
    return {
        "doctors_read": doctors.count(),
        "doctors_selected": release.figures["assignments"]["row_count"],
        "max_visits": max_visits,
    }


def service_assignment(
    spark: SparkSession, data_dir: str, *, year: int = _LAST_YEAR
) -> DataFrame:
    """Return the destination of each doctor with fewer visits in ``year`` than the maximum."""
    snapshot = trial_run(rebuild_assignments, spark, data_dir, year=year)
    return snapshot.read("assignments").drop("email")


def doctor_emails(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = _LAST_YEAR,
    domain: str = MAIL_DOMAIN,
) -> DataFrame:
    """Return the institutional email address of each doctor selected for public service."""
    return _build_assignments(Extracts(spark, data_dir), year, domain).select(
        "id_emp", "email"
    )


def assignment_distribution(
    spark: SparkSession, data_dir: str, *, year: int = _LAST_YEAR
) -> DataFrame:
    """Return the number of doctors assigned to each destination, sorted by descending count."""
    return count_doctors_by_destination(
        _build_assignments(Extracts(spark, data_dir), year, MAIL_DOMAIN)
    )


def peak_workload(
    spark: SparkSession, data_dir: str, *, year: int = _LAST_YEAR
) -> DataFrame:
    """Return the year's maximum visit count per doctor, the threshold for public service."""
    return get_max_workload(workload(Extracts(spark, data_dir).table("atencion"), year))


def _build_assignments(source: Extracts, year: int, domain: str) -> DataFrame:
    workloads = workload(source.table("atencion"), year)
    return assign_doctors(get_doctors_with_unit(source), workloads, domain)

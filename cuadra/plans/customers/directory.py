"""Reports on customer names and contact data: formatting, completeness and record linkage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.columns import first_match
from cuadra.functions.text import (
    empty_to_null,
    email_domain,
    full_name,
    grouped_id,
    is_email,
    format_tax_id,
    title_case,
)
from cuadra.operators.components import find_linked_groups
from cuadra.plans import PROCESS_DATE
from cuadra.plans.names import FULL_NAME_COLUMNS
from cuadra.sources.extracts import Extracts

# Placeholders for missing contact data.
NO_PHONE = "Sin teléfono"
NO_DISTRICT = "Sin comuna"
NO_EMAIL = "Correo no registrado"
NO_DOMAIN = "Sin dominio"


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of customers that share an email address or mobile number.

    Emails are trimmed and lowercased before matching; placeholders without ``@`` are ignored.
    """
    email_key = F.when(F.col("mail").contains("@"), F.lower(F.trim("mail")))
    return find_linked_groups(
        _read_customers(spark, data_dir), "nro_cliente", [email_key, F.col("celular")]
    )


def email_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each customer's email as MISSING, VALID or MALFORMED, and extract its domain."""
    status_rules = [
        (empty_to_null("mail").isNull(), "MISSING"),
        (is_email("mail"), "VALID"),
    ]
    return _read_customers(spark, data_dir).select(
        "nro_cliente",
        first_match(status_rules, "MALFORMED").alias("status"),
        email_domain("mail").alias("mail_domain"),
    )


def postal_only_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with a postal address but no telephone or mobile number."""
    is_postal_only = (
        F.isnull("telefono")
        & F.isnull("celular")
        & empty_to_null("direccion").isNotNull()
    )
    customers = _read_customers(spark, data_dir)
    return customers.filter(is_postal_only).select(
        "nro_cliente", "direccion", "codcomuna"
    )


def contact_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's phone, email and district, with placeholders for missing values.

    The mobile number takes precedence over the landline.
    """
    source = Extracts(spark, data_dir)
    phone = F.coalesce("celular", "telefono").cast("string")
    return source.catalog.named_if_known(
        source.table("cliente"), district="codcomuna"
    ).select(
        "nro_cliente",
        F.coalesce(phone, F.lit(NO_PHONE)).alias("phone"),
        F.coalesce(empty_to_null("mail"), F.lit(NO_EMAIL)).alias("email"),
        F.coalesce("district", F.lit(NO_DISTRICT)).alias("district"),
    )


def mailing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's name and street address in title case."""
    return _read_customers(spark, data_dir).select(
        "nro_cliente",
        title_case(full_name(*FULL_NAME_COLUMNS)).alias("addressee"),
        title_case("direccion").alias("street"),
    )


def search_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's surname and email as trimmed, case-normalised lookup keys."""
    return _read_customers(spark, data_dir).select(
        "nro_cliente",
        empty_to_null(F.upper(F.trim("appaterno"))).alias("surname_key"),
        empty_to_null(F.lower(F.trim("mail"))).alias("mail_key"),
    )


def printed_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's national ID in the three formats used on documents."""
    return _read_customers(spark, data_dir).select(
        "nro_cliente",
        format_tax_id("numrun", "dvrun").alias("plain_id"),
        format_tax_id(grouped_id("numrun"), "dvrun").alias("grouped_id"),
        grouped_id("numrun", min_digits=8).alias("padded_id"),
    )


def signup_cohorts(
    spark: SparkSession, data_dir: str, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Count customers per signup year, with each cohort's age in years at ``as_of``."""
    year = F.year("year_start").cast("long")
    return (
        _read_customers(spark, data_dir)
        .groupBy(F.trunc("fecha_inscripcion", "year").alias("year_start"))
        .agg(F.count("*").alias("customers"))
        .withColumns({"signup_year": year, "years_ago": as_of.year - year})
    )


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Extracts(spark, data_dir).table("cliente")

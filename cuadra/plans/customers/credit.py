"""Reports on customers' store credit and income."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.columns import decode, first_match
from cuadra.functions.money import (
    MONEY,
    Amount,
    decimal_literal,
    pesos,
    rounded_quotient,
    total,
    round_to_integer,
    zero_if_null,
)
from cuadra.functions.text import (
    empty_to_null,
    email_domain,
    full_name,
    grouped_id,
    is_email,
    concat_with_separator,
    format_tax_id,
    title_case,
)
from cuadra.plans.customers.directory import NO_DISTRICT, NO_DOMAIN, NO_EMAIL, NO_PHONE
from cuadra.plans.names import (
    FORMAL_NAME_COLUMNS,
    SHORT_NAME_COLUMNS,
    FULL_NAME_COLUMNS,
)
from cuadra.sources.extracts import Extracts

ACTIVE = "A"

# Credit classes by utilisation (balance / limit): good below 50%, regular up to 80%.
GOOD = "Bueno"
REGULAR = "Regular"
CRITICAL = "Crítico"
NO_CREDIT = "Sin crédito asignado"
GOOD_BELOW = Decimal("0.5")
REGULAR_UP_TO = Decimal("0.8")
HIGH_RISK_ABOVE = Decimal("0.9")

# Customer type and uppercase occupations used to select collection candidates.
SALARIED = "Trabajadores dependientes"
COLLECTION_OCCUPATIONS = ("CONTADOR", "VENDEDOR")


def compare_credit_utilisation(threshold: Decimal) -> Column:
    """Return a value with the sign of ``saldo / credito - threshold``.

    Computed without division or rounding.
    """
    excess = F.col("saldo") - F.col("credito") * decimal_literal(threshold)
    return F.when(F.col("credito") < 0, -excess).otherwise(excess)


def credit_class() -> Column:
    """Classify a customer by credit utilisation. A null balance is treated as critical."""
    class_rules = [
        (zero_if_null("credito") == 0, NO_CREDIT),
        (compare_credit_utilisation(GOOD_BELOW) < 0, GOOD),
        (compare_credit_utilisation(REGULAR_UP_TO) <= 0, REGULAR),
    ]
    return first_match(class_rules, CRITICAL)


def customer_credit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contact data, credit utilisation and risk per customer, sorted by name.

    Only active customers with a positive credit limit are included.
    """
    source = Extracts(spark, data_dir)
    limit = F.col("credito")
    balance = F.col("saldo")
    email = empty_to_null("mail")
    percent_used = rounded_quotient(balance * 100, limit, 0)
    class_labels = {
        GOOD: concat_with_separator(
            F.lit(f"{GOOD}: Dif "), round_to_integer(limit - balance)
        ),
        REGULAR: concat_with_separator(
            F.lit(f"{REGULAR}: Saldo "), round_to_integer(balance)
        ),
        CRITICAL: concat_with_separator(
            F.lit(f"{CRITICAL}: "), percent_used, F.lit("% usado")
        ),
    }
    risk_rules = [
        (balance > limit, "SOBREPASA LÍMITE"),
        (compare_credit_utilisation(HIGH_RISK_ABOVE) > 0, "ALTO RIESGO"),
    ]
    email_rules = [(email.isNull(), NO_EMAIL), (is_email(email), email)]
    customers = source.table("cliente").filter(
        (F.col("estado") == ACTIVE) & (limit > 0)
    )
    return (
        source.catalog.named_if_known(customers, district="codcomuna")
        .withColumn("customer_name", full_name(*SHORT_NAME_COLUMNS))
        .orderBy("customer_name", "nro_cliente")
        .select(
            "nro_cliente",
            F.rpad(format_tax_id("numrun", "dvrun"), 10, "*").alias("rut"),
            "customer_name",
            F.coalesce(F.col("telefono").cast("string"), F.lit(NO_PHONE)).alias(
                "phone"
            ),
            F.coalesce("district", F.lit(NO_DISTRICT)).alias("district"),
            first_match(email_rules, "Formato de correo inválido").alias("email"),
            F.coalesce(email_domain("mail"), F.lit(NO_DOMAIN)).alias("mail_domain"),
            limit,
            balance,
            decode(credit_class(), class_labels).alias("credit_class"),
            first_match(risk_rules, "DENTRO DE LÍMITES").alias("risk"),
        )
    )


def credit_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active customers by credit class: count, mean balance and limit, total balance."""
    customer_count = F.count("*")
    return (
        Extracts(spark, data_dir)
        .table("cliente")
        .filter(F.col("estado") == ACTIVE)
        .groupBy(credit_class().alias("credit_class"))
        .agg(
            customer_count.alias("customers"),
            rounded_quotient(total("saldo"), customer_count, 2)
            .cast(MONEY)
            .alias("avg_balance"),
            rounded_quotient(total("credito"), customer_count, 2)
            .cast(MONEY)
            .alias("avg_credit"),
            total("saldo").alias("total_balance"),
        )
        .orderBy(F.desc("customers"), "credit_class")
    )


def income_brackets(
    spark: SparkSession, data_dir: str, *, low: Amount = 150_000, high: Amount = 900_000
) -> DataFrame:
    """Assign an income bracket to each customer in the income range who has a mobile number."""
    income = F.col("renta")
    # An income between two brackets, such as 399999.50, falls through to the default bracket.
    bracket_rules = [
        (income > 500_000, "TRAMO 1"),
        (income.between(400_000, 500_000), "TRAMO 2"),
        (income.between(200_000, 399_999), "TRAMO 3"),
    ]
    return (
        Extracts(spark, data_dir)
        .table("cliente")
        .filter(income.between(low, high) & F.col("celular").isNotNull())
        .withColumn("full_name", title_case(full_name(*FORMAL_NAME_COLUMNS)))
        .orderBy("full_name", "nro_cliente")
        .select(
            "nro_cliente",
            format_tax_id(grouped_id("numrun"), "dvrun").alias("rut"),
            "full_name",
            pesos(income).alias("income"),
            first_match(bracket_rules, "TRAMO 4").alias("bracket"),
        )
    )


def collection_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salaried accountants and salespeople who signed up after the mean signup year.

    The mean is computed over all customers and rounded to a whole year.
    """
    source = Extracts(spark, data_dir)
    customers = source.table("cliente")
    year = F.year("fecha_inscripcion")
    mean_year = customers.agg(
        rounded_quotient(F.sum(year), F.count(year), 0).cast("int")
    ).scalar()
    return (
        source.catalog.named(
            customers, customer_type="cod_tipo_cliente", job="cod_prof_ofic"
        )
        .withColumn("occupation", F.upper("job"))
        .filter(F.col("customer_type") == SALARIED)
        .filter(F.col("occupation").isin(*COLLECTION_OCCUPATIONS) & (year > mean_year))
        .orderBy("numrun", "nro_cliente")
        .select(
            "nro_cliente",
            grouped_id("numrun", min_digits=8).alias("rut"),
            title_case(full_name(*FULL_NAME_COLUMNS)).alias("full_name"),
            "occupation",
            F.date_format("fecha_inscripcion", "dd-MM-yyyy").alias("signup_date"),
            "direccion",
        )
    )

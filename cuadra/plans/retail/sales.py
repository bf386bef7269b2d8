"""Sales reports. Unless noted, they use each sale's latest revision and totals net of VAT."""

from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.columns import band_by_upper_bound, decode, first_match
from cuadra.functions.dates import day_text, in_year, month_start
from cuadra.functions.money import (
    MONEY,
    MONEY_TOTAL,
    Amount,
    decimal_literal,
    rounded_quotient,
    total,
    round_to_integer,
    zero_if_null,
)
from cuadra.functions.text import empty_to_null, full_name, format_tax_id, title_case
from cuadra.operators.joins import join_unique_match
from cuadra.operators.rows import get_latest_per_key
from cuadra.operators.skew import lookup
from cuadra.plans import PROCESS_DATE
from cuadra.plans.names import FORMAL_NAME_COLUMNS, SHORT_NAME_COLUMNS
from cuadra.plans.retail.revisions import get_latest_sales
from cuadra.sources.extracts import Extracts

VAT_RATE = Decimal("0.19")
# Invoice bands keyed by upper bound of the net amount; larger amounts fall in the top band.
AMOUNT_BANDS = {50_000: "BAJO", 100_000: "MEDIO", 200_000: "ALTO"}
TOP_AMOUNT_BAND = "MUY ALTO"
# Invoice label for each payment method code.
PAYMENT_METHODS = {
    1: "EFECTIVO",
    2: "TARJETA DEBITO",
    3: "TARJETA CREDITO",
    4: "CHEQUE",
}
OTHER_PAYMENT_METHOD = "FORMA NO ESPECIFICADA"
# Case-insensitive substring that identifies cashier job categories.
CASHIER = "CAJERO"


def aggregate_monthly_sales(amounts: DataFrame) -> DataFrame:
    """Compute the sale count, revenue and average, maximum and minimum sale per month.

    Input columns are ``month``, ``total`` and ``sales``, the number of sales a row represents.
    """
    sale_count = F.col("sales")
    amount = F.col("total")
    revenue = F.sum(amount * sale_count.cast("decimal(15,0)")).cast(MONEY_TOTAL)
    non_null_count = F.sum(F.when(amount.isNotNull(), sale_count))
    return (
        amounts.groupBy(F.col("month").alias("month_key"))
        .agg(
            F.sum(sale_count).alias("sale_count"),
            revenue.alias("revenue"),
            rounded_quotient(revenue, non_null_count, 2).cast(MONEY).alias("avg_sale"),
            F.max(amount).alias("max_sale"),
            F.min(amount).alias("min_sale"),
        )
        .withColumn("month_key", F.date_format("month_key", "MM/yyyy"))
    )


def monthly_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2025, 9, 1),
    last_day: date = date(2025, 9, 30),
) -> DataFrame:
    """Aggregate the sales in a date range by month, sorted by the ``MM/yyyy`` string descending."""
    in_date_range = F.col("fecha_venta").between(first_day, last_day)
    sales = get_latest_sales(Extracts(spark, data_dir), in_date_range)
    amounts = sales.withColumns(
        {"month": month_start("fecha_venta"), "sales": F.lit(1)}
    )
    return aggregate_monthly_sales(amounts).orderBy(F.desc("month_key"))


def sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly sale counts and revenue between the first and latest revisions."""

    def build_version_struct(
        agg_func: Callable[..., Column], is_restated: bool
    ) -> Column:
        month = agg_func(month_start("fecha_venta"), "revision")
        amount = agg_func("total", "revision")
        return F.struct(
            month.alias("month_key"),
            amount.alias("total"),
            F.lit(is_restated).alias("restated"),
        )

    versions = F.array(
        build_version_struct(F.min_by, False), build_version_struct(F.max_by, True)
    ).alias("versions")
    is_restated = F.col("restated")
    amount = F.col("total")
    return (
        Extracts(spark, data_dir)
        .table("venta")
        .groupBy("folio")
        .agg(versions)
        .select(F.inline("versions"))
        .filter(F.col("month_key").isNotNull())
        .groupBy("month_key")
        .agg(
            F.count_if(~is_restated).alias("first_count"),
            total(F.when(~is_restated, amount)).alias("first_revenue"),
            F.count_if(is_restated).alias("restated_count"),
            total(F.when(is_restated, amount)).alias("restated_revenue"),
        )
        .orderBy("month_key")
        .withColumn("month_key", F.date_format("month_key", "MM/yyyy"))
    )


def invoice_classification(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = PROCESS_DATE,
    vat: Decimal = VAT_RATE,
) -> DataFrame:
    """List last year's invoices with amount band, payment method and gross amount, newest first."""
    return (
        get_latest_sales(
            Extracts(spark, data_dir), in_year("fecha_venta", as_of.year - 1)
        )
        .orderBy(F.desc("fecha_venta"), F.desc_nulls_first("total"), "folio")
        .select(
            "folio",
            F.lpad(empty_to_null("rutcliente"), 10, "0").alias("customer_rut"),
            round_to_integer("total").alias("net_amount"),
            day_text("fecha_venta").alias("invoice_date"),
            band_by_upper_bound("total", AMOUNT_BANDS, TOP_AMOUNT_BAND).alias(
                "amount_band"
            ),
            decode("codpago", PAYMENT_METHODS, OTHER_PAYMENT_METHOD).alias(
                "payment_method"
            ),
            round_to_integer(F.col("total") * (1 + decimal_literal(vat))).alias(
                "gross_amount"
            ),
            F.date_format("fecha_venta", "yyyy-MM").alias("month_key"),
        )
    )


def sales_commissions(
    spark: SparkSession, data_dir: str, *, sellers: Sequence[int] | None = None
) -> DataFrame:
    """Compute the commission on each sale, optionally filtered by seller, largest sale first."""
    source = Extracts(spark, data_dir)
    employees = source.table("empleado").filter(F.col("vendedor").isNotNull())
    if sellers is not None:
        employees = employees.filter(F.col("id_emp").isin(list(sellers)))
    rates = employees.select(
        "id_emp",
        full_name(*SHORT_NAME_COLUMNS).alias("seller_name"),
        "vendedor.comision",
    )
    sales_with_rates = lookup(
        get_latest_sales(source), rates, "id_emp", keys_like=source.table("venta")
    )
    return (
        source.catalog.named(sales_with_rates, payment_method="codpago")
        .orderBy(F.desc_nulls_first("total"), "folio")
        .select(
            "folio",
            day_text("fecha_venta").alias("sale_date"),
            "id_emp",
            "seller_name",
            "payment_method",
            "total",
            (F.col("comision") * F.col("total"))
            .cast("decimal(20,2)")
            .alias("commission"),
        )
    )


def cashier_sales(
    spark: SparkSession, data_dir: str, *, min_total: Amount = 50_000
) -> DataFrame:
    """Return ticket count, sales and commission for cashiers who sold more than ``min_total``.

    Sales without a recorded commission do not count as tickets and are excluded.
    """
    source = Extracts(spark, data_dir)
    employee_totals = (
        get_latest_sales(source)
        .filter(F.col("valor_comision").isNotNull())
        .groupBy("id_emp")
        .agg(
            F.count("*").alias("tickets"),
            F.sum("total").alias("total_sold"),
            F.sum("valor_comision").alias("total_commission"),
        )
        .filter(F.col("total_sold") > min_total)
    )
    employees = source.catalog.named(
        source.table("empleado"), job="id_categoria_emp", city="codcomuna"
    )
    return (
        employees.filter(F.upper("job").contains(CASHIER))
        .join(employee_totals, "id_emp")
        .orderBy(F.desc("total_sold"), "id_emp")
        .select(
            "id_emp",
            title_case(full_name(*FORMAL_NAME_COLUMNS)).alias("cashier_name"),
            title_case("city").alias("city"),
            "tickets",
            "total_sold",
            "total_commission",
        )
    )


def sale_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales with no lines, no total, or a total that differs from the sum of their lines.

    Lines are summed before selecting the latest revision to avoid shuffling the line arrays.
    """
    line_total = F.aggregate(
        "detalle.subtotal",
        F.lit(0).cast(MONEY_TOTAL),
        lambda acc, subtotal: (acc + zero_if_null(subtotal)).cast(MONEY_TOTAL),
    )
    revision_totals = (
        Extracts(spark, data_dir)
        .table("venta")
        .withColumn(
            "line_count", zero_if_null(F.array_size("detalle.subtotal")).cast("long")
        )
        .withColumn("line_total", zero_if_null(line_total))
        .select("folio", "revision", "total", "line_count", "line_total")
    )
    problem_cases = [
        (F.col("line_count") == 0, "NO_LINES"),
        (F.isnull("total"), "NO_TOTAL"),
        (F.col("difference") != 0, "MISMATCH"),
    ]
    return (
        get_latest_per_key(revision_totals, "folio", "revision")
        .withColumn("difference", F.col("total") - F.col("line_total"))
        .withColumn("problem", first_match(problem_cases))
        .filter(F.col("problem").isNotNull())
        .drop("revision")
    )


def sales_by_payment_method(
    spark: SparkSession, data_dir: str, *, methods: Sequence[int] = (2, 3)
) -> DataFrame:
    """Return the sales paid by any of the given methods, by default debit or credit card."""
    sales = get_latest_sales(
        Extracts(spark, data_dir), F.col("codpago").isin(list(methods))
    )
    return sales.select("folio", "fecha_venta", "codpago", "total")


def sale_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sale with a tax ID, report whether it matches zero, one or multiple customers."""
    source = Extracts(spark, data_dir)
    sales_with_tax_id = (
        get_latest_sales(source)
        .filter(F.col("rutcliente") != "")
        .select("folio", "rutcliente")
    )
    customers = source.table("cliente").withColumn(
        "rutcliente", format_tax_id("numrun", "dvrun")
    )
    return join_unique_match(sales_with_tax_id, customers, "rutcliente", "nro_cliente")


def sale_payment_plans(
    spark: SparkSession, data_dir: str, *, parts: int = 3
) -> DataFrame:
    """Split each positive sale, including VAT, into equal whole-peso installments.

    Any remainder is added to the first installment.
    """
    gross_amount = F.col("gross_amount")
    installment = F.floor(gross_amount.cast("decimal(20,0)") / parts).cast("long")
    return (
        get_latest_sales(Extracts(spark, data_dir))
        .filter(F.col("total") > 0)
        .select(
            "folio",
            round_to_integer(F.col("total") * (1 + decimal_literal(VAT_RATE))).alias(
                "gross_amount"
            ),
        )
        .withColumns(
            {
                "first_payment": installment + gross_amount % parts,
                "other_payments": installment,
            }
        )
    )

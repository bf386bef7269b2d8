"""Installment schedule reports and fixed-width export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.dates import day_text
from cuadra.functions.money import amount_text, zero_if_null
from cuadra.operators.ordered import sort_with_group_totals
from cuadra.operators.rows import get_latest_per_key
from cuadra.operators.skew import deduplicate_and_sort
from cuadra.operators.totals import Metrics, control_totals
from cuadra.plans.trial import trial_run
from cuadra.sources.extracts import Extracts
from cuadra.sources.fixed_width import Cell, fixed_width_line, write_lines
from cuadra.sources.store import Store

LOAN_KEY = "nro_solic_credito"
INSTALLMENT_KEY = [LOAN_KEY, "nro_cuota"]

# Placeholders for a null payment date and a null payment method.
UNPAID, NO_METHOD = "PENDIENTE", "-"

SCHEDULE_LAYOUT = (
    Cell(LOAN_KEY, 10),
    Cell("nro_cuota", 9),
    Cell("fecha_venc_cuota", 11, day_text),
    Cell("valor_cuota", 12, amount_text, missing="0", right_aligned=True),
    Cell("fecha_pago_cuota", 11, day_text, missing=UNPAID),
    Cell("monto_pagado", 12, amount_text, missing="0", right_aligned=True),
    Cell("saldo_por_pagar", 15, amount_text, missing="0", right_aligned=True),
    Cell("cod_forma_pago", 14, missing=NO_METHOD),
)
# Writes a preformatted line without padding or truncation.
_RAW_LINE_LAYOUT = (Cell("text_line", 0, widens=True),)

_TOTAL_COLUMNS = {
    "total_amount": "valor_cuota",
    "total_paid": "monto_pagado",
    "total_balance": "saldo_por_pagar",
}


def get_distinct_installments(source: Extracts, *, in_order: bool = False) -> DataFrame:
    """Deduplicate installments by key. ``in_order`` clusters by loan for better compression."""
    installments = source.table("cuota_credito")
    if in_order:
        return deduplicate_and_sort(
            installments, *INSTALLMENT_KEY, order=INSTALLMENT_KEY
        )
    return installments.dropDuplicates(INSTALLMENT_KEY)


def export_schedule(
    source: Extracts, target: Store, *, layout: Sequence[Cell] = SCHEDULE_LAYOUT
) -> Metrics:
    """Overwrite the ``schedule_text`` export with one fixed-width line per installment.

    Keys cannot be recovered from truncated cells, so ``schedule_lines`` stores the same lines
    alongside their keys.
    """
    line = fixed_width_line(layout).alias("text_line")
    with target.release() as release:
        installments = get_distinct_installments(source, in_order=True)
        lines = release.replace(
            "schedule_lines", installments.select(*INSTALLMENT_KEY, line)
        )
        output_dir = release.new_folder("schedule_text")
        write_lines(lines, _RAW_LINE_LAYOUT, output_dir)
    return {"folder": output_dir}


def schedule_lines(
    spark: SparkSession, data_dir: str, *, layout: Sequence[Cell] = SCHEDULE_LAYOUT
) -> DataFrame:
    """Export all installments as fixed-width text and return each line with its key."""
    return trial_run(export_schedule, spark, data_dir, layout=layout).read(
        "schedule_lines"
    )


def installment_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return installments sorted and formatted for printing, with the loan's totals on each row."""
    installments = Extracts(spark, data_dir).table("cuota_credito")
    return sort_with_group_totals(
        installments, *INSTALLMENT_KEY, **_TOTAL_COLUMNS
    ).select(
        *INSTALLMENT_KEY,
        day_text("fecha_venc_cuota").alias("due_date"),
        zero_if_null("valor_cuota").alias("amount"),
        F.coalesce(day_text("fecha_pago_cuota"), F.lit(UNPAID)).alias("paid_date"),
        zero_if_null("monto_pagado").alias("paid"),
        zero_if_null("saldo_por_pagar").alias("balance"),
        F.nvl(F.col("cod_forma_pago").cast("string"), F.lit(NO_METHOD)).alias(
            "payment_method"
        ),
        *_TOTAL_COLUMNS,
    )


def schedule_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schedule's control totals: installment count, amount, amount paid and balance."""
    return control_totals(
        get_distinct_installments(Extracts(spark, data_dir)), **_TOTAL_COLUMNS
    )


def final_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-numbered installment of each loan."""
    return get_latest_per_key(
        Extracts(spark, data_dir).table("cuota_credito"), LOAN_KEY, "nro_cuota"
    )

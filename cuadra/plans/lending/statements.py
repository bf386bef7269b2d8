"""Printable statements of each loan's schedule after deferrals."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.ordered import add_row_number_per_key
from cuadra.operators.totals import Metrics
from cuadra.plans import PROCESS_DATE
from cuadra.plans.lending.deferrals import apply_deferrals
from cuadra.plans.lending.schedule import LOAN_KEY, SCHEDULE_LAYOUT
from cuadra.plans.trial import trial_run
from cuadra.sources.fixed_width import fixed_width_line
from cuadra.sources.store import Store

HEADINGS = (
    "NRO_SOLIC",
    "NRO_CUOTA",
    "FECHA_VENC",
    "VALOR_CUOTA",
    "FECHA_PAGO",
    "MONTO_PAGADO",
    "SALDO_POR_PAGAR",
    "COD_FORMA_PAGO",
)
SEPARATOR_LINE = "=" * 73
TOTALS_INDENT = 43

_LAYOUT = [replace(cell, widens=True) for cell in SCHEDULE_LAYOUT]
_AMOUNT_CELLS = [cell for cell in _LAYOUT if cell.right_aligned]
# Only statements longer than this can be split across output files.
_MAX_LINES_PER_CHUNK = 10_000


def statement_lines(schedule: DataFrame) -> DataFrame:
    """Render each loan's header, installments and totals as ``line_no`` and ``text_line`` rows."""
    header = [
        F.format_string("DETALLE DE CUOTAS DEL CRÉDITO %d:", LOAN_KEY),
        F.lit(SEPARATOR_LINE),
        F.lit(
            " ".join(name.ljust(cell.width) for name, cell in zip(HEADINGS, _LAYOUT))
        ),
        F.lit(" ".join("-" * cell.width for cell in _LAYOUT)),
    ]
    totals_line = F.concat(F.lit(" " * TOTALS_INDENT), fixed_width_line(_AMOUNT_CELLS))
    footer = [
        F.lit(SEPARATOR_LINE),
        F.lit("TOTALES:"),
        totals_line,
        F.lit(SEPARATOR_LINE),
    ]
    footer_offset = F.when(
        F.col("place") >= len(header), F.col("installments")
    ).otherwise(0)
    sums = (F.sum(cell.column).alias(cell.column) for cell in _AMOUNT_CELLS)
    header_footer = (
        schedule.groupBy(LOAN_KEY)
        .agg(F.count("*").alias("installments"), *sums)
        .select(
            "*", F.posexplode(F.array(*header, *footer)).alias("place", "text_line")
        )
        .select(
            LOAN_KEY, (F.col("place") + 1 + footer_offset).alias("line_no"), "text_line"
        )
    )
    body = add_row_number_per_key(schedule, LOAN_KEY, ["nro_cuota"], "place")
    return header_footer.union(
        body.select(LOAN_KEY, F.col("place") + len(header), fixed_width_line(_LAYOUT))
    )


def export_statements(target: Store) -> Metrics:
    """Overwrite the ``statements_text`` export using the schedule published by the deferrals job.

    Reading the files in name order yields the statements in sequence; ``statement_lines`` stores
    the same lines as a table. Values are never truncated: a long one widens its cell on that line.
    """
    with target.release() as release:
        lines = release.replace(
            "statement_lines", statement_lines(release.read("schedule"))
        )
        output_dir = release.new_folder("statements_text")
        partitioned = lines.repartitionByRange(
            LOAN_KEY, F.floor(F.col("line_no") / _MAX_LINES_PER_CHUNK)
        )
        partitioned.sortWithinPartitions(LOAN_KEY, "line_no").select(
            "text_line"
        ).write.text(output_dir)
    return {**release.figures, "folder": output_dir}


def loan_statements_export(
    spark: SparkSession, data_dir: str, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Apply the deferrals, export every loan's statement and return its numbered lines."""
    target = Store(spark, trial_run(apply_deferrals, spark, data_dir, as_of=as_of).path)
    export_statements(target)
    return target.read("statement_lines")

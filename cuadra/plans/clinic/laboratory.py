"""Load laboratory exams and exam requests, and report turnaround times."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadra.functions.money import total
from cuadra.operators.checks import REASONS_COLUMN
from cuadra.operators.constraints import ForeignKey, max_length, required
from cuadra.operators.ordered import assign_surrogate_keys
from cuadra.operators.totals import Metrics
from cuadra.plans import PROCESS_DATE
from cuadra.plans.clinic.load import get_accepted_visit_ids
from cuadra.plans.quality.loading import (
    TableLoad,
    get_accepted_rows,
    load_tables,
    union_loaded_and_rejected,
)
from cuadra.plans.trial import trial_run
from cuadra.runtime.scratch import materialize
from cuadra.sources.extracts import Extracts
from cuadra.sources.store import Store

EXAMS = "examen_laboratorio"
REQUESTS = "solicitud_examen"
EXAM_MAX_LENGTHS = {
    "codigo": 10,
    "nombre": 100,
    "tipo_muestra": 50,
    "condiciones_preparacion": 200,
}


def load_laboratory(source: Extracts, target: Store) -> Metrics:
    """Overwrite ``examen_laboratorio`` and ``solicitud_examen``, quarantining invalid rows.

    The first valid row is kept for each exam code. A request must reference a loaded exam and a
    visit accepted by the clinic load, and is assigned a gap-free ``request_id`` in entry order.
    """
    stages = _build_load_stages(source, source.table(REQUESTS))
    return load_tables(source, target, *stages, atencion=get_accepted_visit_ids(source))


def lab_exam_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status and rejection reasons of each exam and request, with request IDs."""
    results_df = union_loaded_and_rejected(
        trial_run(load_laboratory, spark, data_dir), [EXAMS, REQUESTS]
    )
    return results_df.select(
        "table_name", "nro_fila", "loaded", REASONS_COLUMN, "request_id"
    )


def lab_turnaround(
    spark: SparkSession, data_dir: str, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Return request counts by status and turnaround percentiles per exam and request month.

    Only valid requests made on or before ``as_of`` are included. A result dated before its request
    is misdated, and one dated after ``as_of`` is still pending. The percentiles are exact. Requests
    are pre-aggregated by turnaround days, so high-volume exams do not skew the window partitions.
    """
    source = Extracts(spark, data_dir)
    request_date = F.col("fecha_solicitud")
    result_date = F.col("fecha_resultado")
    requests_df = (
        source.table(REQUESTS).drop("resultados").filter(request_date <= as_of)
    )
    accepted_tables = get_accepted_rows(
        source,
        *_build_load_stages(source, requests_df),
        atencion=get_accepted_visit_ids(source)
    )
    turnaround_days = F.when(
        result_date.between(request_date, as_of),
        F.datediff(result_date, request_date).cast("long"),
    )
    group_cols = ("examen_codigo", "month_start")
    histogram_df = (
        accepted_tables[REQUESTS]
        .withColumns(
            {"month_start": F.trunc(request_date, "month"), "wait": turnaround_days}
        )
        .groupBy(
            *group_cols,
            "wait",
            (result_date < request_date).eqNullSafe(True).alias("is_misdated")
        )
        .agg(F.count("*").alias("rows"), F.min(request_date).alias("earliest"))
    )
    request_count = F.col("rows")
    window = Window.partitionBy(*group_cols)
    completed_count = F.when(F.col("wait").isNotNull(), request_count)
    is_pending = F.isnull("wait") & ~F.col("is_misdated")

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("up_to") >= percent * F.col("in_all"), F.col("wait"))
        )

    metrics_df = (
        histogram_df.withColumn(
            "up_to", F.sum(completed_count).over(window.orderBy("wait"))
        )
        .withColumn("in_all", F.sum(completed_count).over(window))
        .groupBy(*group_cols)
        .agg(
            F.sum(request_count).alias("requests"),
            total(completed_count).alias("answered"),
            total(F.when(is_pending, request_count)).alias("pending"),
            total(F.when(F.col("is_misdated"), request_count)).alias("misdated"),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
            F.min(F.when(is_pending, F.col("earliest"))).alias("oldest_pending"),
        )
    )
    exam_names_df = accepted_tables[EXAMS].selectExpr(
        "codigo AS examen_codigo", "nombre AS exam_name"
    )
    joined_df = metrics_df.join(exam_names_df, "examen_codigo")
    return joined_df.select(
        *group_cols, "exam_name", *metrics_df.drop(*group_cols).columns
    )


def _build_load_stages(
    source: Extracts, requests_df: DataFrame
) -> list[list[TableLoad]]:
    exam_rules = {
        "MISSING": required("codigo", "nombre", "tipo_muestra"),
        "TOO_LONG": [max_length(*limit) for limit in EXAM_MAX_LENGTHS.items()],
    }
    request_rules = {
        "MISSING": required("ate_id", "examen_codigo", "fecha_solicitud"),
        "TOO_LONG": [max_length("examen_codigo", EXAM_MAX_LENGTHS["codigo"])],
        "NO_VISIT": [ForeignKey("ate_id", "atencion", "ate_id")],
        "NO_EXAM": [ForeignKey("examen_codigo", EXAMS, "codigo")],
    }
    return [
        [TableLoad(EXAMS, source.table(EXAMS).distinct(), exam_rules, unique="codigo")],
        [
            TableLoad(
                REQUESTS,
                requests_df.distinct(),
                request_rules,
                _assign_keys_to_accepted,
                raw=requests_df,
            )
        ],
    ]


def _assign_keys_to_accepted(screened: DataFrame) -> DataFrame:
    screened = materialize(screened)
    is_accepted = F.isnull(REASONS_COLUMN)
    keyed_df = assign_surrogate_keys(
        screened.filter(is_accepted), "request_id", ["nro_fila"]
    )
    return keyed_df.unionByName(screened.filter(~is_accepted), allowMissingColumns=True)

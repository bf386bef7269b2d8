"""Visit and exam request tables, Z-ordered for front desk and laboratory lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.text import empty_to_null
from cuadra.operators.totals import Metrics, count_rows_as_columns, union_with_label
from cuadra.plans.trial import trial_run
from cuadra.runtime.session import run_concurrently
from cuadra.sources.extracts import Extracts
from cuadra.sources.interleaved import ZOrderLayout
from cuadra.sources.store import Store

VISITS, REQUESTS = "atencion", "solicitud_examen"
VISIT_LOOKUP_COLUMNS = ("pac_run", "med_run")
REQUEST_LOOKUP_COLUMNS = ("ate_id", "examen_codigo")


def store_clinic_lookups(
    source: Extracts,
    target: Store,
    *,
    visits_by: Sequence[str] = VISIT_LOOKUP_COLUMNS,
    requests_by: Sequence[str] = REQUEST_LOOKUP_COLUMNS,
    group_rows: int = ZOrderLayout.group_rows,
) -> Metrics:
    """Overwrite ``atencion`` and ``solicitud_examen``, each Z-ordered by its lookup columns.

    Only exact duplicate rows are dropped, and empty exam codes become null. Query the tables with
    :func:`cuadra.sources.interleaved.find_rows_by_value` or a SQL equality predicate.
    """
    exam_code = empty_to_null("examen_codigo")
    tables = {
        VISITS: (source.table(VISITS), visits_by),
        REQUESTS: (
            source.table(REQUESTS).withColumn("examen_codigo", exam_code),
            requests_by,
        ),
    }
    with target.release() as release:

        def write_table(table: str) -> None:
            df, columns = tables[table]
            ZOrderLayout(columns, group_rows).write(df, release, table)

        run_concurrently(source.spark, write_table, list(tables))
    return (
        count_rows_as_columns(**{table: release.read(table) for table in tables})
        .first()
        .asDict()
    )


def clinic_lookup_store(
    spark: SparkSession,
    data_dir: str,
    *,
    visits_by: Sequence[str] = VISIT_LOOKUP_COLUMNS,
    requests_by: Sequence[str] = REQUEST_LOOKUP_COLUMNS,
) -> DataFrame:
    """Write the lookup tables and return the row count and min/max ID for each lookup value."""
    lookup_columns = {"visits_by": visits_by, "requests_by": requests_by}
    snapshot = trial_run(store_clinic_lookups, spark, data_dir, **lookup_columns)

    def summarize_by_value(
        table: str, id_column: str, columns: Sequence[str]
    ) -> DataFrame:
        string_columns = (F.col(name).cast("string").alias(name) for name in columns)
        return (
            snapshot.read(table)
            .select(F.col(id_column).alias("_id"), *string_columns)
            .unpivot("_id", list(columns), "lookup_column", "lookup_value")
            .groupBy("lookup_column", "lookup_value")
            .agg(
                F.count("*").alias("row_count"),
                F.min("_id").alias("min_id"),
                F.max("_id").alias("max_id"),
            )
        )

    summaries = {
        VISITS: summarize_by_value(VISITS, "ate_id", visits_by),
        REQUESTS: summarize_by_value(REQUESTS, "nro_fila", requests_by),
    }
    return union_with_label(summaries, "table_name")

"""Streaming validation of clinic visits: valid rows are stored and invalid rows quarantined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.columns import decode
from cuadra.operators.checks import REASONS_COLUMN, validate_rows
from cuadra.operators.constraints import ForeignKey
from cuadra.operators.totals import Metrics
from cuadra.plans.quality import rules
from cuadra.plans.trial import trial_run
from cuadra.sources.extracts import Extracts
from cuadra.sources.store import Release, Store
from cuadra.streaming.runner import BATCH_BYTES, deduplicate_across_batches, run_stream

# Status assigned for each constraint violation. The first violated constraint takes precedence.
STATUS_BY_CONSTRAINT = {
    **dict.fromkeys(rules.REQUIRED_COLUMNS["atencion"], "MISSING_VALUE"),
    rules.VISIT_TYPE: "BAD_TYPE",
    rules.CHARGE_DIGITS: "AMOUNT_TOO_LARGE",
    ForeignKey("pac_run", "cliente", "numrun"): "UNKNOWN_PATIENT",
    ForeignKey("med_run", "medico", "numrun_emp"): "UNKNOWN_DOCTOR",
}


def with_status(visits_df: DataFrame, source: Extracts) -> DataFrame:
    """Add a ``status`` column with the first validation failure, or null for a valid visit."""
    parent_tables = {
        "cliente": source.table("cliente"),
        "medico": source.table("empleado").filter(F.col("medico").isNotNull()),
    }
    status_by_name = {
        constraint.name: status for constraint, status in STATUS_BY_CONSTRAINT.items()
    }
    return (
        validate_rows(visits_df, list(STATUS_BY_CONSTRAINT), parent_tables.__getitem__)
        .withColumn(
            "status", decode(F.substring_index(REASONS_COLUMN, ",", 1), status_by_name)
        )
        .drop(REASONS_COLUMN)
    )


def follow_visits(
    source: Extracts,
    target: Store,
    *,
    batch_bytes: int = BATCH_BYTES,
    every: str | None = None
) -> Metrics:
    """Append each new visit either to ``visits`` or, with its status, to ``quarantined_visits``."""

    def process_batch(batch_df: DataFrame, release: Release) -> None:
        validated_df = with_status(batch_df, source)
        release.split(
            validated_df, "status", "visits", "quarantined_visits", append=True
        )

    process_new_visits = deduplicate_across_batches(
        process_batch, "visits_seen", ["ate_id"], "fecha_atencion"
    )
    return run_stream(
        "visits",
        source.stream("atencion", batch_bytes),
        target,
        process_new_visits,
        every,
    )


def stream_visit_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available visits and return ``ACCEPTED`` or the rejection reason for each."""
    store = trial_run(follow_visits, spark, data_dir)
    accepted_df = store.read("visits").select(
        "ate_id", F.lit("ACCEPTED").alias("status")
    )
    return accepted_df.unionByName(
        store.read("quarantined_visits").select("ate_id", "status")
    )

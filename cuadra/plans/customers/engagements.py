"""Normalise the flat consulting extract into an engagement table and an adviser bridge table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.checks import nullify_empty_strings
from cuadra.operators.normal_form import CONFLICTS, FunctionalDependency
from cuadra.operators.totals import Metrics
from cuadra.plans.trial import trial_run
from cuadra.runtime.scratch import materialize
from cuadra.sources.extracts import Extracts
from cuadra.sources.store import PublishRefused, Store

ENGAGEMENT_COLUMNS = ("id_empresa", "fecha_termino", "estado")


def split_engagements(
    source: Extracts,
    target: Store,
    *,
    key: str = "id_asesoria",
    determined: Sequence[str] = ENGAGEMENT_COLUMNS,
) -> Metrics:
    """Overwrite ``engagement`` and the ``engagement_adviser`` bridge table in a single release.

    If an engagement has conflicting rows, all of its rows are quarantined in
    ``engagement_rejected``. ``engagement_outcomes`` records the result for each engagement.
    Raises ``PublishRefused`` unless the rejoined output tables account for every source row.
    """
    dependency = FunctionalDependency(key, determined)
    source_df = nullify_empty_strings(source.table("asesoria"))
    distinct_df = materialize(source_df.distinct())
    with target.release() as release:
        outcomes = release.replace(
            "engagement_outcomes", dependency.entities(distinct_df)
        )
        valid_df = outcomes.filter(F.isnull(CONFLICTS)).select(key, *determined)
        engagements = release.replace("engagement", valid_df)
        bridge, quarantine = release.split(
            dependency.with_conflicts(distinct_df, outcomes),
            CONFLICTS,
            "engagement_adviser",
            "engagement_rejected",
            evidence=determined,
        )
        discrepancies = dependency.discrepancies(
            source_df, engagements, bridge, quarantine
        )
        if any(discrepancies.values()):
            raise PublishRefused(
                release, "The tables do not give back the extract", **discrepancies
            )
    return release.figures


def normalize_engagements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each engagement with its attributes and adviser count, or its conflicting columns."""
    outcomes = trial_run(split_engagements, spark, data_dir).read("engagement_outcomes")
    return outcomes.select(
        "id_asesoria",
        F.isnull(CONFLICTS).alias("loaded"),
        CONFLICTS,
        *ENGAGEMENT_COLUMNS,
        "source_rows",
        F.col("bridge_rows").alias("advisers"),
    )

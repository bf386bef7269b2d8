"""Year-end close: current-year points and levy, and prior-year fines and public service."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.money import MONEY_TOTAL, total
from cuadra.operators.totals import Metrics, union_with_label
from cuadra.plans import PROCESS_DATE
from cuadra.plans.cards.levy import rebuild_levy
from cuadra.plans.cards.points import rebuild_points
from cuadra.plans.clinic.fines import rebuild_fines
from cuadra.plans.clinic.public_service import rebuild_assignments
from cuadra.plans.trial import trial_run
from cuadra.runtime.session import run_concurrently
from cuadra.sources.extracts import Extracts
from cuadra.sources.store import PublishRefused, Snapshot, Store


@dataclass(frozen=True)
class YearlyJob:
    """A year-end job, its main output table and the columns summed for its control totals."""

    name: str
    rebuild: Callable[..., Metrics]
    years_back: int
    table: str
    base: str
    result: str | None = None

    def control_totals(self, stored: Snapshot) -> DataFrame:
        """Return the table's row count and totals, and whether it is published or a draft."""
        result_total = F.lit(None) if self.result is None else total(self.result)
        return stored.read(self.table).agg(
            F.count("*").alias("row_count"),
            total(self.base).cast(MONEY_TOTAL).alias("base_total"),
            result_total.cast("long").alias("result_total"),
            F.lit(stored.is_published).alias("published"),
        )


POINTS_JOB = YearlyJob(
    "card_points_detail",
    rebuild_points,
    0,
    "points_detail",
    "monto_transaccion",
    "points",
)
LEVY_JOB = YearlyJob(
    "advance_levy_detail",
    rebuild_levy,
    0,
    "levy_detail",
    "monto_total_transaccion",
    "levy",
)
FINES_JOB = YearlyJob(
    "late_payment_fines", rebuild_fines, 1, "fines", "days_late", "fine"
)
PUBLIC_SERVICE_JOB = YearlyJob(
    "service_assignment", rebuild_assignments, 1, "assignments", "visits"
)
YEARLY_JOBS = (POINTS_JOB, LEVY_JOB, FINES_JOB, PUBLIC_SERVICE_JOB)


def close_year(
    source: Extracts,
    target: Store,
    *,
    as_of: date,
    attempt: int = 1,
    jobs: Sequence[YearlyJob] = YEARLY_JOBS,
) -> Metrics:
    """Run each yearly job into ``<target>/<job name>`` and publish ``control_totals``.

    Each job's tables are tagged with the run ID, so retrying an interrupted call reruns only the
    jobs that did not finish or whose table has since been overwritten. Increment ``attempt`` to
    force a full rerun for the same date, e.g. to pick up late-arriving data. If a job raises
    ``PublishRefused``, the other jobs still finish before this function raises it too.
    """
    run_id = f"{as_of}, attempt {attempt}"
    job_metrics: Metrics = {}
    publish_errors: Metrics = {}

    def run_job_if_needed(job: YearlyJob) -> tuple[str, DataFrame]:
        job_store = target.child(job.name).stamped(run_id)
        if job_store.current().stamp_of(job.table) != run_id:
            try:
                job_metrics[job.name] = job.rebuild(
                    source, job_store, year=as_of.year - job.years_back
                )
            except PublishRefused as exc:
                publish_errors[job.name] = str(exc)
                return job.name, job.control_totals(exc.draft)
        return job.name, job.control_totals(job_store.current())

    totals = dict(run_concurrently(source.spark, run_job_if_needed, jobs))
    with target.release() as release:
        release.replace("control_totals", union_with_label(totals, "job_name"))
        if publish_errors:
            raise PublishRefused(
                release, "Not every job has published", **publish_errors
            )
        release.marks["closed"] = run_id
    return job_metrics


def year_end_close(
    spark: SparkSession, data_dir: str, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Run the four yearly jobs and return the control totals and publish status of each."""
    return trial_run(close_year, spark, data_dir, as_of=as_of).read("control_totals")

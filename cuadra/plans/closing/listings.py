"""Fixed-width listings of the tables written by the rewards job and the yearly jobs."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cuadra.functions.dates import day_text
from cuadra.functions.money import amount_text, pesos
from cuadra.operators.totals import Metrics
from cuadra.plans import PROCESS_DATE
from cuadra.plans.clinic.public_service import count_doctors_by_destination
from cuadra.plans.closing.year_end import (
    FINES_JOB,
    LEVY_JOB,
    POINTS_JOB,
    PUBLIC_SERVICE_JOB,
    YEARLY_JOBS,
)
from cuadra.plans.lending.rewards import award_rewards
from cuadra.plans.trial import trial_run
from cuadra.runtime.session import run_concurrently
from cuadra.sources.fixed_width import Cell, Listing, read_numbered_lines, write_listing
from cuadra.sources.store import PublishRefused, Snapshot, Store

REWARDS_JOB = "loyalty_rewards"
DRAFT_NOTICE = "BORRADOR NO PUBLICADO"

# Widths fit the largest ID or amount each column can hold, so these are never truncated.
_id = partial(Cell, width=20)
_money_cell = partial(Cell, width=24, formatter=pesos, right_aligned=True)
_number_cell = partial(Cell, width=20, formatter=amount_text, right_aligned=True)
_day = partial(Cell, width=17, formatter=day_text)
_words = partial(Cell, ellipsis=True)

_TRANSACTION_CELLS = (
    _id("numrun"),
    Cell("dvrun", 5),
    _id("nro_tarjeta"),
    _id("nro_transaccion"),
    _day("fecha_transaccion"),
    _words("transaction_type", 36),
)
_TRANSACTION_ORDER = ("fecha_transaccion", "numrun", "nro_transaccion", "nro_tarjeta")
_MONTHLY_POINTS_CELLS = (
    _money_cell("purchase_amount"),
    _number_cell("purchase_points"),
    _money_cell("advance_amount"),
    _number_cell("advance_points"),
    _money_cell("super_advance_amount"),
    _number_cell("super_advance_points"),
)

# Keyed by (job name, table name).
LISTINGS = {
    (REWARDS_JOB, "rewards"): Listing(
        "PREMIOS POR CRÉDITOS",
        [
            _id("nro_cliente"),
            _id("rut", width=22),
            _words("full_name", 40),
            _words("customer_type", 30),
            _money_cell("total_credit"),
            _money_cell("reward"),
        ],
        order_by=["nro_cliente"],
        totals=["total_credit", "reward"],
    ),
    (FINES_JOB.name, "fines"): Listing(
        "MULTAS POR PAGO ATRASADO",
        [
            _id("pac_run"),
            Cell("dvrun", 5),
            _words("patient_name", 40),
            _id("ate_id"),
            _day("fecha_venc_pago"),
            _day("fecha_pago"),
            _number_cell("days_late", width=9),
            _words("specialty", 26),
            _money_cell("fine"),
        ],
        order_by=["patient_name", "ate_id"],
        totals=["fine"],
    ),
    (PUBLIC_SERVICE_JOB.name, "assignments"): Listing(
        "MÉDICOS EN SERVICIO PÚBLICO",
        [
            _words("unit", 26),
            _id("rut", width=22),
            _words("doctor_name", 40),
            Cell("email", 25),
            _number_cell("visits"),
            _words("destination", 33),
        ],
        order_by=["unit", "rut", "id_emp"],
        totals=["visits"],
    ),
    (PUBLIC_SERVICE_JOB.name, "destinations"): Listing(
        "MÉDICOS POR DESTINACIÓN",
        [Cell("destination", 48), _number_cell("doctors")],
        order_by=["place", "destination"],
        totals=["doctors"],
    ),
    (POINTS_JOB.name, "points_detail"): Listing(
        "PUNTOS POR TRANSACCIÓN",
        [
            *_TRANSACTION_CELLS,
            _money_cell("monto_transaccion"),
            _number_cell("points", width=6),
        ],
        order_by=_TRANSACTION_ORDER,
        totals=["monto_transaccion", "points"],
    ),
    (POINTS_JOB.name, "points_monthly"): Listing(
        "PUNTOS POR MES",
        [Cell("month_key", 9), *_MONTHLY_POINTS_CELLS],
        order_by=["month_key"],
        totals=[cell.column for cell in _MONTHLY_POINTS_CELLS],
    ),
    (LEVY_JOB.name, "levy_detail"): Listing(
        "APORTE POR AVANCE",
        [
            *_TRANSACTION_CELLS,
            _money_cell("monto_total_transaccion"),
            _money_cell("levy"),
        ],
        order_by=_TRANSACTION_ORDER,
        totals=["monto_total_transaccion", "levy"],
    ),
    (LEVY_JOB.name, "levy_monthly"): Listing(
        "APORTE POR MES",
        [
            Cell("month_key", 9),
            _words("transaction_type", 36),
            _money_cell("total_amount"),
            _money_cell("total_levy"),
        ],
        order_by=["month_key", "transaction_type"],
        totals=["total_amount", "total_levy"],
    ),
}


def export_listings(target: Store) -> Metrics:
    """Overwrite each ``<table>_listing`` export from the data published in ``<target>/<job>``.

    Returns the output folder of each listing. Raises ``PublishRefused`` without writing any
    listing if a job has not published yet.
    """
    return _write_listings(
        {job: target.child(job).current() for job, _ in LISTINGS}, target
    )


def job_listings_export(
    spark: SparkSession, data_dir: str, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Run the rewards and yearly jobs, export their listings and return the files' numbered lines.

    If a job raises ``PublishRefused``, its listings use the unpublished draft and include a draft
    notice in the title.
    """
    jobs = {
        job.name: (job.rebuild, {"year": as_of.year - job.years_back})
        for job in YEARLY_JOBS
    }
    jobs[REWARDS_JOB] = award_rewards, {}

    def run_job(name: str) -> tuple[str, Snapshot]:
        job, parameters = jobs[name]
        return name, trial_run(job, spark, data_dir, **parameters)

    snapshots = dict(run_concurrently(spark, run_job, list(jobs)))
    return read_numbered_lines(spark, _write_listings(snapshots, Store.scratch(spark)))


def _write_listings(snapshots: Mapping[str, Snapshot], target: Store) -> Metrics:
    with target.release() as release:
        if missing_jobs := [
            job for job, snapshot in snapshots.items() if not snapshot.tables
        ]:
            raise PublishRefused(
                release, "Not every job has published", missing=missing_jobs
            )

        def export_listing(listing_key: tuple[str, str]) -> tuple[str, str]:
            (job, table), listing = listing_key, LISTINGS[listing_key]
            if not snapshots[job].is_published:
                listing = replace(listing, title=f"{listing.title} ({DRAFT_NOTICE})")
            folder = release.new_folder(f"{table}_listing")
            write_listing(_rows(snapshots[job], table), listing, folder)
            return table, folder

        folders = run_concurrently(target.spark, export_listing, list(LISTINGS))
    return dict(folders)


def _rows(snapshot: Snapshot, table: str) -> DataFrame:
    if table == "destinations":
        return count_doctors_by_destination(snapshot.read("assignments")).selectExpr(
            "*", "-doctors place"
        )
    return snapshot.read(table)

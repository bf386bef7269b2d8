"""Load employees while enforcing the self-referencing supervisor foreign key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.columns import decode
from cuadra.operators.checks import REASONS_COLUMN, find_orphan_rows, validate_rows
from cuadra.operators.constraints import required
from cuadra.operators.hierarchy import held_back
from cuadra.operators.totals import Metrics, count_rows_as_columns
from cuadra.plans.trial import trial_run
from cuadra.sources.catalog import KnownCode
from cuadra.sources.extracts import Extracts
from cuadra.sources.store import PublishRefused, Store

STAFF_RULES = (
    *required("pnombre", "fecha_contrato", "id_afp", "id_salud"),
    KnownCode("id_afp"),
    KnownCode("id_salud"),
)
_STATUSES = {
    "FAULTY": "INVALID",
    "BELOW_FAULTY": "SUPERVISOR_REJECTED",
    "BROKEN": "SUPERVISOR_UNKNOWN",
    "CYCLE": "CYCLE",
}


def load_staff(source: Extracts, target: Store) -> Metrics:
    """Overwrite ``staff`` with employees whose entire supervisor chain is valid and reaches a root.

    Other rows go to ``staff_rejected`` with their ``status``, the blocking row in ``blocked_by``
    and their own ``reasons``, if any. Fixing that row unblocks all employees blocked only by it.
    Raises ``PublishRefused`` if row counts do not reconcile or a loaded row is an orphan.
    """
    staff = source.table("empleado")
    validated = validate_rows(staff, STAFF_RULES, source.table)
    blocked = held_back(
        validated, "id_emp", "id_supervisor", F.col(REASONS_COLUMN).isNotNull()
    )
    blocked = blocked.withColumn("status", decode("status", _STATUSES))
    staff_with_status = validated.join(blocked, "id_emp", "left")
    with target.release() as release:
        loaded, rejected = release.split(
            staff_with_status,
            "status",
            "staff",
            "staff_rejected",
            evidence=[REASONS_COLUMN, "blocked_by"],
        )
        orphans = find_orphan_rows(loaded, "id_emp", "id_supervisor")
        counts = count_rows_as_columns(
            rows_in=staff, loaded=loaded, rejected=rejected, orphans=orphans
        ).first()
        if counts.orphans or counts.rows_in != counts.loaded + counts.rejected:
            raise PublishRefused(
                release, "The written staff do not add up", **counts.asDict()
            )
    return release.figures


def staff_hierarchy_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's load status and, if rejected, the row that blocks them."""
    snapshot = trial_run(load_staff, spark, data_dir)
    loaded = snapshot.read("staff").selectExpr(
        "id_emp", "'LOADED' AS status", "NULL AS blocked_by"
    )
    return snapshot.read("staff_rejected").select(*loaded.columns).union(loaded)

"""Load the personnel, language skill and shift assignment tables from the employee extract."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadra.operators.checks import REASONS_COLUMN
from cuadra.operators.constraints import ForeignKey, required
from cuadra.operators.totals import Metrics
from cuadra.plans.names import FULL_NAME_COLUMNS
from cuadra.plans.quality import rules
from cuadra.plans.quality.loading import SUMMARY_TABLE, TableLoad, load_tables
from cuadra.plans.trial import trial_run
from cuadra.sources.catalog import KnownCode
from cuadra.sources.extracts import Extracts
from cuadra.sources.store import Store

_PERSONNEL_FOREIGN_KEY = ForeignKey("id_emp", "personal", "id_emp")


def load_personnel(source: Extracts, target: Store) -> Metrics:
    """Overwrite ``personal``, ``personal_idioma`` and ``asignacion_turno``."""
    staff = source.table("empleado")
    return load_tables(
        source,
        target,
        [_build_person_load(staff)],
        [_build_language_load(staff), _build_shift_load(staff)],
    )


def personnel_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted and rejected row counts for people, language skills and shift assignments."""
    return trial_run(load_personnel, spark, data_dir).read(SUMMARY_TABLE)


def _build_person_load(staff: DataFrame) -> TableLoad:
    code_columns = ("id_sucursal", "codcomuna", "id_estado_civil")
    people = staff.select(
        "id_emp",
        "numrun_emp",
        "dvrun_emp",
        *FULL_NAME_COLUMNS,
        "sueldo_base",
        *code_columns
    )
    constraints = [
        *required("pnombre", "appaterno", *code_columns),
        *rules.STAFF_NAME_LENGTHS,
        *map(KnownCode, code_columns),
    ]
    return TableLoad("personal", people, constraints)


def _build_language_load(staff: DataFrame) -> TableLoad:
    code_columns = ("id_idioma", "id_dominio")
    exploded = staff.select("id_emp", F.posexplode("idiomas").alias("place", "skill"))
    skills = exploded.selectExpr("id_emp", "place + 1 AS list_position", "skill.*")
    constraints = [
        _PERSONNEL_FOREIGN_KEY,
        *required(*code_columns),
        *map(KnownCode, code_columns),
    ]
    return TableLoad(
        "personal_idioma", skills, constraints, complete=_reject_duplicate_languages
    )


def _build_shift_load(staff: DataFrame) -> TableLoad:
    assignments = staff.filter("id_turno IS NOT NULL").select("id_emp", "id_turno")
    return TableLoad(
        "asignacion_turno", assignments, [_PERSONNEL_FOREIGN_KEY, KnownCode("id_turno")]
    )


def _reject_duplicate_languages(skills: DataFrame) -> DataFrame:
    """Reject duplicates on (id_emp, id_idioma), keeping the first valid skill in list order."""
    # Each window partition comes from one employee's array, so it is no larger than one source row.
    window = Window.partitionBy("id_emp", "id_idioma", REASONS_COLUMN).orderBy(
        "list_position"
    )
    duplicate_reason = F.when(F.row_number().over(window) > 1, "id_idioma_repeated")
    return skills.withColumn(
        REASONS_COLUMN, F.coalesce(REASONS_COLUMN, duplicate_reason)
    )

"""Load the clinic's patient, doctor, visit and payment tables from the extracts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cuadra.operators.constraints import ForeignKey, required
from cuadra.operators.totals import Metrics
from cuadra.plans.names import FULL_NAME_COLUMNS
from cuadra.plans.quality import rules
from cuadra.plans.quality.loading import (
    SUMMARY_TABLE,
    TableLoad,
    get_accepted_rows,
    load_tables,
)
from cuadra.plans.trial import trial_run
from cuadra.sources.catalog import KnownCode
from cuadra.sources.extracts import Extracts
from cuadra.sources.store import Store


def load_clinic(source: Extracts, target: Store) -> Metrics:
    """Overwrite ``paciente``, ``medico``, ``atencion`` and ``pago``, quarantining invalid rows."""
    payment_load = _build_payment_load(source.table("atencion"))
    return load_tables(
        source, target, *_build_stages_through_visits(source), [payment_load]
    )


def get_accepted_visit_ids(source: Extracts) -> DataFrame:
    """Return the ``ate_id`` of each visit that :func:`load_clinic` accepts, with duplicates."""
    parent_loads, (visit_load,) = _build_stages_through_visits(source)
    raw_visit_load = replace(visit_load, candidates=visit_load.raw)
    return get_accepted_rows(source, parent_loads, [raw_visit_load])["atencion"].select(
        "ate_id"
    )


def clinic_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted and rejected row counts for patients, doctors, visits and payments."""
    return trial_run(load_clinic, spark, data_dir).read(SUMMARY_TABLE)


def _build_stages_through_visits(source: Extracts) -> list[list[TableLoad]]:
    parent_loads = [
        _build_patient_load(source.table("cliente")),
        _doctors(source.table("empleado")),
    ]
    return [parent_loads, [_build_visit_load(source.table("atencion"))]]


def _build_patient_load(customers_df: DataFrame) -> TableLoad:
    patients_df = customers_df.filter("empresa IS NULL").select(
        "numrun",
        "dvrun",
        *FULL_NAME_COLUMNS,
        "sexo",
        "fecha_nacimiento",
        "direccion",
        "codcomuna"
    )
    required_checks = required("pnombre", "fecha_nacimiento", "sexo", "codcomuna")
    return TableLoad(
        "paciente",
        patients_df,
        [*required_checks, rules.SEX_CODE, KnownCode("codcomuna")],
    )


def _doctors(employees_df: DataFrame) -> TableLoad:
    employment_cols = (
        "fecha_contrato",
        "medico.esp_id",
        "id_afp",
        "id_salud",
        "id_supervisor",
    )
    doctors_df = employees_df.filter("medico IS NOT NULL").select(
        "id_emp", "numrun_emp", "dvrun_emp", *FULL_NAME_COLUMNS, *employment_cols
    )
    required_checks = required(
        "pnombre", "fecha_contrato", "esp_id", "id_afp", "id_salud"
    )
    return TableLoad(
        "medico",
        doctors_df,
        [*required_checks, KnownCode("esp_id"), *rules.STAFF_CODES],
    )


def _build_visit_load(visits_df: DataFrame) -> TableLoad:
    constraints = [
        *rules.REQUIRED_COLUMNS["atencion"],
        rules.VISIT_TYPE,
        rules.CHARGE_DIGITS,
        ForeignKey("pac_run", "paciente", "numrun"),
        ForeignKey("med_run", "medico", "numrun_emp"),
    ]
    deduplicated_df = visits_df.drop("fecha_pago", "tipo_pago").distinct()
    return TableLoad("atencion", deduplicated_df, constraints, raw=visits_df)


def _build_payment_load(visits_df: DataFrame) -> TableLoad:
    paid_visits_df = visits_df.filter("fecha_pago IS NOT NULL")
    payments_df = paid_visits_df.select(
        "ate_id", "monto", "tipo_pago", "fecha_pago"
    ).distinct()
    visit_fk = ForeignKey("ate_id", "atencion", "ate_id")
    constraints = [*required("tipo_pago"), rules.PAYMENT_TYPE, visit_fk]
    return TableLoad("pago", payments_df, constraints, raw=paid_visits_df)

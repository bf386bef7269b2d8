"""Test visit and doctor reports against manually calculated expected values."""

from datetime import date
from decimal import Decimal

from cuadra.plans.clinic import public_service, visits
from tests.building import (
    ask,
    catalog,
    collect_rows,
    make_numbered_rows,
    make_records,
    collect_sorted_rows,
    collect_column,
)


def twice(columns, *rows, **common_fields):
    """Build visit records with one exact duplicate of each."""
    return (
        make_numbered_rows("ate_id", *make_records(columns, *rows), **common_fields) * 2
    )


def collect_visit_ids(df):
    return sorted(collect_column(df, "ate_id"))


def test_overdue_visits(extracts):
    source = extracts(
        atencion=twice(
            "monto fecha_venc_pago fecha_pago",
            *[
                (1, "2025-01-01", "2025-01-02"),
                (1, "2025-12-14", None),
                (1, "2025-12-15", None),
            ],
            *[
                (1, "2025-01-01", "2025-01-01"),
                (0, "2025-01-01", None),
                (1, None, "2025-01-01"),
            ],
        )
    )
    assert collect_visit_ids(ask(visits.overdue_visits, source)) == [1, 2]
    assert collect_visit_ids(
        ask(visits.overdue_visits, source, as_of=date(2025, 12, 16))
    ) == [1, 2, 3]


def test_diagnosis_search_and_lengths(extracts):
    # Synthetic diagnoses.
    diagnoses = [
        "Cuadro 🙂 control",
        "una recaída leve",
        "tos EN ESTUDIO",
        "en estudio.",
        "",
        None,
    ]
    source = extracts(atencion=twice("diagnostico", *zip(diagnoses)))
    assert collect_visit_ids(ask(visits.diagnosis_search, source)) == [1, 2, 3]
    case_sensitive_df = ask(
        visits.diagnosis_search, source, patterns=["%en_e%"], ignore_case=False
    )
    assert collect_visit_ids(case_sensitive_df) == [4]
    lengths = collect_sorted_rows(ask(visits.diagnosis_lengths, source))
    assert lengths == [(1, 16, 10), (2, 16, 0), (3, 14, 0), (4, 11, 0)]
    assert collect_sorted_rows(ask(visits.diagnosis_lengths, source, term="e"))[1] == (
        2,
        16,
        6,
    )


def test_charges_by_specialty_and_revenue_by_payment_type(extracts):
    source = extracts(
        catalogo=catalog(esp_id={1: "Fisiatría", 2: "Urología"}),
        atencion=twice(
            "esp_id monto fecha_pago tipo_pago",
            (1, 10, "2025-01-01", "efectivo"),
            (1, "0.05", "2025-01-31", "convenio"),
            (1, None, "2025-01-15", "tarjeta"),
            (2, None, None, "tarjeta"),
            (9, 70, "2025-02-01", "cheque"),
        ),
    )
    min_charge = Decimal("0.05")
    assert collect_sorted_rows(ask(visits.charges_by_specialty, source)) == [
        (1, 3, 10 + min_charge, Decimal("5.03"), min_charge, 10, "Fisiatría"),
        (2, 1, None, None, None, None, "Urología"),
    ]
    revenues = collect_sorted_rows(ask(visits.takings_by_payment_type, source))
    assert revenues == [("2025-01", 10, 0, min_charge), ("2025-02", 0, 0, 0)]


def test_weekday_counts_and_visit_slips(extracts):
    timestamps = ["2025-12-15 00:00", "2025-12-14 23:59:58", "2025-12-07 12:00", None]
    source = extracts(
        atencion=twice("fecha_atencion", *zip(timestamps), fecha_pago="2026-01-02")
    )
    assert collect_sorted_rows(ask(visits.visits_by_weekday, source)) == [
        (1, "Lunes", 1),
        (7, "Domingo", 2),
    ]
    slip = collect_sorted_rows(ask(visits.visit_slips, source))[1]
    assert slip == (2, "14/12/2025", "23:59:58", "2025-12", None, "02/01/26")


def test_doctor_counts_per_destination_are_sorted_descending(extracts):
    units = [{"uni_id": unit_id} for unit_id in (1, 1, 1, 2, 1, 9)]
    # Doctor 5's visit count ties with the null-doctor group, so it is not below the maximum.
    doctor_ids = [1] * 3 + [2] * 4 + [3] * 4 + [5] * 5 + [None] * 5
    source = extracts(
        catalogo=catalog(uni_id={1: "Urgencia", 2: "Cardiología"}),
        empleado=make_records("numrun_emp medico", *enumerate(units, 1)),
        atencion=twice("med_run", *zip(doctor_ids), fecha_atencion="2024-12-31 23:59"),
    )
    assert collect_rows(ask(public_service.assignment_distribution, source)) == [
        ("Hospitales del área de la Salud Pública", 3),
        ("Servicio de Atención Primaria de Urgencia (SAPU)", 1),
    ]
    assert collect_sorted_rows(ask(public_service.peak_workload, source)) == [(5,)]
    assert ask(public_service.assignment_distribution, source, year=2025).isEmpty()

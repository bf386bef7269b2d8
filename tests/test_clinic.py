"""Tests for fines, public service assignments, visit export/import and the clinic load."""

import pytest

from cuadra import PublishRefused
from cuadra.plans.clinic import fines, public_service, visit_files
from cuadra.plans.clinic.load import load_clinic
from cuadra.plans.clinic.public_service import HOSPITAL, PRIMARY_CARE, UNDETERMINED
from tests.building import (
    ask,
    catalog,
    read_lines,
    make_numbered_rows,
    collect_sorted_rows,
    collect_column,
)
from tests.samples import make_visit

UNITS = catalog(uni_id={1: " Urgencia", 2: "Traumatología Adulto", 3: "Cirugia"})


def doctor(run, unit=1, **others):
    return {"numrun_emp": run, "medico": {"uni_id": unit, "esp_id": 100}, **others}


def make_visits_by_doctor(visit_counts):
    doctor_ids = [run for run, count in visit_counts.items() for _ in range(count)]
    return [
        make_visit(visit_id, med_run=run) for visit_id, run in enumerate(doctor_ids)
    ]


def test_fines_decrease_with_age_and_apply_only_to_late_payments(extracts, target):
    birth_dates = ["1959-05-05", "1959-05-04", "1949-05-04", "1939-05-04", None]
    patients = [
        {"numrun": run, "fecha_nacimiento": birth_date}
        for run, birth_date in enumerate(birth_dates)
    ]
    due_fields = {"fecha_venc_pago": "2024-05-01"}
    late_paid_visits = [
        make_visit(run, pac_run=run, fecha_pago="2024-05-04", **due_fields)
        for run in range(5)
    ]
    source = extracts(
        catalogo=catalog(esp_id={100: "Medicina General"}),
        cliente=make_numbered_rows("nro_cliente", *patients),
        atencion=[
            *late_paid_visits,
            late_paid_visits[0],
            make_visit(9, pac_run=0, fecha_pago="2024-05-01", **due_fields),
        ],
    )
    metrics = fines.rebuild_fines(source, target, year=2024)
    assert collect_column(target.read("fines"), "fine", by="ate_id") == [
        3300,
        2805,
        2640,
        2475,
        3300,
    ]
    assert metrics == {"fines": {"row_count": 5, "total_fines": 14_520}}


def test_destination_uses_first_matching_rule(extracts, target):
    doctors = [*map(doctor, (20, 21, 22, 23)), doctor(24, unit=2), doctor(25, unit=3)]
    source = extracts(
        catalogo=UNITS,
        empleado=make_numbered_rows("id_emp", *doctors),
        atencion=make_visits_by_doctor({21: 3, 22: 4, 23: 9, 24: 8}),
    )
    metrics = public_service.rebuild_assignments(source, target, year=2024)
    assert collect_sorted_rows(
        target.read("assignments"), "id_emp", "visits", "destination"
    ) == [
        (1, 0, PRIMARY_CARE),
        (2, 3, PRIMARY_CARE),
        (3, 4, HOSPITAL),
        (5, 8, PRIMARY_CARE),
        (6, 0, UNDETERMINED),
    ]
    assert metrics == {"doctors_read": 6, "doctors_selected": 5, "max_visits": 9}


def test_year_without_visits_produces_no_assignments_and_warns(
    extracts, target, caplog
):
    source = extracts(
        catalogo=UNITS,
        empleado=make_numbered_rows("id_emp", doctor(21)),
        atencion=[make_visit(1)],
    )
    public_service.rebuild_assignments(source, target, year=2020)
    assert target.read("assignments").isEmpty()
    assert "no visits in 2020" in caplog.text


def test_doctor_emails_handle_short_surnames(extracts):
    surnames = {7654321: "Núñez", 7654322: "Yu", 7654323: "Y", 12: None}
    doctors = [doctor(run, appaterno=surname) for run, surname in surnames.items()]
    source = extracts(
        catalogo=UNITS,
        empleado=make_numbered_rows("id_emp", *doctors),
        atencion=make_visits_by_doctor({None: 1}),
    )
    emails_df = ask(
        public_service.doctor_emails, source, domain="Hospital-Del-Sur.example"
    )
    assert collect_column(emails_df, "email", by="id_emp") == [
        "urñe321@hospital-del-sur.",
        "uryu322@hospital-del-sur.",
        "uryx323@hospital-del-sur.",
        "urx@hospital-del-sur.exam",
    ]


def test_import_reports_corrupt_records_and_fails_on_missing_records(
    extracts, target, tmp_path
):
    source = extracts(atencion=[make_visit(1), make_visit(1), make_visit(2)])
    header, *records = read_lines(visit_files.export_visits(source, target)["folder"])
    csv_path = tmp_path / "received.csv"

    # The last record is corrupted on purpose.
    csv_path.write_text("\n".join([header, *records[:2], "two;?"]))
    metrics = visit_files.import_visits(target, folder=str(csv_path), exported=3)
    assert metrics == {"exported": 3, "loaded": 2, "unreadable": 1}
    assert collect_column(target.read("unreadable_visits"), "unreadable_record") == [
        "two;?"
    ]

    csv_path.write_text("\n".join([header, records[2]]))
    with pytest.raises(PublishRefused):
        visit_files.import_visits(target, folder=str(csv_path), exported=3)
    assert collect_sorted_rows(target.read("visits")) == collect_sorted_rows(
        source.table("atencion").filter("ate_id = 1")
    )


def test_patient_rejection_cascades_to_visits_and_payments(extracts, target):
    patient_fields = {
        "pnombre": "Ana",
        "fecha_nacimiento": "1990-01-01",
        "codcomuna": 1,
    }
    employee_fields = {
        "pnombre": "Eva",
        "fecha_contrato": "2020-01-01",
        "id_afp": 1,
        "id_salud": 1,
    }
    payment = {"fecha_pago": "2024-05-02", "tipo_pago": "tarjeta"}
    patients = [{"numrun": 11, "sexo": "F"}, {"numrun": 12, "sexo": "f", "pnombre": ""}]
    source = extracts(
        catalogo=catalog(
            codcomuna={1: "A"}, esp_id={100: "B"}, id_afp={1: "C"}, id_salud={1: "D"}
        ),
        cliente=make_numbered_rows("nro_cliente", *patients, **patient_fields),
        empleado=make_numbered_rows("id_emp", doctor(21), **employee_fields),
        atencion=[
            make_visit(1, **payment),
            make_visit(1, **payment),
            make_visit(2, pac_run=12, **payment),
        ],
    )
    load_clinic(source, target)
    assert collect_column(target.read("pago"), "ate_id") == [1]
    assert {
        name: collect_column(target.read(f"{name}_rejected"), "reasons")
        for name in ("paciente", "medico", "atencion", "pago")
    } == {
        "paciente": ["pnombre_required,sex_code"],
        "medico": [],
        "atencion": ["pac_run_in_paciente"],
        "pago": ["ate_id_in_atencion"],
    }

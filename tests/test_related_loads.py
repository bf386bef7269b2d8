"""Tests for loads with cross-row dependencies: supervisor hierarchies and multi-row engagements."""

from datetime import date

import pytest

from cuadra import PublishRefused
from cuadra.operators.normal_form import FunctionalDependency
from cuadra.plans.customers import engagements
from cuadra.plans.workforce import hierarchy_load
from tests.building import ask, catalog, make_records, collect_sorted_rows

INSURERS = catalog(id_afp={1: "Fondo"}, id_salud={2: "Salud"})
DAY = date(2025, 3, 1)
ENGAGEMENTS = make_records(
    "id_asesoria id_empresa id_emp fecha_termino estado",
    (1, 7, 10, DAY, ""),
    (1, 7, 10, DAY, None),
    (1, 7, 11, DAY, None),
    (1, 7, None, DAY, ""),
    (2, None, None, None, "TERMINADA"),
    (3, 7, 10, DAY, "TERMINADA"),
    (3, 7, None, DAY, "TERMINADA "),
    (4, 7, 10, None, "A"),
    (4, 8, 10, DAY, "A"),
)


def make_employee(employee_id, supervisor_id, **overrides):
    defaults = {
        "pnombre": "Ana",
        "fecha_contrato": "2020-01-01",
        "id_afp": 1,
        "id_salud": 2,
    }
    return {
        "id_emp": employee_id,
        "id_supervisor": supervisor_id,
        **defaults,
        **overrides,
    }


def test_employee_is_blocked_by_nearest_invalid_record_in_supervisor_chain(extracts):
    cases = [
        (make_employee(1, None), "LOADED", None),
        (make_employee(2, 2, pnombre=" "), "LOADED", None),
        (make_employee(3, 2), "LOADED", None),
        (make_employee(4, 1, pnombre=""), "INVALID", 4),
        (make_employee(5, 4), "SUPERVISOR_REJECTED", 4),
        (make_employee(6, 5, id_afp=None), "INVALID", 6),
        (make_employee(7, 6), "SUPERVISOR_REJECTED", 6),
        (make_employee(8, 404), "SUPERVISOR_UNKNOWN", 8),
        (make_employee(9, 8), "SUPERVISOR_UNKNOWN", 8),
        (make_employee(10, 11), "CYCLE", None),
        (make_employee(11, 10), "CYCLE", None),
        (make_employee(12, 10), "CYCLE", None),
        (make_employee(13, 14, id_salud=1), "INVALID", 13),
        (make_employee(14, 13), "SUPERVISOR_REJECTED", 13),
        (make_employee(15, 404, fecha_contrato=None), "INVALID", 15),
        *((make_employee(n, n - 1), "SUPERVISOR_REJECTED", 15) for n in range(16, 60)),
    ]
    source = extracts(
        empleado=[row for row, _, _ in reversed(cases)], catalogo=INSURERS
    )
    actual = collect_sorted_rows(ask(hierarchy_load.staff_hierarchy_load, source))
    assert actual == [
        (row["id_emp"], status, blocked_by) for row, status, blocked_by in cases
    ]


def test_load_staff_refuses_to_publish_orphaned_employees(
    extracts, target, monkeypatch
):
    staff = [make_employee(1, None), make_employee(2, 1, id_afp=9), make_employee(3, 2)]
    source = extracts(empleado=staff, catalogo=INSURERS)
    hierarchy_load.load_staff(source, target)
    invalid_only_df = source.spark.sql(
        "SELECT 2L AS id_emp, 'FAULTY' AS status, 2L AS blocked_by"
    )
    monkeypatch.setattr(hierarchy_load, "held_back", lambda *_: invalid_only_df)
    with pytest.raises(PublishRefused, match="'orphans': 1"):
        hierarchy_load.load_staff(source, target)

    assert (
        collect_sorted_rows(target.read("staff"))
        == collect_sorted_rows(source.table("empleado"))[:1]
    )
    assert collect_sorted_rows(
        target.read("staff_rejected"), "id_emp", "id_afp", "reasons", "blocked_by"
    ) == [
        (2, 9, "id_afp_in_catalogo", 2),
        (3, 1, None, 2),
    ]


def test_engagement_loads_only_when_rows_have_no_conflicts(extracts):
    assert collect_sorted_rows(
        ask(engagements.normalize_engagements, extracts(asesoria=ENGAGEMENTS))
    ) == [
        (1, True, None, 7, DAY, None, 3, 2),
        (2, True, None, None, None, "TERMINADA", 1, 0),
        (3, False, "estado", None, None, None, 2, 0),
        (4, False, "id_empresa,fecha_termino", None, None, None, 2, 0),
    ]


@pytest.mark.parametrize(
    ("fault", "figures"),
    [
        (lambda df: df.filter("id_emp IS DISTINCT FROM 11"), {"lost": 1, "surplus": 0}),
        (lambda df: df.union(df.filter("id_emp = 11")), {"lost": 0, "surplus": 1}),
    ],
)
def test_engagements_are_published_only_when_split_is_lossless(
    extracts, target, monkeypatch, fault, figures
):
    source = extracts(asesoria=ENGAGEMENTS)
    original_method = FunctionalDependency.with_conflicts
    engagements.split_engagements(source, target)
    monkeypatch.setattr(
        FunctionalDependency,
        "with_conflicts",
        lambda *args: fault(original_method(*args)),
    )
    with pytest.raises(PublishRefused) as exc_info:
        engagements.split_engagements(source, target)

    assert exc_info.value.figures == figures
    assert collect_sorted_rows(target.read("engagement")) == [
        (1, 7, DAY, None),
        (2, None, None, "TERMINADA"),
    ]
    assert collect_sorted_rows(target.read("engagement_adviser")) == [(1, 10), (1, 11)]
    assert collect_sorted_rows(target.read("engagement_rejected"))[:2] == [
        (3, 7, None, DAY, "TERMINADA ", "estado"),
        (3, 7, 10, DAY, "TERMINADA", "estado"),
    ]


def test_split_engagements_accepts_custom_key_and_quarantines_null_keys(
    extracts, target
):
    source = extracts(asesoria=ENGAGEMENTS)
    engagements.split_engagements(
        source, target, key="id_empresa", determined=["estado"]
    )
    assert collect_sorted_rows(target.read("engagement")) == [(8, "A")]
    assert collect_sorted_rows(target.read("engagement_adviser")) == [(8, 4, 10, DAY)]
    conflict_counts = target.read("engagement_rejected").groupBy("conflicts").count()
    assert collect_sorted_rows(conflict_counts) == [("estado", 6), ("id_empresa", 1)]

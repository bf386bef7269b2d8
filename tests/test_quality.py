"""Tests for data quality checks with custom constraints in place of the defaults."""

from cuadra.operators.constraints import (
    ForeignKey,
    PrimaryKey,
    Unique,
    max_digits,
    required,
    in_range,
)
from cuadra.plans.quality import checks, counts
from tests.building import ask, make_numbered_rows, collect_sorted_rows

ENGAGEMENTS = [
    {"id_asesoria": 1, "id_emp": 5, "estado": " "},
    {"id_asesoria": 1, "id_emp": 5, "estado": " "},
    {"id_asesoria": 2, "id_emp": None, "estado": ""},
    {"id_asesoria": 3, "id_emp": 10, "estado": "NULL"},
]


def test_audit_counts_violations_for_each_constraint_type(extracts):
    constraints = [
        PrimaryKey(["id_asesoria", "id_emp"]),
        ForeignKey("id_emp", "empleado", "id_emp"),
        Unique("estado"),
        in_range("known_range", "id_emp", 5, 10),
        *required("estado"),
    ]
    source = extracts(asesoria=ENGAGEMENTS, empleado=[{"id_emp": 10}])
    audit = ask(checks.constraint_audit, source, constraints={"asesoria": constraints})
    assert [row[1:] for row in audit.collect()] == [
        ("id_emp", "CHECK", 0, "OK"),
        ("id_emp", "FOREIGN_KEY", 2, "VIOLATED"),
        ("estado", "NOT_NULL", 1, "VIOLATED"),
        ("id_asesoria,id_emp", "PRIMARY_KEY", 3, "VIOLATED"),
        ("estado", "UNIQUE", 2, "VIOLATED"),
    ]


def test_partially_null_composite_key_is_reported_as_null_key(extracts):
    primary_keys = {"asesoria": PrimaryKey(["id_asesoria", "id_emp"])}
    violations = ask(
        checks.check_primary_key,
        extracts(asesoria=ENGAGEMENTS),
        constraints=primary_keys,
    )
    assert collect_sorted_rows(violations.drop("table_name")) == [
        (1, 5, "REPEATED_KEY", 2),
        (2, None, "NULL_KEY", 1),
    ]


def test_max_digits_ignores_sign_and_decimal_places(extracts):
    charges = [
        {"monto": amount}
        for amount in ("99999999.99", "-99999999.99", "-100000000", None)
    ]
    source = extracts(atencion=make_numbered_rows("ate_id", *charges))
    limits = {"atencion": [max_digits("monto", 8)]}
    assert collect_sorted_rows(
        ask(checks.check_column_limits, source, constraints=limits)
    ) == [("atencion", "monto", 3, 8, 9)]


def test_mandatory_subtype_check_also_flags_missing_subtypes(extracts):
    staff = make_numbered_rows(
        "id_emp", {}, {"medico": {}}, {"vendedor": {}, "medico": {}}
    )
    violations = ask(
        checks.check_exclusive_subtypes, extracts(empleado=staff), mandatory=True
    )
    assert collect_sorted_rows(violations) == [(1, 0, None), (3, 2, "medico,vendedor")]


def test_profile_computes_min_and_max_using_column_type(extracts):
    selections = {
        "some": counts.TableSelection("asesoria", ["id_emp", "estado", "fecha_termino"])
    }
    profile = ask(
        counts.profile_columns, extracts(asesoria=ENGAGEMENTS), tables=selections
    )
    assert collect_sorted_rows(profile.drop("table_name")) == [
        ("estado", 4, 1, 2, " ", "NULL"),
        ("fecha_termino", 4, 4, 0, None, None),
        ("id_emp", 4, 1, 2, "5", "10"),
    ]

"""Test login generation, payroll and the personnel load."""

from datetime import date

import pytest

from cuadra import PublishRefused
from cuadra.plans.workforce import logins, payroll
from cuadra.plans.workforce.load import load_personnel
from tests.building import (
    ask,
    catalog,
    append_extract_file,
    make_numbered_rows,
    collect_sorted_rows,
    collect_column,
)

MARITAL_STATUSES = catalog(
    id_estado_civil={1: "Casado", 2: "SOLTERO", 3: "viudo", 4: "SEPARADO", 5: "?"}
)
# Synthetic employee record.
MARTA = {
    "id_emp": 120,
    "numrun_emp": 12345678,
    "dvrun_emp": "K",
    "pnombre": "MARTA",
    "appaterno": "ROJAS",
    "id_estado_civil": 2,
    "sueldo_base": 850_000,
    "fecha_nac": "1990-04-02",
    "fecha_contrato": "2017-01-15",
}


def test_logins_are_published_only_if_row_counts_match(extracts, target):
    source = extracts(catalogo=MARITAL_STATUSES, empleado=[MARTA])
    logins.rebuild_logins(source, target, as_of=date(2025, 6, 30))
    append_extract_file(
        source.folder,
        "empleado",
        [{"id_emp": 121, "numrun_emp": 5, "id_estado_civil": 99}],
    )
    with pytest.raises(PublishRefused) as exc_info:
        logins.rebuild_logins(source, target, as_of=date(2025, 12, 15))
    assert (
        exc_info.value.figures["source_rows"],
        exc_info.value.figures["output_rows"],
    ) == (2, 1)
    assert collect_sorted_rows(target.read("logins"), "user_name", "initial_code") == [
        ("smar5*0K8X", "31992999rs120062025")
    ]


def test_logins_are_not_published_for_empty_input(extracts, target):
    with pytest.raises(PublishRefused):
        logins.rebuild_logins(extracts(), target, as_of=date(2025, 12, 15))
    assert not target.current().tables


def test_initial_codes_handle_one_letter_surname_for_each_marital_status(extracts):
    employees = make_numbered_rows(
        "id_emp", *({"id_estado_civil": n} for n in range(1, 6)), appaterno="Y"
    )
    codes_df = ask(
        logins.employee_initial_codes,
        extracts(catalogo=MARITAL_STATUSES, empleado=employees),
    )
    assert collect_column(codes_df, "initial_code", by="id_emp") == [
        f"{prefix}122025" for prefix in ("y1", "yy2", "3", "4", "xx5")
    ]


def make_professional(salary, commission_pct, *contract_type_ids):
    return {
        "sueldo_base": salary,
        "profesional": {"porcentaje_comision": commission_pct},
        "contratos": [
            type_id and {"id_tipo_contrato": type_id} for type_id in contract_type_ids
        ],
    }


@pytest.fixture
def professionals(extracts):
    employees = [
        make_professional(1_000_000, None, 1),
        make_professional(1010, 5, None, 2),
    ]
    return extracts(
        catalogo=catalog(id_tipo_contrato={1: "Plazo fijo", 2: "Plazo Fijo"}),
        empleado=make_numbered_rows(
            "id_emp", *employees, make_professional(None, 5, 1, 99)
        ),
    )


def test_total_pay_is_rounded_after_summing_components(professionals):
    statement_df = ask(payroll.payroll_statement, professionals)
    assert collect_sorted_rows(
        statement_df, "id_emp", "contract_no", "commission", "fee", "total_pay"
    ) == [
        (1, 1, 0, 50_000, 1_110_000),
        (2, 2, 51, 51, 1111),
        (3, 1, 0, None, None),
    ]


def test_payroll_append_is_idempotent_per_process_date(professionals, target):
    november = date(2025, 11, 15)
    december = date(2025, 12, 15)
    for process_date in (november, december, november):
        payroll.run_payroll(professionals, target, as_of=process_date)
    counts_df = target.read("statement").groupBy("generated_on").count()
    assert collect_sorted_rows(counts_df) == [(november, 3), (december, 3)]


def test_loads_first_valid_entry_per_language(extracts, target):
    foreign_keys = dict.fromkeys(["id_sucursal", "codcomuna", "id_estado_civil"], 1)
    language_skills = [{"id_idioma": 1, "id_dominio": level} for level in (9, 2, 1)] + [
        None
    ]
    lookups = dict.fromkeys(
        [*foreign_keys, "id_idioma", "id_dominio"], {1: "Uno", 2: "Dos"}
    )
    source = extracts(
        catalogo=catalog(**lookups),
        empleado=[MARTA | foreign_keys | {"idiomas": language_skills}],
    )
    load_personnel(source, target)
    assert collect_sorted_rows(
        target.read("personal_idioma"), "list_position", "id_dominio"
    ) == [(2, 2)]
    assert collect_column(
        target.read("personal_idioma_rejected"), "reasons", by="list_position"
    ) == [
        "id_dominio_in_catalogo",
        "id_idioma_repeated",
        "id_idioma_required,id_dominio_required",
    ]

"""Test staff reports against manually calculated expected values."""

from datetime import date
from decimal import Decimal

from cuadra.plans.workforce import logins, payroll, roster, salaries, shifts
from tests.building import (
    ask,
    catalog,
    collect_rows,
    make_numbered_rows,
    make_records,
    collect_sorted_rows,
    collect_column,
)


def staff(columns, *rows, **common_fields):
    return make_numbered_rows("id_emp", *make_records(columns, *rows), **common_fields)


def test_salaries_by_category_and_branch(extracts):
    source = extracts(
        catalogo=catalog(
            id_categoria_emp={1: "Jefe"}, id_sucursal=dict.fromkeys([1, 2, 3], "Sur")
        ),
        empleado=staff(
            "id_sucursal sueldo_base",
            *[
                (1, 700_000),
                (1, 700_001),
                (1, None),
                (2, 700_000),
                (3, 900_000),
                (4, 999_999),
            ],
            id_categoria_emp=1,
        ),
    )
    assert collect_rows(ask(salaries.salary_by_category_branch, source)) == [
        (1, 3, "Jefe", "Sur", 1, 900_000, 900_000, 900_000, 900_000),
        (1, 1, "Jefe", "Sur", 3, 700_001, 700_001, 700_000, 1_400_001),
    ]
    zero_threshold_df = ask(salaries.salary_by_category_branch, source, min_average=0)
    assert collect_column(zero_threshold_df, "id_sucursal") == [3, 1, 2]


def test_worker_listing(extracts):
    source = extracts(
        catalogo=catalog(
            codcomuna={1: "ZAPAL", 2: "el alto"}, id_categoria_emp={1: "jefe-cajero"}
        ),
        empleado=staff(
            "codcomuna sueldo_base",
            *[(1, 3_000_000), (1, 650_000), (2, "700000.5")],
            *[(1, "649999.99"), (1, "3000000.01"), (1, None), (9, 700_000)],
            numrun_emp=12,
            pnombre="ANA",
            appaterno="o'neil",
            id_categoria_emp=1,
        ),
    )
    rows = collect_rows(ask(roster.worker_listing, source))
    assert rows[0] == (3, "12-", "Ana O'Neil ", "El Alto", "Jefe-Cajero", "$700,001")
    assert [row[0] for row in rows] == [3, 2, 1]
    assert collect_column(
        ask(roster.worker_listing, source, low=0, high=650_000), "id_emp"
    ) == [4, 2]


def test_worker_bonuses_and_active_marital_records(extracts):
    marital_history = make_records(
        "id_estado_civil fecha_termino",
        (1, None),
        (1, "2025-12-16"),
        (2, "2025-12-15"),
        (9, None),
    )
    source = extracts(
        catalogo=catalog(
            id_salud={1: "Fonasa", 2: "Isapre Fonasa Plus"},
            id_afp={1: "Uno"},
            id_estado_civil={1: "Conviviente", 2: "Viudo"},
        ),
        empleado=staff(
            "numrun_emp id_salud fecha_contrato cargas",
            (9_000_000, 1, "2014-12-16", [5, None, 6]),
            (1_000, 2, "2014-12-15", None),
            (2_000, 2, None, []),
            (3_000, None, None, []),
            sueldo_base=1_050,
            id_afp=1,
            dvrun_emp="K",
            pnombre="eva",
            historial_civil=marital_history,
        ),
    )
    assert collect_rows(ask(salaries.worker_bonuses, source)) == [
        (
            2,
            1,
            "1,000-K",
            "Eva  ",
            2014,
            11,
            0,
            "Isapre Fon",
            1050,
            0,
            158,
            "Uno",
            "Convivie",
        ),
        (
            3,
            1,
            "2,000-K",
            "Eva  ",
            None,
            None,
            0,
            "Isapre Fon",
            1050,
            0,
            158,
            "Uno",
            "Convivie",
        ),
        (
            1,
            1,
            "9,000,000-K",
            "Eva  ",
            2014,
            10,
            4,
            "Fonasa",
            1050,
            11,
            105,
            "Uno",
            "Convivie",
        ),
    ]
    previous_day_df = ask(roster.marital_records, source, as_of=date(2025, 12, 14))
    assert collect_sorted_rows(previous_day_df)[:2] == [
        (1, 1, "Conviviente", 2),
        (1, 2, "Viudo", 1),
    ]
    assert ask(roster.marital_records, source).count() == 4


def test_manager_bonus_salary(extracts):
    source = extracts(
        empleado=staff(
            "activo appaterno sueldo_base bono_jefatura",
            *[("S", "Alba", 100, 0), ("S", "Zea", 90, 10), ("S", None, 99, 1)],
            *[("S", "Paz", None, 5), ("S", "Rey", 100, None)],
            *[("s", "Sol", 100, 1), ("S", "Paz", 100, "0.01")],
            pnombre="Ana",
        )
    )
    rows = collect_rows(ask(salaries.manager_bonus_salary, source))
    assert rows[:2] == [
        (4, "Ana Paz ", None, 5, None),
        (7, "Ana Paz ", 100, Decimal("0.01"), Decimal("100.01")),
    ]
    assert [row[0] for row in rows[2:]] == [3, 2, 1]


def test_salary_raise_projection(extracts):
    base_salaries = [800_000, "550006.25", 550_000, "549999.99", "800000.01", None]
    source = extracts(empleado=staff("sueldo_base", *zip(base_salaries), pnombre="Ana"))
    assert collect_rows(ask(salaries.salary_raise_projection, source)) == [
        (3, "Ana  ", 550_000, "8%", 594_000),
        (2, "Ana  ", Decimal("550006.25"), "8%", 594_007),
        (1, "Ana  ", 800_000, "8%", 864_000),
    ]
    custom_raise_df = ask(
        salaries.salary_raise_projection, source, low=800_000, percent=Decimal("2.50")
    )
    assert collect_rows(custom_raise_df, "raise_pct", "simulated_salary") == [
        ("2.5%", 820_000)
    ]


def test_hire_cohorts(extracts):
    source = extracts(
        empleado=staff(
            "fecha_contrato sueldo_base",
            *[
                ("2022-12-31", 500_000),
                ("2021-12-31", 750_000),
                ("2020-01-01", 600_000),
            ],
            *[
                ("2019-12-31", 600_000),
                ("2018-01-01", 600_000),
                ("2017-12-31", 600_000),
            ],
            *[("2023-01-01", 600_000), (None, 600_000), ("2020-01-01", None)],
            *[("2020-01-01", "499999.99"), ("2020-01-01", "750000.01")],
            appaterno="Paz",
        )
    )
    assert collect_rows(ask(roster.hire_cohorts, source), "id_emp", "cohort") == [
        *[(5, "Antiguo"), (4, "Antiguo")],
        *[(3, "Medio"), (2, "Medio"), (1, "Nuevo")],
    ]
    hire_date = date(2017, 12, 31)
    single_day_df = ask(
        roster.hire_cohorts, source, first_day=hire_date, last_day=hire_date
    )
    assert collect_rows(single_day_df) == [(6, " Paz", hire_date, 600_000, "Nuevo")]


def test_employee_name_search(extracts):
    source = extracts(
        empleado=staff(
            "pnombre appaterno activo",
            *[("Mar", "Ruiz", "S"), ("Ana", "Ruiz", "S")],
            *[("Ana", "Díaz", "S"), ("Ana", "Paz", "N")],
            *[
                ("ana", "Paz", "S"),
                (" Ana", "Paz", "S"),
                ("Ana", "PAZ", "S"),
                ("Ana", None, "S"),
            ],
        )
    )
    matches_df = ask(roster.employee_name_search, source)
    assert collect_column(matches_df, "full_name") == [
        "Ana Díaz ",
        "Ana Ruiz ",
        "Mar Ruiz ",
    ]
    custom_matches_df = ask(
        roster.employee_name_search, source, prefixes=["An"], suffix="Z"
    )
    assert collect_rows(custom_matches_df) == [(7, "Ana PAZ ", None, None)]


def test_employees_by_pension_fund(extracts):
    source = extracts(
        catalogo=catalog(
            id_afp={210: "Zeta", 222: "Alfa", 5: "Otra"}, id_salud={1: "Fonasa"}
        ),
        empleado=staff(
            "id_afp id_salud sueldo_base activo",
            *[
                (210, 1, 9, "S"),
                (222, 1, 1, "S"),
                (222, 1, 2, "S"),
                (222, 1, None, "S"),
            ],
            *[(222, 2, 1, "S"), (222, None, 1, "S"), (222, 1, 1, "N"), (5, 1, 1, "S")],
            pnombre="Ana",
        ),
    )
    assert collect_column(ask(roster.employees_by_pension_fund, source), "id_emp") == [
        4,
        3,
        2,
        1,
    ]
    custom_fund_df = ask(roster.employees_by_pension_fund, source, funds=[5])
    assert collect_rows(custom_fund_df) == [(8, "Ana ", "Otra", "Fonasa", 1, None)]


def test_shift_times_are_compared_as_strings(extracts):
    start_times = [
        "7:30",
        "20:01",
        "20:00",
        "15:00",
        "14:59",
        "06:00",
        "05:59",
        "00:30",
        None,
    ]
    source = extracts(
        catalogo=make_numbered_rows(
            "codigo", *make_records("hora_inicio", *zip(start_times)), campo="id_turno"
        ),
        empleado=staff("id_turno activo", (2, "S"), (2, "N"), (None, "S")),
    )
    shifts_df = ask(shifts.night_and_day_shifts, source)
    assert collect_rows(shifts_df, "hora_inicio", "shift_kind", "employees") == [
        ("06:00", "DAY", 0),
        ("14:59", "DAY", 0),
        ("20:01", "NIGHT", 2),
        ("7:30", "NIGHT", 0),
    ]
    assert collect_column(ask(shifts.night_shifts, source), "id_turno") == [2, 1]
    assert collect_column(
        ask(shifts.night_shifts, source, after="15:00"), "id_turno"
    ) == [3, 2, 1]
    assert collect_column(ask(shifts.day_shifts, source), "id_turno") == [6, 5]
    early_shifts_df = ask(shifts.day_shifts, source, earliest="00:30", latest="05:59")
    assert collect_column(early_shifts_df, "id_turno") == [8, 7]


def test_payroll_report(extracts):
    def make_professional(profession_id, commission_pct):
        return {"id_profesion": profession_id, "porcentaje_comision": commission_pct}

    source = extracts(
        catalogo=catalog(
            id_profesion={1: "Abogado"}, id_tipo_contrato={1: "Plazo fijo"}
        ),
        empleado=staff(
            "profesional sueldo_base",
            (make_professional(None, None), 9_000_000),
            (make_professional(1, "5.50"), 900_000),
            (make_professional(1, "10.00"), 900_000),
            (make_professional(1, "0.25"), 1_000_001),
            (make_professional(1, None), None),
            contratos=[{"id_tipo_contrato": 1}],
        ),
    )
    report_df = ask(payroll.payroll_report, source)
    assert collect_rows(report_df, "salary", *report_df.columns[7:]) == [
        (None, "0%", "$0", "15%", None, "$60,000", None),
        ("$1,000,001", "0.25%", "$2,500", "7%", "$70,000", "$60,000", "$1,132,501"),
        ("$900,000", "10%", "$90,000", "5%", "$45,000", "$60,000", "$1,095,000"),
        ("$900,000", "5.5%", "$49,500", "5%", "$45,000", "$60,000", "$1,054,500"),
        ("$9,000,000", "0%", "$0", "15%", "$1,350,000", "$60,000", "$10,410,000"),
    ]


def test_salary_and_bonus_averages_handle_nulls(extracts):
    source = extracts(
        empleado=staff(
            "id_categoria_emp sueldo_base bono_jefatura",
            *[(1, 10, 10), (1, 20, 0), (1, 30, None), (None, None, None)],
        )
    )
    assert collect_sorted_rows(ask(salaries.above_average_earners, source)) == [
        (3, 1, 30)
    ]
    assert collect_sorted_rows(ask(salaries.bonus_coverage, source)) == [
        (None, 1, 0, None, 0),
        (1, 3, 2, 5, Decimal("3.33")),
    ]


def test_branch_roster_sorts_nulls_as_largest_values(extracts):
    rows = [
        (None, 9, "A"),
        (2, 9, "A"),
        (1, 5, None),
        (1, 5, "B"),
        (1, 6, "Z"),
        (1, None, "Z"),
    ]
    source = extracts(empleado=staff("id_sucursal sueldo_base appaterno", *rows))
    assert collect_column(ask(roster.branch_roster, source), "id_emp") == [
        6,
        5,
        4,
        3,
        2,
        1,
    ]


def test_employee_names_dates_and_commission_rates(extracts):
    personal_fields = {
        "pnombre": "Ana",
        "appaterno": "Paz",
        "apmaterno": "Rey",
        "fecha_nac": "1990-12-16",
    }
    job_fields = {"fecha_contrato": "2023-02-28", "vendedor": {"comision": "0.0550"}}
    source = extracts(
        empleado=make_numbered_rows("id_emp", personal_fields | job_fields, {})
    )
    assert collect_sorted_rows(ask(roster.staff_names, source))[0] == (
        1,
        "Ana  Paz Rey",
        "Paz Rey, Ana",
    )
    probation_df = ask(roster.probation_ends, source)
    assert collect_column(probation_df, "probation_end", by="id_emp") == [
        date(2023, 5, 31),
        None,
    ]
    assert collect_sorted_rows(ask(roster.staff_seniority, source)) == [
        (1, 34, 2, 3),
        (2, None, None, None),
    ]
    assert collect_sorted_rows(ask(salaries.commission_rates, source)) == [
        (1, "0.055", "5.5%")
    ]


def test_username_collision_resolves_to_earliest_hire(extracts):
    hire_dates = ["2020-03-02", "2020-03-01", "2020-03-01", None, None, "2001-01-01"]
    source = extracts(
        catalogo=catalog(id_estado_civil={1: "Casado"}),
        empleado=staff(
            "fecha_contrato", *zip(hire_dates), pnombre="Ana", id_estado_civil=1
        ),
    )
    assert collect_sorted_rows(ask(logins.login_collisions, source)) == [
        *[(employee_id, "cana3*6X", 3, 2) for employee_id in (1, 2, 3)],
        *[(employee_id, "cana3*", 2, 4) for employee_id in (4, 5)],
    ]

"""Tests for customer, loan and card reports against manually calculated values."""

from datetime import date
from decimal import Decimal

import pytest

from cuadra.plans.cards import points, usage
from cuadra.plans.customers import companies, credit, directory, position, properties
from cuadra.plans.lending import arrears, deferrals, portfolio, schedule
from tests.building import (
    ask,
    catalog,
    collect_rows,
    make_numbered_rows,
    make_records,
    collect_sorted_rows,
    collect_column,
)
from tests.samples import (
    ADVANCE,
    CARD_TABLES,
    PURCHASE,
    TRANSACTION_TYPE_NAMES,
    make_transaction,
)


def customers(columns, *rows, **common_fields):
    return make_numbered_rows(
        "nro_cliente", *make_records(columns, *rows), **common_fields
    )


def test_credit_class_summary(extracts):
    accounts = [
        (100, "49.99"),
        (100, 50),
        (100, 80),
        (100, "80.01"),
        (100, None),
        (-100, -90),
    ]
    accounts += [(0, 1), (None, 1), (None, None), (0, 0)]
    inactive = {"nro_cliente": 99, "estado": "a"}
    source = extracts(
        cliente=[*customers("credito saldo", *accounts, estado="A"), inactive]
    )
    assert collect_rows(ask(credit.credit_class_summary, source)) == [
        ("Sin crédito asignado", 4, Decimal("0.50"), 0, 2),
        ("Crítico", 3, Decimal("-3.33"), Decimal("33.33"), Decimal("-9.99")),
        ("Regular", 2, 65, 100, 130),
        ("Bueno", 1, Decimal("49.99"), 100, Decimal("49.99")),
    ]


def test_collection_candidates_require_signup_after_rounded_mean_year(extracts):
    # The six non-null signup years average 2020.5, which rounds to 2021.
    source = extracts(
        catalogo=catalog(
            cod_tipo_cliente={1: "Trabajadores dependientes", 2: "Jubilados"},
            cod_prof_ofic={1: "Contador", 2: "vendedor", 3: "Contador "},
        ),
        cliente=customers(
            "numrun fecha_inscripcion cod_tipo_cliente cod_prof_ofic",
            *[(17_000_000, "2022-01-01", 1, 1), (7_654_321, "2022-03-04", 1, 2)],
            *[
                (3, "2021-12-31", 1, 1),
                (4, "2022-01-01", 2, 1),
                (5, "2022-01-01", 1, 3),
            ],
            *[(6, "2014-01-01", None, None), (7, None, 1, 1)],
            pnombre="ANA",
            appaterno="paz",
        ),
    )
    assert collect_rows(ask(credit.collection_candidates, source)) == [
        (2, "07,654,321", "Ana  Paz ", "VENDEDOR", "04-03-2022", None),
        (1, "17,000,000", "Ana  Paz ", "CONTADOR", "01-01-2022", None),
    ]


def test_rent_per_square_metre_is_mean_of_ratios(extracts):
    property_rows = make_records(
        "id_tipo_propiedad nro_propiedad valor_arriendo superficie",
        *[(1, 1, 9000, 1), (1, None, 3000, 3), (1, 2, 6000, 0), (1, 3, None, 4)],
        *[
            (2, 4, 10_000, 1),
            (3, 5, 10_001, 1),
            (4, 6, 4999, 1),
            (5, 7, 1000, 1),
            (6, 8, 9999, 1),
        ],
    )
    source = extracts(
        catalogo=catalog(id_tipo_propiedad=dict.fromkeys(range(1, 6), "Casa")),
        cliente=customers("propiedades", ([*property_rows, None],), (None,)),
    )
    assert collect_rows(ask(properties.rent_by_property_type, source)) == [
        (3, "Casa", 1, 10_001, 1, 10_001, "Alto"),
        (2, "Casa", 1, 10_000, 1, 10_000, "Medio"),
        (1, "Casa", 3, 6000, 2, 5000, "Medio"),
        (4, "Casa", 1, 4999, 1, 4999, "Económico"),
    ]
    assert ask(properties.rent_by_property_type, source, min_rate=999).count() == 5


def test_customer_directory_reports(extracts):
    source = extracts(
        catalogo=catalog(codcomuna={1: "Centro"}),
        cliente=customers(
            "celular telefono direccion mail appaterno codcomuna fecha_inscripcion",
            (9, 2, "av. sur 1", " Ana@B.cl ", " peña ", 1, "2024-12-31"),
            (None, 2, None, "a@b.cl", " ", 2, "2024-01-01"),
            (None, None, "calle 2", "", None, None, "2025-01-01"),
            (None, None, "", None, None, None, None),
            numrun=7_654_321,
            dvrun="K",
        ),
    )
    assert collect_sorted_rows(ask(directory.postal_only_customers, source)) == [
        (3, "calle 2", None)
    ]
    assert collect_sorted_rows(ask(directory.contact_sheet, source))[:3] == [
        (1, "9", " Ana@B.cl ", "Centro"),
        (2, "2", "a@b.cl", "Sin comuna"),
        (3, "Sin teléfono", "Correo no registrado", "Sin comuna"),
    ]
    keys = collect_sorted_rows(ask(directory.search_keys, source))
    assert keys[:3] == [(1, "PEÑA", "ana@b.cl"), (2, None, "a@b.cl"), (3, None, None)]
    statuses = collect_column(
        ask(directory.email_validity, source), "status", by="nro_cliente"
    )
    assert statuses == ["MALFORMED", "VALID", "MISSING", "MISSING"]
    assert collect_sorted_rows(ask(directory.mailing_labels, source))[0] == (
        1,
        "   Peña  ",
        "Av. Sur 1",
    )
    tax_ids = collect_sorted_rows(ask(directory.printed_tax_ids, source))
    assert tax_ids[0] == (1, "7654321-K", "7,654,321-K", "07,654,321")
    assert collect_sorted_rows(
        ask(directory.signup_cohorts, source, as_of=date(2030, 1, 1))
    ) == [
        (None, 1, None, None),
        (date(2024, 1, 1), 2, 2024, 6),
        (date(2025, 1, 1), 1, 2025, 5),
    ]


def test_adviser_workload_counts_distinct_engagements(extracts):
    rows = make_records("id_asesoria id_emp", (1, 7), (1, 7), (2, 7), (1, 8), (3, None))
    assert collect_sorted_rows(
        ask(companies.adviser_workload, extracts(asesoria=rows))
    ) == [(7, 2), (8, 1)]


@pytest.fixture
def bank(extracts):
    return extracts(
        cliente=customers("numrun celular", (11, 555), (12, None), (13, None)),
        credito_cliente=make_records(
            "nro_solic_credito nro_cliente cod_credito fecha_solic_cred monto_solicitado",
            (1, 1, 1, "2024-01-01", 1_000_000),
            (2, 1, 1, "2024-12-31", 10_000_000),
            (3, 2, 3, "2025-01-01", "999999.99"),
            (4, None, 9, "2025-01-31", "10000000.01"),
            (5, 2, None, None, None),
        ),
        cuota_credito=make_records(
            "nro_solic_credito nro_cuota fecha_venc_cuota saldo_por_pagar",
            *[
                (1, 3, "2025-11-15", 10),
                (1, 2, "2025-11-15", 20),
                (1, 1, "2025-12-14", 1),
            ]
            * 2,
            *[
                (1, 4, "2025-01-01", 0),
                (1, 5, "2025-01-01", None),
                (2, 1, "2025-12-15", 400),
            ],
            *[(2, 2, None, -5), (77, 1, "2025-11-14", 7)],
            valor_cuota=100,
        ),
        tarjeta_cliente=make_records("nro_tarjeta numrun", (5, 11), (6, 11), (7, None)),
        transaccion_tarjeta=[
            *[
                make_transaction(1, 30),
                make_transaction(1, -4, None, "2025-12-31", card=6),
            ]
            * 2,
            *[make_transaction(2, None), make_transaction(3, 9, day="2024-12-31")],
        ],
    )


def test_customer_position_has_no_join_fanout(bank):
    assert collect_sorted_rows(ask(position.customer_position, bank)) == [
        (1, 2, 11_000_000, 426, 2, 3, 26, date(2025, 12, 31)),
        (2, 2, Decimal("999999.99"), 0, 0, 0, 0, None),
        (3, 0, 0, 0, 0, 0, 0, None),
    ]
    assert collect_sorted_rows(ask(position.customer_position, bank, year=2024))[0][
        5:7
    ] == (1, 9)


def test_arrears_and_schedule_totals(bank):
    assert collect_sorted_rows(ask(arrears.credit_arrears, bank)) == [
        (1, 1, 555, 3, 31, 2, 30),
        (77, None, None, 1, 7, 1, 31),
    ]
    next_day_df = ask(arrears.credit_arrears, bank, as_of=date(2025, 12, 16))
    assert collect_sorted_rows(next_day_df)[1] == (2, 1, 555, 1, 400, 1, 1)
    assert collect_sorted_rows(ask(arrears.arrears_ageing, bank)) == [
        ("1-30", 1, 3, 31),
        ("31-60", 1, 1, 7),
    ]
    assert collect_sorted_rows(ask(schedule.schedule_totals, bank)) == [
        (8, 800, 0, 433)
    ]
    final_installments_df = ask(schedule.final_installments, bank)
    assert collect_sorted_rows(
        final_installments_df, "nro_solic_credito", "nro_cuota"
    ) == [(1, 5), (2, 2), (77, 1)]


def test_loan_portfolio_reports(bank):
    def get_loan_ids(query, **parameters):
        return [row[0] for row in collect_sorted_rows(ask(query, bank, **parameters))]

    assert get_loan_ids(portfolio.loan_register) == [1, 2, 3, 4, 5]
    assert (
        get_loan_ids(portfolio.loans_by_amount)
        == get_loan_ids(portfolio.last_year_loans)
        == [1, 2]
    )
    assert get_loan_ids(portfolio.loans_by_amount, low=0, high=1_000_000) == [1, 3]
    loan_types = collect_column(
        ask(portfolio.loan_kinds, bank), "loan_kind", by="nro_solic_credito"
    )
    assert loan_types == ["Hipotecario", "Hipotecario", "Automotriz", "Otro", "Otro"]
    assert collect_rows(ask(portfolio.monthly_loan_requests, bank)) == [
        ("2024-01", 1, 1_000_000),
        ("2024-12", 1, 10_000_000),
        ("2025-01", 2, 11_000_000),
        (None, 1, 0),
    ]
    assert collect_sorted_rows(ask(deferrals.deferral_options, bank))[2:] == [
        (2, 1, 1, 0),
        (2, 1, 2, Decimal("0.005")),
        (3, 3, 1, Decimal("0.02")),
    ]


def test_customers_with_and_without_loans(bank):
    latest_dates = collect_column(
        ask(portfolio.mortgage_uptake, bank), "latest_mortgage", by="nro_cliente"
    )
    assert latest_dates == [date(2024, 12, 31), None, None]
    assert collect_sorted_rows(ask(portfolio.borrowers_without_card, bank)) == [
        (2, 12, None)
    ]
    assert collect_sorted_rows(ask(portfolio.credit_per_customer, bank))[::2] == [
        (1, 2, 11_000_000),
        (3, 0, 0),
    ]
    assert collect_sorted_rows(ask(deferrals.repeat_borrowers, bank)) == [(1, 2)]


def test_credit_freeze_caps_limit_at_balance_without_raising_or_granting_credit(
    extracts,
):
    accounts = [(100, 40), (100, 150), (None, 40), (100, None), (100, -5), (100, 40)]
    due_dates = ["2025-09-15"] * 5 + ["2025-09-16"]
    source = extracts(
        cliente=customers("credito saldo", *accounts, estado="A"),
        credito_cliente=make_records(
            "nro_solic_credito nro_cliente", *zip(range(1, 7), range(1, 7))
        ),
        cuota_credito=make_records(
            "nro_solic_credito fecha_venc_cuota",
            *enumerate(due_dates, 1),
            saldo_por_pagar=1,
        ),
    )
    assert [
        row[1:3] for row in collect_sorted_rows(ask(arrears.credit_freeze, source))
    ] == [
        *[("B", 40), ("B", 100), ("B", None), ("B", 0), ("B", 0)],
        ("A", 100),
    ]


def test_card_limits_ordered_by_cardholder_age(extracts):
    source = extracts(
        catalogo=catalog(cod_tipo_cliente={1: "Jubilados"}),
        cliente=customers(
            "numrun fecha_nacimiento cod_tipo_cliente",
            *[(11, None, 1), (12, "2000-12-15", 9), (13, "2000-12-16", 1)],
        ),
        tarjeta_cliente=make_records(
            "nro_tarjeta numrun cupo_disponible_compra cupo_anio_pasado",
            *[(1, 11, None, 5), (2, 12, "-1199.5", 0)],
            *[(3, 13, 1_234_567, 7), (1234005678, 14, 1, 1)],
        ),
    )
    assert collect_rows(ask(usage.credit_limit_listing, source)) == [
        (3, "13-", 24, "$1,234,567", "Jubilados", "$7"),
        (2, "12-", 25, "-$1,200", None, "$0"),
        (1, "11-", None, None, "Jubilados", "$5"),
    ]
    next_day_df = ask(usage.credit_limit_listing, source, as_of=date(2025, 12, 16))
    assert collect_column(next_day_df, "age") == [25, 25, None]
    assert collect_sorted_rows(ask(usage.card_limit_changes, source))[::2] == [
        (1, None, 5, None, "CLP"),
        (3, 1_234_567, 7, 1_234_560, "CLP"),
    ]
    assert collect_sorted_rows(ask(usage.masked_cards, source))[-1] == (
        1234005678,
        "1234 **** 5678",
    )


def test_late_arriving_transactions_and_interest_markup(extracts):
    rows = [
        make_transaction(1, 20_000, day="2025-03-01")
        | {"fecha_registro": "2025-03-31 23:59"},
        make_transaction(2, 10, day="2025-03-31")
        | {"fecha_registro": "2025-04-01 00:00"},
        make_transaction(3, 10, ADVANCE, "2025-05-01")
        | {"fecha_registro": "2025-04-30 10:00"},
        make_transaction(4, 100, ADVANCE, None) | {"monto_total_transaccion": 200},
        make_transaction(5, 0, ADVANCE, None),
    ]
    source = extracts(**CARD_TABLES, transaccion_tarjeta=rows * 2)
    assert collect_sorted_rows(ask(points.late_rows_restatement, source)) == [
        ("032025", 1, 300, 1, 250, 550),
        ("052025", 1, 250, 0, 0, 250),
    ]
    assert ask(points.late_rows_restatement, source, year=2024).isEmpty()
    balances_df = ask(points.points_running_balance, source)
    assert collect_column(balances_df, "balance", by="nro_transaccion") == [
        300,
        550,
        800,
    ]
    assert collect_sorted_rows(ask(usage.recording_delays, source)) == [
        (-1, 1),
        (1, 1),
        (30, 1),
    ]
    assert collect_sorted_rows(ask(usage.interest_markup, source)) == [
        (TRANSACTION_TYPE_NAMES[ADVANCE], 2, 1.5),
        (TRANSACTION_TYPE_NAMES[PURCHASE], 2, 1),
    ]

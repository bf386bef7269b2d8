"""Tests for statements, registers and reconciliations against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

from cuadra.plans.cards.levy import levy_by_rate
from cuadra.plans.cards.usage import largest_transactions
from cuadra.plans.clinic.visits import visit_register
from cuadra.plans.closing.overview import stored_customer_figures
from cuadra.plans.customers.directory import linked_customer_groups
from cuadra.plans.lending.schedule import installment_statement
from cuadra.plans.quality.counts import reconcile_counts
from cuadra.plans.retail.revisions import sale_lines
from cuadra.plans.retail.sales import sale_buyers
from cuadra.plans.workforce.supervisors import (
    supervisor_chains,
    supervisor_payroll_rollup,
)
from tests.building import (
    ask,
    catalog,
    collect_rows,
    make_numbered_rows,
    make_records,
    collect_sorted_rows,
)
from tests.samples import (
    ADVANCE,
    CARD_TABLES,
    PAYMENT,
    bracket,
    make_sale,
    make_transaction,
    make_visit,
)

SPECIALTIES = catalog(esp_id={100: "Medicina General"})
ORG_CHART = make_records(
    "id_emp id_supervisor sueldo_base",
    (1, None, 900),
    (2, 1, "100.50"),
    (3, 1, None),
    (4, 2, "100.50"),
    (5, 404, 70),
    (6, 5, None),
    (7, 7, 1),
    (8, 9, 1),
    (9, 8, 1),
    (10, 9, 1),
)


def paid(visit_id, due_date, payment_date, **overrides):
    return make_visit(
        visit_id, fecha_venc_pago=due_date, fecha_pago=payment_date, **overrides
    )


def test_installment_statement_deduplicates_sorts_and_adds_loan_totals(extracts):
    underpaid = (7, 2, "2025-01-31", "100.50", "2025-02-03", 60, "40.50", 3)
    installments = make_records(
        """nro_solic_credito nro_cuota fecha_venc_cuota valor_cuota
        fecha_pago_cuota monto_pagado saldo_por_pagar cod_forma_pago""",
        (7, 10, "2024-12-30", 200, None, None, 200, None),
        underpaid,
        (3, 1, None, None, None, None, None, 0),
        underpaid,
    )
    half = Decimal("0.5")
    totals = (Decimal("300.50"), 60, Decimal("240.50"))
    assert collect_rows(
        ask(installment_statement, extracts(cuota_credito=installments))
    ) == [
        (3, 1, None, 0, "PENDIENTE", 0, 0, "0", 0, 0, 0),
        (7, 2, "31/01/2025", 100 + half, "03/02/2025", 60, 40 + half, "3", *totals),
        (7, 10, "30/12/2024", 200, "PENDIENTE", 0, 200, "-", *totals),
    ]


def test_largest_transactions_deduplicates_and_breaks_ties_by_card_and_number(extracts):
    rows = [
        make_transaction(9, 50, card=4),
        make_transaction(2, 50),
        make_transaction(1, 50, day=None),
    ]
    rows += [make_transaction(3, 70)] * 2 + [
        make_transaction(4, None),
        make_transaction(5, -1),
    ]
    source = extracts(transaccion_tarjeta=rows)
    day = date(2025, 3, 10)
    largest = [
        (1, 5, 3, day, 70),
        (2, 4, 9, day, 50),
        (3, 5, 1, None, 50),
        (4, 5, 2, day, 50),
    ]

    assert collect_rows(ask(largest_transactions, source)) == [
        *largest,
        (5, 5, 5, day, -1),
    ]
    assert collect_rows(ask(largest_transactions, source, count=3)) == largest[:3]
    over_limit_source = extracts(
        transaccion_tarjeta=[make_transaction(n, n) for n in range(11)]
    )
    assert collect_rows(
        ask(largest_transactions, over_limit_source), "row_no", "nro_transaccion"
    )[-1] == (10, 1)


def test_job_is_complete_only_with_nonempty_input_and_no_missing_rows(extracts):
    matched = [make_transaction(1, 5, day="2025-01-01")] * 2 + [
        make_transaction(2, None, day="2025-12-31")
    ]
    unmatched = [make_transaction(3, 5, card=404), make_transaction(4, 5, kind=None)]
    out_of_period = [
        make_transaction(5, 5, day="2024-12-31"),
        make_transaction(6, 5, day=None),
    ]
    late_payments = [paid(1, "2023-12-31", "2024-01-01")] * 2 + [
        paid(2, "2024-12-30", "2024-12-31")
    ]
    excluded_payments = [
        paid(3, "2024-05-01", "2024-05-01"),
        paid(4, "2024-12-31", "2025-01-01"),
    ]
    source = extracts(
        **CARD_TABLES | {"catalogo": CARD_TABLES["catalogo"] + SPECIALTIES},
        transaccion_tarjeta=matched + unmatched + out_of_period,
        atencion=[*late_payments, *excluded_payments, paid(5, None, "2024-05-01")],
    )
    assert collect_sorted_rows(ask(reconcile_counts, source)) == [
        ("card_points_detail", 4, 2, 2, False),
        ("employee_logins", 0, 0, 0, False),
        ("late_payment_fines", 2, 2, 0, True),
    ]


def test_visit_register_requires_known_patient_district_and_specialty(extracts):
    patients = [
        (2, 11, "Eva", 1),
        (1, 11, "Ana", 1),
        (3, 12, "Luz", None),
        (4, 13, None, 1),
    ]
    visits = [
        make_visit(1),
        make_visit(1),
        make_visit(2, pac_run=12),
        make_visit(3, pac_run=None),
    ]
    visits += [
        make_visit(4, esp_id=101),
        make_visit(5, pac_run=404),
        make_visit(6, pac_run=13),
    ]
    source = extracts(
        cliente=make_records(
            "nro_cliente numrun pnombre codcomuna",
            *patients,
            appaterno="Soto",
            apmaterno="Paz",
        ),
        catalogo=SPECIALTIES + catalog(codcomuna={1: "Centro", 101: "Norte"}),
        atencion=visits,
    )
    visited_at = datetime(2024, 5, 1, 9, 30, 0, 1)
    assert collect_sorted_rows(ask(visit_register, source)) == [
        (1, visited_at, "Ana Soto", "Centro", "Medicina General"),
        (6, visited_at, " Soto", "Centro", "Medicina General"),
    ]


def test_advances_are_grouped_by_bracket_or_fallback_rate(extracts):
    amounts = [100, 150, 1000, "99.99", "1000.01", 900_000, 500, None]
    rows = [make_transaction(n, amount, ADVANCE) for n, amount in enumerate(amounts)]
    rows += [
        rows[0],
        make_transaction(20, 100),
        make_transaction(21, 100, ADVANCE, day="2024-12-31"),
    ]
    catalog_entries = [*CARD_TABLES["catalogo"], bracket(3, 500, 500, 2)]
    assert collect_sorted_rows(
        ask(levy_by_rate, extracts(catalogo=catalog_entries, transaccion_tarjeta=rows))
    ) == [
        (None, 1, 500, 500, 0),
        (1, 3, 100, 1000, 1 + 2 + 10),
        (5, 3, Decimal("99.99"), 900_000, 5 + 50 + 45_000),
    ]


def test_buyer_is_resolved_only_when_tax_id_matches_one_customer(extracts):
    customers = make_records(
        "nro_cliente numrun dvrun", (1, 11, "K"), (2, 12, "3"), (3, 12, "3")
    )
    tax_ids = {1: "11-K", 2: "12-3", 3: "11-k", 4: "", 5: None}
    sales = [make_sale(folio, 2, 5, rutcliente=rut) for folio, rut in tax_ids.items()]
    sales += [sales[0], make_sale(5, 1, 5, rutcliente="11-K")]
    assert collect_sorted_rows(
        ask(sale_buyers, extracts(cliente=customers, venta=sales))
    ) == [
        (1, "11-K", 1, "FOUND", 1),
        (2, "12-3", 2, "AMBIGUOUS", None),
        (3, "11-k", 0, "NOT_FOUND", None),
    ]


def test_sale_lines_use_latest_revision_and_preserve_positions(extracts):
    line = {"codproducto": "A", "cantidad": 2, "precio_unitario": 5, "subtotal": 10}
    latest = make_sale(1, 2, 20, detalle=[line, None, line])
    sales = [
        latest,
        latest,
        make_sale(1, 1, 5, detalle=[line] * 4),
        make_sale(2, 1, 5, detalle=[line]),
    ]
    sales += [make_sale(2, 2, 0, detalle=[]), make_sale(3, 1, 0)]
    assert collect_sorted_rows(ask(sale_lines, extracts(venta=sales))) == [
        (1, 1, "A", 2, 5, 10),
        (1, 2, None, None, None, None),
        (1, 3, "A", 2, 5, 10),
    ]


def test_stored_figures_are_not_double_counted_for_shared_tax_id(extracts):
    customers = (1, 11, "a"), (2, 11, "b"), (3, 12, "c"), (4, 13, "d")
    source = extracts(
        catalogo=CARD_TABLES["catalogo"]
        + SPECIALTIES
        + catalog(cod_tipo_cliente={1: "Jubilados"}),
        cliente=make_records(
            "nro_cliente numrun pnombre", *customers, cod_tipo_cliente=1
        ),
        tarjeta_cliente=CARD_TABLES["tarjeta_cliente"],
        transaccion_tarjeta=[
            make_transaction(1, 20_000),
            make_transaction(2, 5),
            make_transaction(3, 5, PAYMENT),
        ],
        atencion=[paid(1, "2024-05-01", "2024-05-02")] * 2
        + [paid(2, "2024-05-01", "2024-05-03")],
        credito_cliente=make_numbered_rows(
            "nro_solic_credito", {}, {}, nro_cliente=1, monto_solicitado=500
        ),
        solicitud_cliente=make_records(
            "id_solicitud nombre", (1, "A   "), (2, "C   "), tipo="PREMIO"
        ),
    )
    assert collect_sorted_rows(ask(stored_customer_figures, source)) == [
        (1, 30, 2, 3 * 1100, 3, 300 + 250),
        (2, None, 2, 3 * 1100, 3, 300 + 250),
        (3, 0, 0, 0, 0, 0),
    ]


def test_supervisor_chains_are_classified_as_rooted_broken_or_cyclic(extracts):
    assert collect_sorted_rows(
        ask(supervisor_chains, extracts(empleado=ORG_CHART))
    ) == [
        (1, "ROOTED", 1, 0),
        (2, "ROOTED", 1, 1),
        (3, "ROOTED", 1, 1),
        (4, "ROOTED", 1, 2),
        (5, "BROKEN", 5, 0),
        (6, "BROKEN", 5, 1),
        *((employee_id, "CYCLE", None, None) for employee_id in (7, 8, 9, 10)),
    ]


def test_payroll_rollup_includes_indirect_reports_and_excludes_cycles(extracts):
    assert collect_sorted_rows(
        ask(supervisor_payroll_rollup, extracts(empleado=ORG_CHART))
    ) == [
        (1, 2, 3, 2, 201),
        (2, 1, 1, 1, Decimal("100.50")),
        (5, 1, 1, 1, 0),
    ]


def test_customers_are_linked_by_email_or_mobile_ignoring_placeholders(extracts):
    customers = make_records(
        "nro_cliente mail celular",
        (5, "a@b.cl", None),
        (3, " A@B.CL ", 9),
        (4, None, 9),
        (6, "\ta@b.cl", None),
        (7, "sin correo", None),
        (8, "sin correo", None),
        (9, "@", 1),
        (10, "@", 1),
        (11, "", None),
        (12, "", None),
    )
    groups = collect_sorted_rows(
        ask(linked_customer_groups, extracts(cliente=customers))
    )
    assert groups == [(3, 3, 3), (4, 3, 3), (5, 3, 3), (9, 9, 2), (10, 9, 2)]

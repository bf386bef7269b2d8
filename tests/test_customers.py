"""Tests for credit classes, company tiers and stored engagements."""

from cuadra.plans.customers import companies, credit
from tests.building import ask, make_numbered_rows, collect_sorted_rows, collect_column


def test_credit_class_and_risk_boundaries(extracts):
    expected = {
        49: ("Bueno: Dif 51", "DENTRO DE LÍMITES"),
        50: ("Regular: Saldo 50", "DENTRO DE LÍMITES"),
        80: ("Regular: Saldo 80", "DENTRO DE LÍMITES"),
        90: ("Crítico: 90% usado", "DENTRO DE LÍMITES"),
        100: ("Crítico: 100% usado", "ALTO RIESGO"),
        101: ("Crítico: 101% usado", "SOBREPASA LÍMITE"),
        None: ("Crítico: % usado", "DENTRO DE LÍMITES"),
    }
    balances = [{"saldo": balance} for balance in expected]
    source = extracts(
        cliente=make_numbered_rows("nro_cliente", *balances, credito=100, estado="A")
    )
    profiles = ask(credit.customer_credit_profile, source).collect()
    assert {row.saldo: (row.credit_class, row.risk) for row in profiles} == expected


def test_income_between_brackets_defaults_to_last_bracket(extracts):
    incomes = [
        {"renta": income} for income in (399_999, "399999.50", 400_000, "500000.01")
    ]
    source = extracts(cliente=make_numbered_rows("nro_cliente", *incomes, celular=5))
    brackets = collect_column(
        ask(credit.income_brackets, source), "bracket", by="nro_cliente"
    )
    assert brackets == ["TRAMO 3", "TRAMO 4", "TRAMO 2", "TRAMO 1"]


def engagement(engagement_id, company_id, status="TERMINADA"):
    end_date = "2024-06-01"
    return {
        "id_asesoria": engagement_id,
        "id_empresa": company_id,
        "estado": status,
        "fecha_termino": end_date,
    }


def test_company_tiers_are_queryable_through_view_synonym(spark, extracts):
    counts = [0, 35, 36, 60, 61]
    company = {
        "empresa": {"fecha_inicio_actividades": "2010-01-01", "iva_declarado": 100}
    }
    engagements = [
        engagement(n, company_id)
        for company_id, count in enumerate(counts, 1)
        for n in range(count)
    ]
    source = extracts(
        cliente=make_numbered_rows("nro_cliente", *[company] * 5),
        asesoria=engagements * 2,
    )
    ask(companies.advised_companies, extracts())
    ask(companies.advised_companies, source)
    assert collect_sorted_rows(
        spark.sql("SELECT engagements, vat_refund, tier FROM empresas_asesoradas")
    ) == [
        (0, 0, "CLIENTE POCO CONCURRIDO"),
        (35, 3, "CLIENTE POCO CONCURRIDO"),
        (36, 3, "CLIENTE"),
        (60, 5, "CLIENTE"),
        (61, 5, "CLIENTE PREMIUM"),
    ]


def test_find_engagements_filters_by_year_status_and_company(extracts, target):
    rows = [
        engagement(1, 7),
        engagement(2, 8),
        engagement(3, 7, "Terminada"),
        engagement(4, 7, ""),
    ]
    for _ in range(2):
        companies.store_engagements(extracts(asesoria=rows), target)
    matched_df = companies.find_engagements(
        target, end_year=2024, estado="TERMINADA", id_empresa=7
    )
    assert collect_column(matched_df, "id_asesoria") == [1]
    assert collect_column(
        companies.find_engagements(target, estado=None), "id_asesoria"
    ) == [4]

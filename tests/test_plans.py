"""Physical plan tests for predicate pushdown, column pruning and large-table shuffle counts."""

import re

import pytest

from cuadra import Extracts
from cuadra.plans.cards.levy import compute_levies_for_year
from cuadra.plans.cards.points import DETAIL_COLUMNS, compute_points_for_year
from cuadra.plans.clinic.fines import compute_fines_for_year
from cuadra.plans.lending.schedule import installment_statement
from cuadra.plans.retail.sales import monthly_sales, sale_line_reconciliation
from cuadra.plans.workforce.payroll import compute_pay_per_contract
from tests.building import ask


@pytest.fixture
def source(spark, data_root, large_tables, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return Extracts(spark, data_root / "sf0.01")


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_table_scans(df, table_name):
    scans = [
        line
        for line in get_physical_plan(df).splitlines()
        if f"/{table_name}.parquet" in line
    ]
    assert scans
    return scans


def get_shuffle_partitionings(df):
    return re.findall(r"Exchange \w+partitioning\((.*)\)", get_physical_plan(df))


def test_year_filter_is_pushed_down_to_single_transaction_scan(source):
    points = compute_points_for_year(source, 2025).select(*DETAIL_COLUMNS)
    for df in (points, compute_levies_for_year(source, 2025)):
        (scan,) = get_table_scans(df, "transaccion_tarjeta")
        assert "GreaterThanOrEqual(fecha_transaccion,2025-01-01)" in scan
        assert "LessThan(fecha_transaccion,2026-01-01)" in scan
        assert "fecha_registro" not in scan


def test_transactions_are_shuffled_once_on_salted_card_key(source):
    card_shuffles = [
        keys
        for keys in get_shuffle_partitionings(compute_points_for_year(source, 2025))
        if "nro_tarjeta" in keys
    ]
    transaction_keys, cardholder_keys = card_shuffles
    assert "_salt" in transaction_keys and "_salt" in cardholder_keys


def test_installment_statement_sorts_and_aggregates_in_one_shuffle(source):
    assert len(get_shuffle_partitionings(ask(installment_statement, source))) == 1


def test_unused_text_and_array_columns_are_pruned(source):
    for df, table_name, column in [
        (compute_fines_for_year(source, 2024), "atencion", "diagnostico"),
        (ask(monthly_sales, source), "venta", "detalle"),
        (ask(sale_line_reconciliation, source), "venta", "codproducto"),
    ]:
        assert not any(column in scan for scan in get_table_scans(df, table_name))


def test_catalog_name_lookup_does_not_shuffle(source):
    assert not get_shuffle_partitionings(
        compute_pay_per_contract(source.table("empleado"), source.catalog)
    )

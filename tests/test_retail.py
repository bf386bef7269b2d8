"""Tests for sale revisions, stock rules and the shop load."""

from datetime import date
from decimal import Decimal

from cuadra.plans.retail import revisions, sales, stock
from cuadra.plans.retail.load import load_shop
from tests.building import (
    ask,
    catalog,
    make_numbered_rows,
    collect_sorted_rows,
    collect_column,
)
from tests.samples import make_sale


def test_upsert_replaces_rows_with_newer_revisions_and_is_idempotent(extracts, target):
    revisions.upsert_sales(
        extracts(venta=[make_sale(1, 1, 10), make_sale(2, 2, 20), make_sale(3, 1, 30)]),
        target,
    )
    batch = extracts(
        venta=[
            make_sale(1, 3, None),
            make_sale(1, 2, 11),
            make_sale(2, 1, 99),
            make_sale(4, 1, 40),
        ]
    )
    expected_sales = [(1, 3, None), (2, 2, 20), (3, 1, 30), (4, 1, 40)]
    for expected_changes in ([(1, "REPLACED"), (4, "INSERTED")], []):
        revisions.upsert_sales(batch, target)
        assert (
            collect_sorted_rows(target.read("sales"), "folio", "revision", "total")
            == expected_sales
        )
        assert (
            collect_sorted_rows(target.read("sale_changes"), "folio", "action")
            == expected_changes
        )
    assert target.read("sales").columns == batch.table("venta").columns


def test_upsert_rewrites_only_changed_partitions(extracts, target):
    def upsert_and_list_files(*rows):
        revisions.upsert_sales(extracts(venta=list(rows)), target, keys_per_range=2)
        return set(target.read("sales").inputFiles())

    initial_files = upsert_and_list_files(
        make_sale(1, 1, 10),
        make_sale(2, 1, 20),
        make_sale(15, 1, 30),
        make_sale(25, 1, 40),
    )
    assert (
        upsert_and_list_files(make_sale(1, 1, 10), make_sale(15, 0, 99))
        == initial_files
    )
    rewritten_files = initial_files - upsert_and_list_files(
        make_sale(2, 2, 21), make_sale(15, 1, 30)
    )
    assert {file.split("/")[-2] for file in rewritten_files} == {"table_part=1"}
    assert collect_column(target.read("sales"), "total", by="folio") == [10, 21, 30, 40]


def test_upsert_partitions_previously_unpartitioned_table(extracts, target):
    with target.release() as release:
        release.replace(
            "sales",
            extracts(venta=[make_sale(1, 1, 10), make_sale(15, 1, 30)]).table("venta"),
        )
    revisions.upsert_sales(
        extracts(venta=[make_sale(1, 2, 11)]), target, keys_per_range=1
    )
    assert len(target.current().folders("sales")) == 2
    assert collect_column(target.read("sales"), "total", by="folio") == [11, 30]


def test_surrogate_keys_continue_from_max_key_including_superseded_revisions(extracts):
    rows = [
        make_sale(1, 1, 0, id_venta=900),
        make_sale(1, 2, 0),
        make_sale(2, 1, 0, id_venta=7),
        make_sale(3, 1, 0),
    ]
    keys = ask(revisions.sale_keys, extracts(venta=rows))
    assert collect_sorted_rows(keys) == [(1, 903, True), (2, 7, False), (3, 906, True)]
    initial_keys = ask(
        revisions.sale_keys, extracts(venta=rows[1::2]), first=10, step=5
    )
    assert collect_column(initial_keys, "id_venta", by="folio") == [10, 15]


def test_monthly_sales_excludes_sale_revised_out_of_date_range(extracts):
    redated = [make_sale(1, 1, 500), make_sale(1, 2, 500, day="2026-03-01")]
    in_period = [
        make_sale(2, 1, "0.01"),
        make_sale(3, 1, 0),
        make_sale(4, 1, None),
        make_sale(5, 1, None, day="2026-01-31"),
    ]
    report = ask(
        sales.monthly_sales,
        extracts(venta=redated + in_period),
        last_day=date(2026, 1, 31),
    )
    cent = Decimal("0.01")
    assert list(map(tuple, report.collect())) == [
        ("09/2025", 3, cent, cent, cent, 0),
        ("01/2026", 1, None, None, None, None),
    ]


def test_commissions_for_selected_sellers(extracts):
    source = extracts(
        catalogo=catalog(codpago={1: "Efectivo"}),
        empleado=make_numbered_rows("id_emp", {}, {}, vendedor={"comision": "0.125"}),
        venta=[make_sale(n, 1, "-0.20", id_emp=n, codpago=1) for n in (1, 2)],
    )
    commissions = ask(sales.sales_commissions, source, sellers=[2])
    assert collect_sorted_rows(commissions, "id_emp", "commission") == [
        (2, Decimal("-0.03"))
    ]


def test_stock_alerts_and_prices_at_boundary_values(extracts):
    expected = {
        None: (" Sin datos de stock", 100),
        0: ("STOCK AGOTADO", 110),
        20: (" ¡ALERTA stock muy bajo!", 100),
        40: ("Reabastecer pronto", 100),
        60: ("Reabastecer pronto", 100),
        80: ("Stock adecuado", 100),
        100: ("Stock adecuado", 90),
        101: ("Stock óptimo", 85),
    }
    product = {"nombre_producto": "zapato", "procedencia": "i", "precio_unitario": 100}
    levels = [{"stock_actual": level} for level in [*expected, -1]]
    source = extracts(
        producto=make_numbered_rows(
            "id_producto", *levels, valorcompradolar=0, **product
        )
    )
    valuations = ask(stock.product_stock_valuation, source).collect()[::-1]
    assert {
        row.stock_actual: (row.stock_alert, row.final_price) for row in valuations
    } == expected
    assert {row.margin_pct for row in valuations} == {None}


def test_load_shop_assigns_keys_only_to_accepted_sales_and_is_idempotent(
    extracts, target
):
    lines = [{"cantidad": 1}, {"cantidad": 0, "codproducto": "P9"}]
    source = extracts(
        venta=[
            make_sale(1, 1, 10, detalle=lines),
            make_sale(2, 1, 10, id_emp=404, detalle=lines[:1]),
            make_sale(3, 1, 10),
        ]
    )
    for _ in range(2):
        load_shop(source, target)
        assert collect_sorted_rows(target.read("venta"), "folio", "id_venta") == [
            (1, 5050),
            (3, 5053),
        ]
    assert collect_sorted_rows(
        target.read("venta_rejected"), "id_venta", "reasons"
    ) == [(None, "id_emp_in_vendedor")]
    assert collect_sorted_rows(
        target.read("detalle_venta_rejected"), "folio", "line_no", "reasons"
    ) == [
        (1, 2, "codproducto_in_producto,positive_quantity"),
        (2, 1, "folio_in_venta"),
    ]

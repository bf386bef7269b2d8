"""Tests for product, stock and sales reports against hand-computed results."""

from datetime import date
from decimal import Decimal

from cuadra.plans.retail import products, sales, stock
from tests.building import (
    ask,
    catalog,
    collect_rows,
    make_numbered_rows,
    make_records,
    collect_sorted_rows,
    table,
    collect_column,
)
from tests.samples import make_sale

CATALOG_ENTRIES = catalog(
    id_marca={1: "Sol"},
    id_categoria={1: "Lácteos y huevos", 2: "lácteos"},
    id_region={
        1: "Región del Cierzal",
        2: "Región de Altavela",
        3: "Region de Altavela",
    },
)


def make_products(columns, *rows, **common_fields):
    return make_numbered_rows(
        "id_producto", *make_records(columns, *rows), **common_fields
    )


def test_product_search(extracts):
    source = extracts(
        catalogo=CATALOG_ENTRIES,
        producto=make_products(
            "nombre_producto stock_actual id_marca",
            *[("Aguacate", -1, 1), ("Leche con Jugo", 5, 1), ("Jugo", None, 1)],
            *[("LECHE", 9, 1), (None, 9, 1), ("Leche", 9, 2)],
            id_categoria=2,
        ),
    )
    assert collect_column(ask(products.product_search, source), "id_producto") == [
        3,
        2,
        1,
    ]
    custom_result = ask(products.product_search, source, keywords=["ECH"])
    assert collect_rows(custom_result) == [(4, "LECHE", "Sol", "lácteos", None, 9)]


def test_product_price_segments(extracts):
    prices = ["399.99", 400, "999.99", 1000, 1500, "1500.01", 2000, "2000.01", None]
    rows = [*((price, 1) for price in prices), (500, 2)]
    source = extracts(
        catalogo=CATALOG_ENTRIES,
        producto=make_products("precio_unitario id_categoria", *rows, id_marca=1),
    )
    default_segments = collect_rows(
        ask(products.product_price_segments, source), "id_producto", "segment"
    )
    assert default_segments == [
        (5, "MEDIO"),
        (4, "MEDIO"),
        (3, "ECONÓMICO"),
        (2, "ECONÓMICO"),
    ]
    high_price_df = ask(
        products.product_price_segments,
        source,
        category_word="huevo",
        low=2000,
        high=9000,
    )
    assert collect_rows(high_price_df, "id_producto", "segment") == [
        (8, "PREMIUM"),
        (7, "MEDIO"),
    ]


def test_sourcing_and_suppliers_by_region(extracts):
    source = extracts(
        catalogo=CATALOG_ENTRIES,
        cliente=make_records(
            "nro_cliente id_region empresa",
            *[(1, 1, {"nombre": "Alfa"}), (2, 2, None), (3, 3, None)],
            *[(4, 2, {"nombre": "Zeta"}), (5, 1, {"nombre": "Sin productos"})],
            mail="",
        ),
        producto=make_products(
            "nombre_producto precio_unitario stock_actual id_proveedor",
            *[("Leche", 1000, 11, 1), ("Yogurt", 400, 11, 2), ("Leche", 500, 10, 1)],
            *[
                ("Leche", "399.99", 11, 1),
                ("Leche", "1000.01", 11, 1),
                ("leche", 500, 11, 4),
            ],
            *[("Leche", 500, 5, 3), ("Leche", 500, None, 1), ("Leche", 500, 11, None)],
        ),
    )
    assert collect_rows(ask(products.product_sourcing_search, source)) == [
        (2, "Yogurt", None, "Región de Altavela", 400, 11),
        (1, "Leche", "Alfa", "Región del Cierzal", 1000, 11),
    ]
    custom_result = ask(
        products.product_sourcing_search, source, stock_above=4, regions=[3]
    )
    assert collect_column(custom_result, "id_producto") == [7]
    assert collect_column(ask(products.suppliers_by_region, source), "nro_cliente") == [
        4,
        2,
        1,
    ]
    custom_result = ask(
        products.suppliers_by_region, source, regions=["Region de Altavela"]
    )
    assert collect_rows(custom_result) == [(3, None, "Region de Altavela", None, "")]
    assert collect_sorted_rows(ask(products.product_suppliers, source))[-2:] == [
        (8, 1, "Alfa", "Región del Cierzal"),
        (9, None, None, None),
    ]


def test_critical_stock_and_cover(extracts):
    levels = [
        (9, 4),
        (8, 4),
        (7, 4),
        (6, 4),
        (5, 4),
        (4, 4),
        (-1, 0),
        (None, 4),
        (1, None),
    ]
    source = extracts(producto=make_products("stock_actual stock_minimo", *levels))
    assert collect_rows(
        ask(stock.critical_stock, source), "stock_actual", "stock_status"
    ) == [
        *[(-1, "🟥 CRÍTICO"), (4, "🟥 CRÍTICO")],
        *[(5, "🟨 BAJO"), (6, "🟨 BAJO")],
        *[(7, "🟩 NORMAL"), (8, "🟩 NORMAL")],
    ]
    cover = collect_column(ask(stock.stock_cover, source), "cover", by="id_producto")
    assert cover == [2.25, 2, 1.75, 1.5, 1.25, 1, None, None, None]


def test_shelf_label_and_price_formatting(extracts):
    rows = [("P1", "Sal", "1234.5"), ("123456789", "x" * 25, -1), ("", None, None)]
    source = extracts(
        producto=make_products("codproducto nombre_producto precio_unitario", *rows)
    )
    assert collect_sorted_rows(ask(products.shelf_labels, source)) == [
        (1, "000000P1", "Sal" + "." * 21),
        (2, "12345678", "x" * 24),
        (3, None, None),
    ]
    assert collect_sorted_rows(ask(products.price_list, source).drop("cost")) == [
        (1, "$1,235", "$1.234,50"),
        (2, "-$1", "-$1,00"),
        (3, None, None),
    ]


def test_union_deliveries_fills_missing_stock_columns_and_preserves_nulls(spark):
    id_only_df = table(spark, "id_producto bigint", [(1,)])
    min_stock_df = table(
        spark, "id_producto bigint, stock_minimo bigint", [(2, None), (3, 3), (4, 2)]
    )
    combined = stock.union_deliveries([id_only_df, min_stock_df])
    assert collect_sorted_rows(
        combined, "id_producto", "stock_actual", "stock_minimo", "breaks_minimum"
    ) == [
        (1, 0, 0, True),
        (2, 0, None, False),
        (3, 0, 3, False),
        (4, 0, 2, True),
    ]


def test_stock_history_appends_one_snapshot_per_day(extracts, target):
    for day, level in [(1, 5), (2, 4), (2, 99)]:
        source = extracts(producto=make_products("stock_actual", (level,)))
        stock.record_stock(source, target, as_of=date(2025, 1, day))
    assert collect_column(
        target.read("stock_history"), "stock_actual", by="counted_on"
    ) == [5, 4]


def test_cashier_sales(extracts):
    tickets = [(1, 50_000, 1), (1, "0.01", 2), (1, None, 3), (1, 777, None)]
    tickets += [(2, 50_000, 1), (3, 90_000, 0), (4, 99_000, 1)]
    source = extracts(
        catalogo=catalog(
            id_categoria_emp={1: "Jefe-cajero", 2: "Jefe"}, codcomuna={1: "EL SOL"}
        ),
        empleado=make_records(
            "id_emp id_categoria_emp",
            (1, 1),
            (2, 1),
            (3, 1),
            (4, 2),
            pnombre="ANA",
            codcomuna=1,
        ),
        venta=make_numbered_rows(
            "folio", *make_records("id_emp total valor_comision", *tickets), revision=2
        )
        * 2
        + [make_sale(1, 1, 5, id_emp=2, valor_comision=1)],
    )
    assert collect_rows(ask(sales.cashier_sales, source)) == [
        (3, "Ana  ", "El Sol", 1, 90_000, 0),
        (1, "Ana  ", "El Sol", 3, Decimal("50000.01"), 6),
    ]
    assert collect_column(ask(sales.cashier_sales, source, min_total=0), "id_emp") == [
        3,
        1,
        2,
    ]


def test_invoice_bands_and_payment_methods(extracts):
    totals = [50_000, "50000.01", 100_000, 200_000, "200000.01", None]
    rows = [
        make_sale(n, 1, total, "2024-12-31", codpago=n)
        for n, total in enumerate(totals, 1)
    ]
    rows += [
        make_sale(7, 1, 50, "2024-01-01", rutcliente="1-9"),
        make_sale(8, 1, 1, "2025-01-01", codpago=2),
    ]
    source = extracts(venta=[*rows, make_sale(8, 2, 1, "2025-01-01", codpago=1)])
    invoices = collect_rows(ask(sales.invoice_classification, source))
    assert [row[4:6] for row in invoices[:6]] == [
        *[("MUY ALTO", "FORMA NO ESPECIFICADA")] * 2,
        *[("ALTO", "CHEQUE"), ("MEDIO", "TARJETA CREDITO")],
        *[("MEDIO", "TARJETA DEBITO"), ("BAJO", "EFECTIVO")],
    ]
    assert invoices[6:] == [
        (
            7,
            "00000001-9",
            50,
            "01/01/2024",
            "BAJO",
            "FORMA NO ESPECIFICADA",
            60,
            "2024-01",
        )
    ]
    assert collect_sorted_rows(ask(sales.sales_by_payment_method, source), "folio") == [
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(
        ask(sales.sales_by_payment_method, source, methods=[1]), "folio"
    ) == [(1,), (8,)]
    assert collect_sorted_rows(ask(sales.sale_payment_plans, source, parts=7))[-2] == (
        7,
        60,
        12,
        8,
    )


def test_sale_line_reconciliation_reports_discrepancies(extracts):
    lines = [{"subtotal": 4}, {"subtotal": 4}, {"subtotal": None}, None]
    source = extracts(
        venta=[
            make_sale(1, 1, 5, detalle=lines),
            make_sale(1, 2, 8, detalle=lines),
            *[make_sale(2, 1, "7.99", detalle=lines)] * 2,
            make_sale(3, 1, None, detalle=lines),
            make_sale(4, 1, None, detalle=None),
            make_sale(5, 1, 0, detalle=[]),
        ]
    )
    assert collect_sorted_rows(ask(sales.sale_line_reconciliation, source)) == [
        (2, Decimal("7.99"), 4, 8, Decimal("-0.01"), "MISMATCH"),
        (3, None, 4, 8, None, "NO_TOTAL"),
        (4, None, 0, 0, None, "NO_LINES"),
        (5, 0, 0, 0, 0, "NO_LINES"),
    ]


def test_corrections_restate_original_and_revised_months(extracts):
    redated = [
        make_sale(1, 1, 10, "2024-12-31"),
        make_sale(1, 3, 12, "2025-01-01"),
        make_sale(1, 2, 99),
    ]
    undated = [make_sale(2, 1, 5, "2025-01-31"), make_sale(2, 2, 5, None)]
    source = extracts(
        venta=[*redated, *undated, *[make_sale(3, 1, None, "2025-01-02")] * 2]
    )
    assert collect_rows(ask(sales.sales_restatement, source)) == [
        ("12/2024", 1, 10, 0, 0),
        ("01/2025", 2, 5, 2, 12),
    ]

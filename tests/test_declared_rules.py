"""Tests for declared extract constraints, using valid and invalid boundary values."""

from cuadra.plans.quality import checks, counts
from tests.building import ask, catalog, make_records, collect_sorted_rows
from tests.samples import make_sale, make_visit


def test_required_columns(extracts):
    source = extracts(
        cliente=[{"nro_cliente": 1, "pnombre": "", "appaterno": " "}],
        empleado=[{"id_emp": 2}],
        producto=[{"id_producto": 3}],
        atencion=[{"ate_id": 4}, {"ate_id": 4}, make_visit(5)],
    )
    null_columns = {
        ("atencion", 4): "fecha_atencion med_run monto pac_run tipo_atencion",
        ("cliente", 1): "codcomuna fecha_nacimiento pnombre sexo",
        ("empleado", 2): "appaterno pnombre sueldo_base",
        ("producto", 3): "id_marca nombre_producto",
    }
    assert collect_sorted_rows(ask(checks.check_not_null, source)) == [
        (table, column, key)
        for (table, key), columns in null_columns.items()
        for column in columns.split()
    ]


def test_check_constraints(extracts):
    source = extracts(
        empleado=make_records(
            "id_emp sueldo_base activo vendedor",
            (1, 400_000, "N", {"comision": "0.25"}),
            (2, "399999.99", "s", {"comision": "0.2501"}),
            (3, None, "", {"comision": 0}),
            (4, None, "S", {"comision": "-0.0001"}),
        ),
        producto=make_records(
            "id_producto precio_unitario stock_minimo", (1, 0, 3), (2, "-0.01", 2)
        ),
        cliente=make_records("nro_cliente sexo", (1, "O"), (2, "f"), (3, None)),
        atencion=[
            make_visit(1, tipo_pago="convenio"),
            make_visit(2, tipo_atencion="x", tipo_pago="cheque"),
        ],
        venta=[
            make_sale(1, 1, 5, detalle=[{"cantidad": 0}]),
            make_sale(1, 2, 5, detalle=[{"cantidad": 1}, None]),
            make_sale(2, 1, 5, detalle=[{"cantidad": 0}, {"cantidad": None}]),
        ],
    )
    assert collect_sorted_rows(ask(checks.check_rule, source)) == [
        ("active_flag", "empleado", 2),
        ("commission_range", "empleado", 2),
        ("commission_range", "empleado", 4),
        ("minimum_salary", "empleado", 2),
        ("minimum_stock", "producto", 2),
        ("payment_type", "atencion", 2),
        ("positive_quantity", "venta", 2),
        ("price_not_negative", "producto", 2),
        ("sex_code", "cliente", 2),
        ("visit_type", "atencion", 2),
    ]


def test_unique_columns(extracts):
    source = extracts(
        cliente=make_records(
            "mail", *zip(["a@b.cl", "a@b.cl", "A@b.cl", "", "", None, None])
        ),
        catalogo=catalog(id_marca={1: "Sol", 2: "Sol", 3: "Mar"}, id_afp={1: "Mar"}),
        venta=make_records(
            "folio revision id_venta", (1, 1, 8), (1, 2, 7), (2, 1, 7), *[(3, 1, 8)] * 2
        ),
    )
    assert collect_sorted_rows(ask(checks.check_unique, source)) == [
        ("catalogo", "nombre", "Sol", 2),
        ("cliente", "mail", "a@b.cl", 2),
        ("venta", "id_venta", "7", 2),
    ]


def test_foreign_keys_self_references_and_row_counts(extracts):
    def make_fk_rows(columns):
        return [dict.fromkeys(columns.split(), value) for value in (1, 9, 9, None)]

    source = extracts(
        catalogo=catalog(
            id_marca={1: "Sol"}, id_categoria={1: "Pan"}, id_afp={9: "Uno"}
        ),
        cliente=[{"nro_cliente": 1, "numrun": 1}],
        empleado=make_records(
            "id_emp numrun_emp id_supervisor", (1, 1, 1), (2, 2, 9), (3, 3, None)
        ),
        tarjeta_cliente=[
            row | {"nro_tarjeta": n} for n, row in enumerate(make_fk_rows("numrun"))
        ],
        credito_cliente=make_records(
            "nro_solic_credito nro_cliente", (1, 1), (2, 9), (3, 9)
        ),
        transaccion_tarjeta=make_fk_rows("nro_tarjeta"),
        cuota_credito=make_fk_rows("nro_solic_credito"),
        atencion=make_fk_rows("pac_run med_run"),
        producto=make_fk_rows("id_marca id_categoria id_proveedor"),
    )
    foreign_keys = """atencion.med_run atencion.pac_run credito_cliente.nro_cliente
        cuota_credito.nro_solic_credito producto.id_categoria producto.id_marca
        producto.id_proveedor tarjeta_cliente.numrun transaccion_tarjeta.nro_tarjeta"""
    orphans = collect_sorted_rows(ask(checks.check_foreign_key, source))
    assert orphans == [(*key.split("."), 9, 2) for key in foreign_keys.split()]
    assert collect_sorted_rows(ask(checks.check_self_reference, source)) == [(2, 9)]
    row_counts = collect_sorted_rows(ask(counts.table_row_counts, source))
    assert len(row_counts) == 12
    assert row_counts[:2] == [
        ("asesoria", 0, "asesoria: 0"),
        ("atencion", 4, "atencion: 4"),
    ]

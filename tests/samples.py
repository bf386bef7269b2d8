"""Synthetic records shared across test modules."""

from tests.building import catalog

PURCHASE, ADVANCE, PAYMENT = 41, 42, 44


def bracket(code, lower_bound, upper_bound, percent):
    entry = {"campo": "tramo_aporte", "codigo": code, "nombre": f"Tramo {code}"}
    return {**entry, "desde": lower_bound, "hasta": upper_bound, "porcentaje": percent}


BRACKETS = [bracket(1, 100, 1000, 1), bracket(2, 600_001, 900_000, 5)]
TRANSACTION_TYPE_NAMES = {
    PURCHASE: "Compras Tiendas Retail o Asociadas",
    ADVANCE: "Avance en Efectivo",
    PAYMENT: "Abono a la Cuenta",
}
CARD_TABLES = {
    "catalogo": catalog(cod_tptran_tarjeta=TRANSACTION_TYPE_NAMES) + BRACKETS,
    "cliente": [{"nro_cliente": 1, "numrun": 11, "dvrun": "K"}],
    "tarjeta_cliente": [{"nro_tarjeta": 5, "numrun": 11}],
}


def make_transaction(number, amount, kind=PURCHASE, day="2025-03-10", card=5):
    return {
        "nro_tarjeta": card,
        "nro_transaccion": number,
        "fecha_transaccion": day,
        "cod_tptran_tarjeta": kind,
        "monto_transaccion": amount,
        "monto_total_transaccion": amount,
        "fecha_registro": "2025-03-10 12:00",
    }


def make_sale(folio, revision, total, day="2025-09-10", **overrides):
    return {
        "folio": folio,
        "revision": revision,
        "total": total,
        "fecha_venta": day,
        "fecha_registro": "2025-09-10 12:00",
        **overrides,
    }


def make_visit(number, **overrides):
    return {
        "ate_id": number,
        "pac_run": 11,
        "med_run": 21,
        "esp_id": 100,
        "fecha_atencion": "2024-05-01 09:30:00.000001",
        "tipo_atencion": "general",
        "monto": "20000.05",
        **overrides,
    }

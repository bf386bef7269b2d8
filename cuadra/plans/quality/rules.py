"""Constraint definitions for the extracts, shared by quality checks, loads and streaming jobs."""

from decimal import Decimal

from pyspark.sql import functions as F

from cuadra.operators.constraints import (
    Check,
    ForeignKey,
    PrimaryKey,
    Unique,
    at_least,
    max_digits,
    max_length,
    one_of,
    required,
    in_range,
)
from cuadra.sources.catalog import KnownCode

VISIT_TYPES = ("general", "urgencia", "preventiva")
PAYMENT_TYPES = ("efectivo", "tarjeta", "convenio")

MINIMUM_SALARY = at_least("minimum_salary", "sueldo_base", 400_000)
ACTIVE_FLAG = one_of("active_flag", "activo", "S", "N")
COMMISSION_RANGE = in_range("commission_range", "vendedor.comision", 0, Decimal("0.25"))
PRICE_NOT_NEGATIVE = at_least("price_not_negative", "precio_unitario", 0)
MINIMUM_STOCK = at_least("minimum_stock", "stock_minimo", 3)
SEX_CODE = one_of("sex_code", "sexo", "M", "F", "O")
VISIT_TYPE = one_of("visit_type", "tipo_atencion", *VISIT_TYPES)
PAYMENT_TYPE = one_of("payment_type", "tipo_pago", *PAYMENT_TYPES)
POSITIVE_QUANTITIES = Check(
    "positive_quantity",
    "detalle.cantidad",
    lambda quantities: F.array_min(quantities) > 0,
)

STAFF_NAME_LENGTHS = [max_length("pnombre", 100), max_length("appaterno", 100)]
PRODUCT_NAME_LENGTH = max_length("nombre_producto", 200)
CHARGE_DIGITS = max_digits("monto", 8)

STAFF_CODES = [KnownCode("id_afp"), KnownCode("id_salud")]

REQUIRED_COLUMNS = {
    "cliente": required(
        "pnombre", "appaterno", "sexo", "fecha_nacimiento", "codcomuna"
    ),
    "empleado": required("pnombre", "appaterno", "sueldo_base"),
    "producto": required("nombre_producto", "id_marca"),
    "atencion": required(
        "pac_run", "med_run", "fecha_atencion", "tipo_atencion", "monto"
    ),
}

VALUE_RULES = {
    "empleado": [MINIMUM_SALARY, ACTIVE_FLAG, COMMISSION_RANGE],
    "producto": [PRICE_NOT_NEGATIVE, MINIMUM_STOCK],
    "cliente": [SEX_CODE],
    "atencion": [VISIT_TYPE, PAYMENT_TYPE],
    "venta": [POSITIVE_QUANTITIES],
}

COLUMN_LIMITS = {
    "cliente": [max_length("direccion", 200), max_length("mail", 150)],
    "empleado": [
        *STAFF_NAME_LENGTHS,
        max_length("activo", 1),
        max_digits("sueldo_base", 10),
    ],
    "producto": [PRODUCT_NAME_LENGTH, max_digits("precio_unitario", 10)],
    "atencion": [max_length("tipo_atencion", 20), CHARGE_DIGITS],
}

PRIMARY_KEYS = {
    "transaccion_tarjeta": PrimaryKey(["nro_tarjeta", "nro_transaccion"]),
    "cuota_credito": PrimaryKey(["nro_solic_credito", "nro_cuota"]),
    "atencion": PrimaryKey(["ate_id"]),
    "venta": PrimaryKey(["id_venta"]),
}

UNIQUE_COLUMNS = {
    "cliente": [Unique("mail")],
    "catalogo": [Unique("nombre", among="campo = 'id_marca'")],
    "venta": [Unique("id_venta")],
}

FOREIGN_KEYS = {
    "transaccion_tarjeta": [
        ForeignKey("nro_tarjeta", "tarjeta_cliente", "nro_tarjeta")
    ],
    "tarjeta_cliente": [ForeignKey("numrun", "cliente", "numrun")],
    "atencion": [
        ForeignKey("pac_run", "cliente", "numrun"),
        ForeignKey("med_run", "empleado", "numrun_emp"),
    ],
    "cuota_credito": [
        ForeignKey("nro_solic_credito", "credito_cliente", "nro_solic_credito")
    ],
    "credito_cliente": [ForeignKey("nro_cliente", "cliente", "nro_cliente")],
    "producto": [
        KnownCode("id_marca"),
        KnownCode("id_categoria"),
        ForeignKey("id_proveedor", "cliente", "nro_cliente"),
    ],
}

AUDITED_CONSTRAINTS = {
    "empleado": [
        PrimaryKey(["id_emp"]),
        *REQUIRED_COLUMNS["empleado"],
        MINIMUM_SALARY,
        ACTIVE_FLAG,
        *STAFF_CODES,
    ],
    "producto": [
        PrimaryKey(["id_producto"]),
        *REQUIRED_COLUMNS["producto"],
        *VALUE_RULES["producto"],
        *FOREIGN_KEYS["producto"],
    ],
}

STAFF_SUBTYPES = ("medico", "profesional", "vendedor")

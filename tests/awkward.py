"""Generate edge-case test extracts by corrupting a valid sample.

Values are randomly replaced with nulls, empty strings, amounts on bracket boundaries and similar
edge cases, and rows are duplicated. The extracts' invariants still hold: keys are non-null, and
rows that share a key are exact duplicates.
"""

import random
from datetime import date
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from cuadra.sources.schemas import SCHEMAS
from tests.building import write_extracts

PRESERVED_COLUMNS = {
    "cliente": {"nro_cliente", "numrun"},
    "credito_cliente": {"nro_solic_credito"},
    "cuota_credito": {"nro_solic_credito", "nro_cuota"},
    "solicitud_cliente": {"id_solicitud", "fecha_registro"},
    "tarjeta_cliente": {"nro_tarjeta"},
    "transaccion_tarjeta": {"nro_tarjeta", "nro_transaccion", "fecha_registro"},
    "empleado": {"id_emp", "numrun_emp"},
    "atencion": {"ate_id"},
    "producto": {"id_producto", "codproducto"},
    "venta": {"folio", "revision", "fecha_registro"},
    "asesoria": {"id_asesoria"},
    "examen_laboratorio": {"nro_fila"},
    "solicitud_examen": {"nro_fila"},
    "maestro_planta": {"nro_fila"},
    "orden_mantencion": {"nro_fila"},
}
TABLES_WITH_DUPLICATES = {
    "cuota_credito",
    "transaccion_tarjeta",
    "atencion",
    "venta",
    "asesoria",
}
TABLES_WITH_DUPLICATES |= {"solicitud_examen", "maestro_planta", "orden_mantencion"}

EDGE_CASE_TEXTS = [
    "",
    " ",
    "NULL",
    "Y",
    "ab",
    "o'ñil-2ª vía",
    'a;"b"\\',
    "x\r\ny%0A",
    "a@b.cl\n",
    "🙂" * 101,
]
EDGE_CASE_AMOUNTS = [
    "0",
    "0.5",
    "-0.5",
    "-0.49",
    "-1200.5",
    "50000.5",
    "399999.5",
    "600000.5",
]
EDGE_CASE_AMOUNTS += ["1234567890123"]
EDGE_CASE_FRACTIONS = ["0", "0.25", "-0.5", "5.5", "9.99"]
EDGE_CASE_DATES = [
    date(1940, 2, 29),
    date(2024, 2, 29),
    date(2024, 12, 31),
    date(2025, 12, 15),
]
EDGE_CASE_DATES += [
    date(2025, 1, 1),
    date(2025, 6, 15),
    date(2015, 12, 16),
    date(2026, 6, 15),
]
EDGE_CASE_INTEGERS = [0, -1, 1, 2, 3, 987654321]


def write_edge_case_extracts(sample_dir: Path, output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    tables = {}
    for name in SCHEMAS:
        sample = pq.read_table(sample_dir / f"{name}.parquet")
        rows = tables[name] = list(
            {repr(row): row for row in sample.to_pylist()}.values()
        )
        if name == "catalogo":
            rows += _build_invalid_catalog_entries()
            continue
        for row in rows:
            for field in sample.schema:
                if field.name not in PRESERVED_COLUMNS[name]:
                    row[field.name] = _corrupt_value(row[field.name], field.type, rng)
        if name in TABLES_WITH_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10) + [rows[-1]] * (len(rows) // 2)
        rng.shuffle(rows)
    return write_extracts(output_dir, **tables)


def _build_invalid_catalog_entries() -> list[dict]:
    bracket = {"campo": "tramo_aporte", "nombre": "Tramo"}
    return [
        {**bracket, "codigo": 6, "desde": 100_000, "hasta": 130_000, "porcentaje": 2},
        {**bracket, "codigo": 7, "desde": -5, "hasta": 0},
        {**bracket, "codigo": 8, "desde": 3_000_000, "porcentaje": 9},
        {"campo": "id_turno", "codigo": 0, "nombre": "Sin horario"},
        {"campo": "id_estado_civil", "codigo": 0, "nombre": ""},
    ]


def _corrupt_value(value: Any, dtype: pa.DataType, rng: random.Random) -> Any:
    draw = rng.random()
    if draw < 0.05:
        return None
    if pa.types.is_struct(dtype):
        return value and {
            f.name: _corrupt_value(value[f.name], f.type, rng) for f in dtype
        }
    if pa.types.is_list(dtype):
        elements = (value or []) * (2 if draw < 0.2 else 1)
        return [_corrupt_value(element, dtype.value_type, rng) for element in elements]
    if draw > 0.12 or pa.types.is_timestamp(dtype):
        return value
    if pa.types.is_decimal(dtype):
        return rng.choice(
            EDGE_CASE_AMOUNTS if dtype.precision == 18 else EDGE_CASE_FRACTIONS
        )
    return rng.choice(
        {
            pa.string(): EDGE_CASE_TEXTS,
            pa.date32(): EDGE_CASE_DATES,
            pa.int64(): EDGE_CASE_INTEGERS,
        }[dtype]
    )

"""Ingest suppliers, brands, employees and sales, applying defaults and unique constraints."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.constraints import ForeignKey, required
from cuadra.operators.totals import Metrics
from cuadra.plans import PROCESS_DATE
from cuadra.plans.quality import rules
from cuadra.plans.quality.loading import (
    TableLoad,
    load_status,
    load_tables,
    union_loaded_and_rejected,
)
from cuadra.plans.retail.load import key_accepted_sales
from cuadra.plans.retail.revisions import get_latest_sales
from cuadra.plans.trial import trial_run
from cuadra.plans.workforce.roster import ACTIVE
from cuadra.sources.extracts import Extracts
from cuadra.sources.store import Store


def load_intake(source: Extracts, target: Store, *, as_of: date) -> Metrics:
    """Replace ``proveedor``, ``marca``, ``empleado`` and ``venta``, quarantining invalid rows.

    A null employee flag defaults to active, and a null sale date to the process date. Rows are
    deduplicated on supplier email, brand name, national ID and ``id_venta`` respectively, keeping
    the valid row with the lowest key. Loaded sales without an ``id_venta`` are assigned a new one.
    """
    suppliers = (
        source.table("cliente")
        .filter("empresa IS NOT NULL")
        .select("*", "empresa.nombre")
    )
    brands = source.catalog.entries("id_marca").select("codigo", "nombre")
    employees = source.table("empleado").fillna({"activo": ACTIVE})
    revisions = source.table("venta")
    sales_load = TableLoad(
        "venta",
        get_latest_sales(source).withColumn(
            "fecha_venta", F.coalesce("fecha_venta", F.lit(as_of))
        ),
        [ForeignKey("id_emp", "empleado", "id_emp")],
        complete=partial(key_accepted_sales, in_use=revisions),
        raw=revisions,
        unique="id_venta",
    )
    parent_loads = [
        TableLoad("proveedor", suppliers, required("nombre"), unique="mail"),
        TableLoad("marca", brands, required("nombre"), unique="nombre"),
        TableLoad("empleado", employees, [rules.ACTIVE_FLAG], unique="numrun_emp"),
    ]
    return load_tables(source, target, parent_loads, [sales_load])


def shop_intake(
    spark: SparkSession, data_dir: str, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Report each supplier, brand, employee and sale as LOADED, INVALID or DUPLICATE."""
    snapshot = trial_run(load_intake, spark, data_dir, as_of=as_of)
    return union_loaded_and_rejected(
        snapshot, ["proveedor", "marca", "empleado", "venta"]
    ).select(
        "table_name",
        F.coalesce("nro_cliente", "codigo", "folio", "id_emp").alias("row_key"),
        load_status().alias("status"),
        "duplicate_of",
        "activo",
        "fecha_venta",
    )

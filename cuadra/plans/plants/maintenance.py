"""Load plant master data and maintenance orders, and report maintenance intervals."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadra.functions.money import rounded_quotient, zero_if_null
from cuadra.operators.checks import REASONS_COLUMN
from cuadra.operators.constraints import ForeignKey, max_length, required
from cuadra.operators.skew import lookup
from cuadra.operators.totals import Metrics
from cuadra.plans import PROCESS_DATE
from cuadra.plans.quality.loading import (
    TableLoad,
    get_accepted_rows,
    load_tables,
    union_loaded_and_rejected,
)
from cuadra.plans.trial import trial_run
from cuadra.sources.catalog import KnownCode
from cuadra.sources.extracts import Extracts
from cuadra.sources.store import Store

PLANTS = "planta"
TYPES = "tipo_maquina"
MACHINES = "maquina"
SHIFTS = "turno_planta"
ORDERS = "orden_mantencion"

# Columns of each table, primary key first. All are required unless listed in OPTIONAL_COLUMNS.
COLUMNS = {
    PLANTS: ("id_planta", "nombre", "codcomuna"),
    TYPES: ("id_tipo_maquina", "nombre", "descripcion"),
    MACHINES: ("id_maquina", "nombre", "id_tipo_maquina"),
    SHIFTS: ("id_asignacion", "id_emp", "id_planta", "id_turno"),
    ORDERS: ("id_orden", "fecha_orden", "id_maquina"),
}
OPTIONAL_COLUMNS = ("descripcion",)
MAX_LENGTHS = {"nombre": 50, "descripcion": 100}
FOREIGN_KEYS = (
    KnownCode("codcomuna"),
    KnownCode("id_turno"),
    ForeignKey("id_emp", "empleado", "id_emp"),
    ForeignKey("id_planta", PLANTS, "id_planta"),
    ForeignKey("id_tipo_maquina", TYPES, "id_tipo_maquina"),
    ForeignKey("id_maquina", MACHINES, "id_maquina"),
)


def load_plants(source: Extracts, target: Store) -> Metrics:
    """Overwrite plants, machine types, machines, shifts and orders, quarantining invalid rows.

    The first valid row for each key is kept. Parents may appear after their children in the input.
    """
    stages = _build_load_stages(source, [PLANTS, TYPES], [MACHINES, SHIFTS], [ORDERS])
    return load_tables(source, target, *stages)


def plant_maintenance_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status and rejection reasons of each master record and maintenance order."""
    load_results = union_loaded_and_rejected(
        trial_run(load_plants, spark, data_dir), COLUMNS
    )
    return load_results.select("table_name", "nro_fila", "loaded", REASONS_COLUMN)


def maintenance_intervals(
    spark: SparkSession, data_dir: str, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Return each valid machine's order count, days since its last order and gaps between orders.

    Same-day orders do not produce a gap. Orders are pre-aggregated by day to limit skew, so each
    machine's window partition has at most one row per calendar day.
    """
    source = Extracts(spark, data_dir)
    order_date = F.col("fecha_orden")
    valid_tables = get_accepted_rows(
        source, *_build_load_stages(source, [TYPES], [MACHINES], [ORDERS])
    )
    previous_date = F.lag(order_date).over(
        Window.partitionBy("id_maquina").orderBy(order_date)
    )
    mean_gap = rounded_quotient(F.sum("gap"), F.count("gap"), 2)
    order_stats = (
        valid_tables[ORDERS]
        .filter(order_date <= as_of)
        .groupBy("id_maquina", order_date)
        .count()
        .withColumn("gap", F.datediff(order_date, previous_date).cast("long"))
        .groupBy("id_maquina")
        .agg(
            F.sum("count").alias("order_count"),
            F.max(order_date).alias("last_order"),
            F.datediff(F.lit(as_of), F.max(order_date))
            .cast("long")
            .alias("days_since"),
            F.max("gap").alias("longest_gap"),
            mean_gap.cast("decimal(18,2)").alias("mean_gap"),
        )
    )
    machine_types = valid_tables[TYPES].selectExpr(
        "id_tipo_maquina", "nombre AS nombre_tipo"
    )
    return (
        lookup(valid_tables[MACHINES], machine_types, "id_tipo_maquina")
        .selectExpr("id_maquina", "nombre AS nombre_maquina", "nombre_tipo")
        .join(order_stats, "id_maquina", "left")
        .withColumn("order_count", zero_if_null("order_count"))
    )


def _build_load_stages(
    source: Extracts, *stages: Sequence[str]
) -> list[list[TableLoad]]:
    return [
        [_build_table_load(source, table_name) for table_name in stage]
        for stage in stages
    ]


def _build_table_load(source: Extracts, table_name: str) -> TableLoad:
    columns = primary_key, *value_columns = COLUMNS[table_name]
    master_df = source.table("maestro_planta").filter(F.col("tabla") == table_name)
    raw_df = (source.table(ORDERS) if table_name == ORDERS else master_df).select(
        "nro_fila", *columns
    )
    rules = {
        "MISSING": required(
            *(column for column in columns if column not in OPTIONAL_COLUMNS)
        ),
        "TOO_LONG": [
            max_length(column, MAX_LENGTHS[column])
            for column in value_columns
            if column in MAX_LENGTHS
        ],
        "NO_PARENT": [fk for fk in FOREIGN_KEYS if fk.column in value_columns],
    }
    return TableLoad(
        table_name, raw_df.distinct(), rules, raw=raw_df, unique=primary_key
    )

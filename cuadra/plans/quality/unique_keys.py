"""Load the tables with multiple unique keys: customers, plant shifts and maintenance orders."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.constraints import Unique, required
from cuadra.operators.totals import Metrics
from cuadra.operators.uniqueness import CONFLICT_COLUMNS
from cuadra.plans.quality.loading import (
    TableLoad,
    load_status,
    load_tables,
    union_loaded_and_rejected,
)
from cuadra.plans.trial import trial_run
from cuadra.sources.extracts import Extracts
from cuadra.sources.store import Store

UNIQUE_KEYS = {
    "cliente": (Unique("numrun"), Unique("mail"), Unique("celular")),
    "turno_planta": (Unique("id_asignacion"), Unique(("id_emp", "id_turno"))),
    "orden_mantencion": (Unique("id_orden"), Unique(("id_maquina", "fecha_orden"))),
}
# All other key columns are required.
OPTIONAL_COLUMNS = ("mail", "celular")


def load_under_unique_keys(
    source: Extracts,
    target: Store,
    *,
    keys: Mapping[str, Sequence[Unique]] = UNIQUE_KEYS,
    optional: Sequence[str] = OPTIONAL_COLUMNS,
) -> Metrics:
    """Replace ``cliente``, ``turno_planta`` and ``orden_mantencion`` as if inserted row by row.

    Insertion order is by customer number for customers and by ``nro_fila`` for the other tables.
    A row is quarantined if it is missing a required key value, or if it conflicts with an earlier
    loaded row on any unique key.
    """
    shifts = source.table("maestro_planta").filter("tabla = 'turno_planta'")
    candidates = {
        "cliente": source.table("cliente"),
        "turno_planta": shifts.distinct(),
        "orden_mantencion": source.table("orden_mantencion").distinct(),
    }

    def build_table_load(name: str) -> TableLoad:
        key_columns = dict.fromkeys(
            column for key in keys[name] for column in key.names
        )
        not_null_rules = required(
            *(column for column in key_columns if column not in optional)
        )
        return TableLoad(name, candidates[name], not_null_rules, unique=keys[name])

    return load_tables(source, target, [*map(build_table_load, keys)])


def unique_keys_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer, plant shift and order as LOADED, INVALID or DUPLICATE."""
    snapshot = trial_run(load_under_unique_keys, spark, data_dir)
    return union_loaded_and_rejected(snapshot, UNIQUE_KEYS).select(
        "table_name",
        F.coalesce("nro_cliente", "nro_fila").alias("row_key"),
        load_status().alias("status"),
        *CONFLICT_COLUMNS,
    )

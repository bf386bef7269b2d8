"""Load the retail tables from the extracts: employees, sellers, products, sales and sale lines."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.checks import REASONS_COLUMN
from cuadra.operators.constraints import ForeignKey, at_least
from cuadra.operators.totals import Metrics
from cuadra.plans.names import FORMAL_NAME_COLUMNS
from cuadra.plans.quality import rules
from cuadra.plans.quality.loading import SUMMARY_TABLE, TableLoad, load_tables
from cuadra.plans.retail.revisions import (
    explode_sale_lines,
    get_latest_sales,
    with_sale_keys,
)
from cuadra.plans.trial import trial_run
from cuadra.runtime.scratch import materialize
from cuadra.sources.catalog import KnownCode
from cuadra.sources.extracts import Extracts
from cuadra.sources.store import Store


def load_shop(source: Extracts, target: Store) -> Metrics:
    """Replace ``empleado``, ``vendedor``, ``producto``, ``venta`` and ``detalle_venta``.

    Invalid rows are quarantined, and accepted sales without an ``id_venta`` are assigned one.
    """
    employees = source.table("empleado")
    revisions = source.table("venta")
    sales = get_latest_sales(source)
    return load_tables(
        source,
        target,
        [_build_staff_load(employees), _build_product_load(source.table("producto"))],
        [_build_seller_load(employees)],
        [_build_sale_load(sales, revisions)],
        [_build_sale_line_load(sales, revisions)],
    )


def shop_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted and rejected row counts for each table in the shop load."""
    return trial_run(load_shop, spark, data_dir).read(SUMMARY_TABLE)


def key_accepted_sales(screened: DataFrame, in_use: DataFrame) -> DataFrame:
    """Assign a new ``id_venta`` to accepted sales that lack one, leaving other rows unchanged."""
    screened = materialize(screened)
    is_accepted = F.isnull(REASONS_COLUMN)
    return with_sale_keys(screened.filter(is_accepted), in_use).unionByName(
        screened.filter(~is_accepted)
    )


def _build_staff_load(employees: DataFrame) -> TableLoad:
    employment_columns = (
        "fecha_contrato",
        "sueldo_base",
        "bono_jefatura",
        "activo",
        "id_afp",
        "id_salud",
    )
    constraints = [
        *rules.REQUIRED_COLUMNS["empleado"],
        *rules.STAFF_NAME_LENGTHS,
        rules.MINIMUM_SALARY,
        rules.ACTIVE_FLAG,
        *rules.STAFF_CODES,
    ]
    return TableLoad(
        "empleado",
        employees.select("id_emp", *FORMAL_NAME_COLUMNS, *employment_columns),
        constraints,
    )


def _build_seller_load(employees: DataFrame) -> TableLoad:
    sellers = employees.filter("vendedor IS NOT NULL").select(
        "id_emp", "vendedor.comision"
    )
    commission_rule = replace(rules.COMMISSION_RANGE, column="comision")
    return TableLoad(
        "vendedor",
        sellers,
        [ForeignKey("id_emp", "empleado", "id_emp"), commission_rule],
    )


def _build_product_load(products: DataFrame) -> TableLoad:
    constraints = [
        *rules.REQUIRED_COLUMNS["producto"],
        rules.PRODUCT_NAME_LENGTH,
        *rules.VALUE_RULES["producto"],
        *rules.FOREIGN_KEYS["producto"],
    ]
    return TableLoad("producto", products, constraints)


def _build_sale_load(sales: DataFrame, revisions: DataFrame) -> TableLoad:
    constraints = [ForeignKey("id_emp", "vendedor", "id_emp"), KnownCode("codpago")]
    assign_keys = partial(key_accepted_sales, in_use=revisions)
    return TableLoad(
        "venta", sales.drop("detalle"), constraints, assign_keys, raw=revisions
    )


def _build_sale_line_load(sales: DataFrame, revisions: DataFrame) -> TableLoad:
    constraints = [
        ForeignKey("folio", "venta", "folio"),
        ForeignKey("codproducto", "producto", "codproducto"),
        at_least(rules.POSITIVE_QUANTITIES.name, "cantidad", 1),
    ]
    return TableLoad(
        "detalle_venta",
        explode_sale_lines(sales),
        constraints,
        raw=explode_sale_lines(revisions),
    )

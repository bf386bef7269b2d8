"""Reports on the organisational hierarchy defined by the supervisor column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.money import MONEY_TOTAL
from cuadra.operators.hierarchy import resolve_ancestor_chains, compute_subtree_totals
from cuadra.sources.extracts import Extracts


def supervisor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each employee's supervisor chain to its root, flagging broken chains and cycles."""
    return resolve_ancestor_chains(
        Extracts(spark, data_dir).table("empleado"), "id_emp", "id_supervisor"
    )


def supervisor_payroll_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount and salaries of direct and indirect reports, excluding the supervisor."""
    staff = Extracts(spark, data_dir).table("empleado")
    return compute_subtree_totals(
        staff, "id_emp", "id_supervisor", "sueldo_base"
    ).select(
        "id_emp",
        F.col("children").alias("direct_reports"),
        F.col("descendants").alias("all_reports"),
        "levels",
        F.col("amount_below").cast(MONEY_TOTAL).alias("team_salary"),
    )

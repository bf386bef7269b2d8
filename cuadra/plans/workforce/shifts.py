"""Headcount reports by shift.

Start times are ``HH:MM`` strings and are compared lexicographically. As a result, a start after
midnight does not count as a night shift, while a time with no leading zero, like ``7:30``, does.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.joins import join_child_totals
from cuadra.sources.extracts import Extracts

NIGHT_SHIFT_CUTOFF = "20:00"
DAY_FROM, DAY_UNTIL = "06:00", "14:59"


def night_and_day_shifts(
    spark: SparkSession,
    data_dir: str,
    *,
    night_after: str = NIGHT_SHIFT_CUTOFF,
    day_from: str = DAY_FROM,
    day_until: str = DAY_UNTIL,
) -> DataFrame:
    """Return night and day shifts with their headcount."""
    start_time = F.col("hora_inicio")
    shift_kind = F.when(start_time > night_after, "NIGHT").when(
        start_time.between(day_from, day_until), "DAY"
    )
    return _get_staffed_shifts(
        Extracts(spark, data_dir), shift_kind.isNotNull()
    ).select(
        "id_turno",
        shift_kind.alias("shift_kind"),
        "shift_name",
        "hora_inicio",
        "hora_fin",
        "employees",
    )


def night_shifts(
    spark: SparkSession, data_dir: str, *, after: str = NIGHT_SHIFT_CUTOFF
) -> DataFrame:
    """Return shifts that start after the given time, with their headcount."""
    return _get_staffed_shifts(Extracts(spark, data_dir), F.col("hora_inicio") > after)


def day_shifts(
    spark: SparkSession,
    data_dir: str,
    *,
    earliest: str = DAY_FROM,
    latest: str = DAY_UNTIL,
) -> DataFrame:
    """Return shifts that start within the given time range, with their headcount."""
    is_day_shift = F.col("hora_inicio").between(earliest, latest)
    return _get_staffed_shifts(Extracts(spark, data_dir), is_day_shift)


def _get_staffed_shifts(source: Extracts, condition: Column) -> DataFrame:
    shifts = (
        source.catalog.entries("id_turno")
        .filter(condition)
        .selectExpr(
            "codigo AS id_turno", "nombre AS shift_name", "hora_inicio", "hora_fin"
        )
    )
    staff = source.table("empleado")
    headcounts = join_child_totals(shifts, staff, "id_turno", employees=F.count("*"))
    return headcounts.orderBy("hora_inicio", "id_turno")

"""Customer lookup by national ID, the join key used by cards and visits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_by_national_id(customers: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``numrun`` with the given columns.

    The extract only enforces uniqueness on the customer number. If records share a national ID,
    the oldest (lowest customer number) is used, so joins never double-count cards or visits.
    """
    if not columns:
        return customers.select("numrun").distinct()
    oldest_values = (F.min_by(name, "nro_cliente").alias(name) for name in columns)
    return customers.groupBy("numrun").agg(*oldest_values)

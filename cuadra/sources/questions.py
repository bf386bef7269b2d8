"""Ad hoc SQL queries over the extracts and published tables."""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from cuadra.sources.extracts import Extracts
from cuadra.sources.store import Store
from cuadra.sources.views import define_view


def ask_sql(query: str, source: Extracts, target: Store | None = None) -> DataFrame:
    """Run a read-only Spark SQL query. DDL and DML statements fail to parse.

    Extracts are available under their table names. The latest published version of a table is
    ``stored_<table>``, or ``stored_<job>__<table>`` if it is in the target's ``<job>`` subdirectory.
    """
    source.define_views()
    published_tables = dict(_iter_published_tables(target, "stored_")) if target else {}
    try:
        for name, df in published_tables.items():
            define_view(df, name)
        return source.spark.sql(f"({query.strip().removesuffix(';')}\n)")
    finally:
        for name in published_tables:
            source.spark.catalog.dropTempView(name)


def _iter_published_tables(
    target: Store, prefix: str
) -> Iterator[tuple[str, DataFrame]]:
    snapshot = target.current()
    for table in snapshot.tables:
        yield re.sub(r"\W", "_", prefix + table, flags=re.ASCII), snapshot.read(table)
    for name, child in target.children().items():
        yield from _iter_published_tables(child, f"{prefix}{name}__")

"""Discover the library's jobs and queries by their positional parameter names."""

import inspect
import pkgutil
import re
from collections.abc import Callable, Iterator
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame

from cuadra import plans, streaming
from cuadra.operators.totals import Metrics

Query = Callable[..., DataFrame]
Job = Callable[..., Metrics]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return all public functions that take ``(spark, data_dir)``, keyed by name.

    Searches ``modules``, or the ``plans`` and ``streaming`` packages if none are given.
    """
    return _find_functions_by_signature(["spark", "data_dir"], *modules)


def discover_jobs() -> dict[str, Job]:
    """Return all public functions that take ``(source, target)`` or ``(target)``, keyed by name."""
    return _find_functions_by_signature(
        ["source", "target"]
    ) | _find_functions_by_signature(["target"])


def load_equivalent_sql(query: Query) -> str | None:
    """Load the DuckDB SQL equivalent of the query with default parameters, or None if it has none.

    Each ``{{name}}`` placeholder in the SQL file is expanded to the named query as a subquery.
    """
    package = query.__module__.rpartition(".")[0]
    sql_file = (
        resources.files(package) / "sql" / f"{query.__name__}.sql" if package else None
    )
    if sql_file is None or not sql_file.is_file():
        return None
    return re.sub(
        r"\{\{(\w+)}}",
        lambda match: f"(\n{load_equivalent_sql(discover_queries()[match[1]])})",
        sql_file.read_text(encoding="utf-8"),
    )


def _find_functions_by_signature(
    param_names: list[str], *modules: ModuleType
) -> dict[str, Callable]:
    functions = {}
    for module in modules or _iter_business_modules():
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            positional = [p.name for p in parameters if p.kind is not p.KEYWORD_ONLY]
            if (
                function.__module__ == module.__name__
                and name[0] != "_"
                and positional == param_names
            ):
                functions[name] = function
    return functions


def _iter_business_modules() -> Iterator[ModuleType]:
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            yield import_module(module.name)

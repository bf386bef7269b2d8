"""Command-line interface: ``cuadra job``, ``cuadra query``, ``cuadra sql`` and ``cuadra target``.

The keyword-only parameters of a job or query are exposed as options and listed by ``--help``.
"""

import argparse
import inspect
import json
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cuadra.discovery import Query, discover_jobs, discover_queries
from cuadra.runtime.scratch import scratch_scope
from cuadra.runtime.session import build_session
from cuadra.sources.extracts import Extracts
from cuadra.sources.questions import ask_sql
from cuadra.sources.store import PublishRefused, Store

REJECTED_EXIT_CODE = 3

_PARSERS = {
    date: date.fromisoformat,
    Decimal: Decimal,
    int: int,
    float: float,
    str: str,
}


def main(
    argv: Sequence[str] | None = None, queries: dict[str, Query] | None = None
) -> int:
    """Run a command and return its exit code. If given, ``queries`` are the only subcommands."""
    parser = argparse.ArgumentParser(prog="cuadra")
    if queries is None:
        _add_commands(parser)
    else:
        _add_query_commands(parser, queries)
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            options.command(spark, options)
    except PublishRefused as exc:
        _print_json({"refused": exc.reason, **exc.figures})
        return REJECTED_EXIT_CODE
    return 0


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    sources = [Extracts(spark, options.data)] if "data" in options else []
    _print_json(
        options.function(*sources, Store(spark, options.target), **_get_kwargs(options))
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    _output_result(
        options.function(spark, options.data, **_get_kwargs(options)), options
    )


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    target = Store(spark, options.target) if options.target else None
    _output_result(
        ask_sql(options.statement, Extracts(spark, options.data), target), options
    )


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.out:
        result_df.write.parquet(options.out)
    else:
        result_df.show(options.show, truncate=False)


def _inspect_target(spark: SparkSession, options: argparse.Namespace) -> None:
    target = Store(spark, options.folder)
    if options.compact:
        target.compact()
    snapshot = target.current()
    tables = {table: snapshot.folders(table) for table in snapshot.tables}
    _print_json(
        {"tables": tables, "marks": snapshot.marks, "unused": target.unused_folders()}
    )


def _add_commands(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True)

    jobs_parser = subparsers.add_parser(
        "job", help="run a job or stream into a target folder"
    )
    for job_parser in _add_function_commands(jobs_parser, discover_jobs(), _run_job):
        job_parser.add_argument(
            "--target", required=True, help="the folder that holds the job's tables"
        )

    queries_parser = subparsers.add_parser(
        "query", help="show the result of a query, or write it out"
    )
    _add_query_commands(queries_parser, discover_queries())

    sql_parser = subparsers.add_parser(
        "sql", help="ask about extracts and stored tables in Spark SQL"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--data", required=True, help="the folder of extracts")
    sql_parser.add_argument(
        "--target", help="a target whose tables are to be seen as stored_<table>"
    )
    sql_parser.set_defaults(command=_run_sql)
    _add_output_options(sql_parser)

    target_parser = subparsers.add_parser(
        "target", help="list a target's tables and its unused folders"
    )
    target_parser.add_argument("folder")
    target_parser.add_argument(
        "--compact", action="store_true", help="first merge appended folders"
    )
    target_parser.set_defaults(command=_inspect_target)


def _add_query_commands(
    parser: argparse.ArgumentParser, queries: dict[str, Query]
) -> None:
    for query_parser in _add_function_commands(parser, queries, _run_query):
        _add_output_options(query_parser)


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--out", help="a new folder for the whole result, as Parquet")
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --out"
    )


def _add_function_commands(
    parent: argparse.ArgumentParser, functions: dict[str, Callable], handler: Callable
) -> list[argparse.ArgumentParser]:
    subparsers = parent.add_subparsers(required=True, metavar="NAME")
    parsers = []
    for name, function in sorted(functions.items()):
        docstring = inspect.getdoc(function)
        summary = docstring.partition("\n")[0].replace("%", "%%")
        parser = subparsers.add_parser(name, help=summary, description=docstring)
        parser.set_defaults(command=handler, function=function)
        parameters = inspect.signature(function).parameters
        if "source" in parameters or "data_dir" in parameters:
            parser.add_argument("--data", required=True, help="the folder of extracts")
        for parameter in parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(parser, parameter)
        parsers.append(parser)
    return parsers


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add an option for a scalar or list parameter. Layouts and constraints are Python-only."""
    param_type, arg_kwargs = parameter.annotation, {}
    if isinstance(param_type, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    if typing.get_origin(param_type) is Sequence:
        param_type = typing.get_args(param_type)[0]
        arg_kwargs = {"nargs": "+"}
    if param_type is bool:
        arg_kwargs["action"] = argparse.BooleanOptionalAction
    elif param_type in _PARSERS:
        arg_kwargs |= {
            "type": _PARSERS[param_type],
            "metavar": param_type.__name__.upper(),
        }
    else:
        return
    required = parameter.default is parameter.empty
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=required,
        default=argparse.SUPPRESS,
        help=None if required else f"default: {parameter.default}".replace("%", "%%"),
        **arg_kwargs,
    )


def _get_kwargs(options: argparse.Namespace) -> dict[str, Any]:
    parameters = inspect.signature(options.function).parameters.values()
    names = (
        parameter.name
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    )
    return {name: getattr(options, name) for name in names if name in options}


def _print_json(payload: dict[str, Any]) -> None:
    print(json.dumps(payload, default=str, ensure_ascii=False, indent=2))

"""Tests for the command-line interface."""

import json

import pytest
from pyspark.errors import ParseException

from cuadra import PublishRefused, ask_sql
from cuadra.cli import REJECTED_EXIT_CODE, main
from cuadra.discovery import discover_jobs
from tests.building import collect_column
from tests.samples import CARD_TABLES, make_sale, make_transaction


def test_job_publishes_tables_and_prints_metrics(extracts, target, capsys):
    source = extracts(**CARD_TABLES, transaccion_tarjeta=[make_transaction(1, 100)])
    path_args = ["--data", source.folder, "--target", target.path]
    assert main(["job", "rebuild_points", *path_args, "--year", "2025"]) == 0
    assert json.loads(capsys.readouterr().out)["points_detail"] == {"row_count": 1}
    main(["target", target.path])
    assert set(json.loads(capsys.readouterr().out)["tables"]) == {
        "points_detail",
        "points_monthly",
    }


def test_rejected_publish_returns_dedicated_exit_code(extracts, target, capsys):
    path_args = ["--data", extracts().folder, "--target", target.path]
    assert (
        main(["job", "rebuild_logins", *path_args, "--as-of", "2025-12-15"])
        == REJECTED_EXIT_CODE
    )
    assert json.loads(capsys.readouterr().out)["source_rows"] == 0


def test_query_parses_typed_options_and_writes_result(spark, extracts, tmp_path):
    source = extracts(venta=[make_sale(1, 1, 100)])
    output_path = str(tmp_path / "out")
    options = ["--as-of", "2026-01-01", "--vat", "0.105", "--out", output_path]
    main(["query", "invoice_classification", "--data", source.folder, *options])
    assert collect_column(spark.read.parquet(output_path), "gross_amount") == [111]


def test_sql_command_queries_extracts(extracts, capsys):
    source = extracts(venta=[make_sale(1, 1, 100), make_sale(2, 1, 23)])
    main(["sql", "SELECT sum(total) FROM venta", "--data", source.folder])
    assert "123.00" in capsys.readouterr().out


def test_sql_reads_only_latest_published_tables(spark, extracts, target, capsys):
    for store, row_count in [(target, 5), (target, 700), (target.child("a-job"), 11)]:
        with store.release() as release:
            release.replace("venta", spark.range(row_count))
    with pytest.raises(PublishRefused), target.release() as release:
        release.replace("venta", spark.range(9))
        raise PublishRefused(release, "A draft")
    tables = ("venta", "stored_venta", "stored_a_job__venta")
    statement = (
        "SELECT "
        + " + ".join(f"(SELECT count(*) FROM {name})" for name in tables)
        + " n;"
    )
    source = extracts(venta=[make_sale(1, 1, 100)])
    main(["sql", statement, "--data", source.folder, "--target", target.path])
    assert "|712|" in capsys.readouterr().out

    with pytest.raises(ParseException):
        ask_sql("INSERT OVERWRITE stored_venta VALUES (1)", source, target)
    assert target.read("venta").count() == 700


def test_job_requires_explicit_year(capsys):
    with pytest.raises(SystemExit):
        main(["job", "rebuild_fines", "--data", "extracts", "--target", "fines"])
    assert "--year" in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())

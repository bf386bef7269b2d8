"""Tests for year-end close restarts, rejected publishes and exported listings."""

from dataclasses import replace
from datetime import date

import pytest

from cuadra import PublishRefused
from cuadra.discovery import discover_queries, load_equivalent_sql
from cuadra.plans.cards.points import rebuild_points
from cuadra.plans.closing import year_end
from cuadra.plans.closing.listings import export_listings, job_listings_export
from tests.building import ask, append_extract_file, collect_sorted_rows
from tests.comparison import connect_duckdb
from tests.samples import ADVANCE, CARD_TABLES, bracket, make_transaction

TODAY = date(2025, 12, 15)


@pytest.fixture
def source(extracts):
    return extracts(
        **CARD_TABLES, transaccion_tarjeta=[make_transaction(1, 200, ADVANCE)]
    )


def test_restart_runs_only_unfinished_jobs(source, target):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    jobs = [
        replace(j, rebuild=raise_interrupted) if j is year_end.LEVY_JOB else j
        for j in year_end.YEARLY_JOBS
    ]
    with pytest.raises(InterruptedError):
        year_end.close_year(source, target, as_of=TODAY, jobs=jobs)
    assert not target.current().tables

    assert list(year_end.close_year(source, target, as_of=TODAY)) == [
        "advance_levy_detail"
    ]
    assert collect_sorted_rows(target.read("control_totals")) == [
        ("advance_levy_detail", 1, 200, 2, True),
        ("card_points_detail", 1, 200, 250, True),
        ("late_payment_fines", 0, 0, 0, True),
        ("service_assignment", 0, 0, None, True),
    ]
    assert len(year_end.close_year(source, target, as_of=TODAY, attempt=2)) == 4


def test_rejected_publish_fails_close_without_blocking_other_jobs(source, target):
    append_extract_file(source.folder, "catalogo", [bracket(3, 150, 300, 2)])
    with pytest.raises(PublishRefused) as exc_info:
        year_end.close_year(source, target, as_of=TODAY)
    assert list(exc_info.value.figures) == ["advance_levy_detail"]
    assert not target.current().tables
    assert target.child("card_points_detail").read("points_detail").count() == 1
    assert collect_sorted_rows(exc_info.value.draft.read("control_totals"))[:2] == [
        ("advance_levy_detail", 1, 200, 0, False),
        ("card_points_detail", 1, 200, 250, True),
    ]


def test_rebuilds_table_overwritten_by_another_year(source, target):
    append_extract_file(
        source.folder, "transaccion_tarjeta", [make_transaction(2, 7, day="2024-05-05")]
    )
    year_end.close_year(source, target, as_of=TODAY)
    rebuild_points(source, target.child("card_points_detail"), year=2024)

    assert list(year_end.close_year(source, target, as_of=TODAY)) == [
        "card_points_detail"
    ]
    assert collect_sorted_rows(target.read("control_totals"))[1] == (
        "card_points_detail",
        1,
        200,
        250,
        True,
    )


def test_listing_export_fails_when_job_output_is_missing(source, target):
    rebuild_points(source, target.child("card_points_detail"), year=2025)
    with pytest.raises(PublishRefused) as exc_info:
        export_listings(target)
    assert "advance_levy_detail" in exc_info.value.figures["missing"]
    assert not target.current().tables


def test_rejected_levy_is_listed_as_draft_with_untruncated_ids_and_line_numbers(source):
    max_id = 2**63 - 1
    append_extract_file(source.folder, "catalogo", [bracket(3, 150, 300, 2)])
    append_extract_file(
        source.folder, "transaccion_tarjeta", [make_transaction(max_id, 900, ADVANCE)]
    )
    listings_df = ask(job_listings_export, source)
    line_numbers, lines = zip(
        *collect_sorted_rows(
            listings_df.filter("listing = 'levy_detail'").drop("listing")
        )
    )

    assert listings_df.select("listing").distinct().count() == 8
    assert line_numbers == tuple(range(1, 11))
    assert lines[0] == "APORTE POR AVANCE (BORRADOR NO PUBLICADO)"
    assert [line.split()[3] for line in lines[4:6]] == ["1", str(max_id)]
    assert lines[-1] == "Total LEVY: $9"


def test_listing_row_counts_and_totals_match_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    listing_rows = job_listings_export(spark, data_dir).collect()
    listing_specs = {
        "rewards": ("loyalty_rewards", "reward", "$"),
        "fines": ("late_payment_fines", "fine", "$"),
        "assignments": ("service_assignment", "visits", ""),
        "destinations": ("assignment_distribution", "doctors", ""),
        "points_detail": ("card_points_detail", "points", ""),
        "points_monthly": ("card_points_monthly", "purchase_points", ""),
        "levy_detail": ("advance_levy_detail", "levy", "$"),
        "levy_monthly": ("advance_levy_monthly", "total_levy", "$"),
    }
    assert {row.listing for row in listing_rows} == set(listing_specs)
    for listing, (query, column, symbol) in listing_specs.items():
        sql = f"SELECT count(*), sum({column}) FROM ({load_equivalent_sql(discover_queries()[query])})"
        with connect_duckdb(data_dir) as connection:
            ((count, total),) = connection.sql(sql).fetchall()
        lines = [row.text_line for row in listing_rows if row.listing == listing]
        assert f"Total registros: {count}" in lines
        assert f"Total {column.upper()}: {symbol}{total:,}" in lines
        separator = next(line for line in lines if line.startswith("---"))
        assert (
            sum(len(line) == len(separator) and line != separator for line in lines)
            == count + 1
        )

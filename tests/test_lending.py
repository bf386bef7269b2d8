"""Tests for rewards, deferrals and installment schedules, covering edge cases and reruns."""

from datetime import date
from decimal import Decimal

import pytest

from cuadra.plans.lending import deferrals, rewards, schedule
from cuadra.plans.lending.statements import export_statements
from cuadra.sources.fixed_width import Cell
from tests.building import (
    ask,
    catalog,
    append_extract_file,
    read_lines,
    make_numbered_rows,
    collect_sorted_rows,
    collect_column,
)

TODAY = date(2025, 12, 15)


def make_reward_tables(*names):
    customers = [{"pnombre": name} for name in ("Ana", "Bruno", "Cleo", "cleo")]
    loan = {"nro_cliente": 1, "monto_solicitado": 25}
    requests = [{"tipo": "PREMIO", "nombre": name} for name in names]
    return {
        "catalogo": catalog(cod_tipo_cliente={1: "Jubilados"}),
        "cliente": make_numbered_rows(
            "nro_cliente", *customers, numrun=1, appaterno="Paz", cod_tipo_cliente=1
        ),
        "credito_cliente": make_numbered_rows("nro_solic_credito", loan, loan),
        "solicitud_cliente": make_numbered_rows("id_solicitud", *requests),
    }


def test_unresolved_names_are_reported_without_blocking_other_rewards(extracts, target):
    source = extracts(
        **make_reward_tables(
            "ANA  PAZ ", "ANA  PAZ ", "BRUNO  PAZ ", "CLEO  PAZ ", "Ana"
        )
    )
    metrics = rewards.award_rewards(source, target)
    assert collect_sorted_rows(
        target.read("rewards"), "nro_cliente", "total_credit", "reward"
    ) == [
        (1, 50, 2),
        (2, 0, 0),
    ]
    assert collect_sorted_rows(
        target.read("unserved_requests"), "id_solicitud", "reason"
    ) == [
        (4, "AMBIGUOUS"),
        (5, "NOT_FOUND"),
    ]
    assert metrics["rewards"] == {"row_count": 2, "total_credit": 50, "total_reward": 2}


def test_rerun_upserts_only_requested_rewards(extracts, target):
    rewards.award_rewards(
        extracts(**make_reward_tables("ANA  PAZ ", "BRUNO  PAZ ")), target
    )
    for _ in range(2):
        rewards.award_rewards(
            extracts(**make_reward_tables("ANA  PAZ ")), target, rate=Decimal("0.5")
        )
        assert collect_sorted_rows(target.read("rewards"), "nro_cliente", "reward") == [
            (1, 25),
            (2, 0),
        ]


def test_rerun_rewrites_only_affected_key_ranges_and_totals_all_rewards(
    extracts, target
):
    def run_rewards(name: str, rate: str) -> tuple[dict, set[str]]:
        source = extracts(**make_reward_tables(name))
        metrics = rewards.award_rewards(source, target, rate=Decimal(rate))
        return metrics["rewards"], set(target.current().folders("rewards"))

    empty_metrics, _ = run_rewards("NOBODY", "0.1")
    _, first_dirs = run_rewards("ANA  PAZ ", "0.1")
    insert_metrics, second_dirs = run_rewards("BRUNO  PAZ ", "0.1")
    update_metrics, third_dirs = run_rewards("ANA  PAZ ", "0.5")

    assert empty_metrics == {"row_count": 0, "total_credit": 0, "total_reward": 0}
    assert insert_metrics == {"row_count": 2, "total_credit": 50, "total_reward": 5}
    assert update_metrics == insert_metrics | {"total_reward": 25}
    assert (
        first_dirs < second_dirs
        and second_dirs & third_dirs == second_dirs - first_dirs
    )


def test_suggests_customer_for_misspelled_name(extracts):
    input_names = [
        "ANA  PAZ ",
        " a\u0301na paz",
        "BRUNO PAS",
        "CLEO PA",
        "BRUNA PAS",
        None,
    ]
    suggestions_df = ask(
        rewards.reward_name_suggestions, extracts(**make_reward_tables(*input_names))
    )
    assert collect_sorted_rows(
        suggestions_df, "id_solicitud", "typos", "status", "nro_cliente"
    ) == [
        (2, 0, "FOUND", 1),
        (3, 1, "FOUND", 2),
        (4, 1, "AMBIGUOUS", None),
        (5, None, "NOT_FOUND", None),
        (6, None, "NOT_FOUND", None),
    ]


def request(loan, installment_count, customer=1):
    return {
        "tipo": "POSTERGACION",
        "nro_solic_credito": loan,
        "cuotas_postergar": installment_count,
        "nro_cliente": customer,
    }


def make_installment(number, due_date, amount=100_000, loan=1):
    return {
        "nro_solic_credito": loan,
        "nro_cuota": number,
        "fecha_venc_cuota": due_date,
        "valor_cuota": amount,
        "saldo_por_pagar": amount,
    }


def test_deferral_rejection_reports_first_failed_rule(extracts):
    loan_types = [{"cod_credito": loan_type} for loan_type in (1, 2, 3, 4, 1, 1)]
    cases = [
        (request(99, 1), "CREDIT_NOT_FOUND", None),
        (request(1, 3, customer=2), "WRONG_OWNER", -20001),
        (request(1, 3), "BAD_COUNT", -20002),
        (request(2, 2), "BAD_COUNT", -20003),
        (request(3, None), "BAD_COUNT", -20004),
        (request(4, 1), "BAD_TYPE", -20005),
        (request(6, 1), "NO_INSTALLMENTS", None),
        (request(6, 1), "NO_INSTALLMENTS", None),
        (request(5, 1), "REPEATED_REQUEST", None),
        (request(5, 2, customer=None), "REPEATED_REQUEST", None),
    ]
    source = extracts(
        credito_cliente=make_numbered_rows(
            "nro_solic_credito", *loan_types, nro_cliente=1
        ),
        cuota_credito=[
            make_installment(1, "2025-01-05", loan=loan) for loan in range(1, 6)
        ],
        solicitud_cliente=make_numbered_rows(
            "id_solicitud", *(row for row, _, _ in cases), request(1, 1)
        ),
    )
    rejected = collect_sorted_rows(
        ask(deferrals.deferral_rejects, source).drop("nro_solic_credito")
    )
    assert rejected == [
        (request_id, *case[1:]) for request_id, case in enumerate(cases, 1)
    ]


@pytest.fixture
def mortgage(extracts):
    """Build extracts for a repeat borrower who defers two installments.

    The highest-numbered installment does not have the latest due date.
    """
    terms = {"cod_credito": 1, "nro_cliente": 1, "fecha_solic_cred": "2024-03-01"}
    return extracts(
        credito_cliente=make_numbered_rows("nro_solic_credito", {}, {}, **terms),
        cuota_credito=[
            make_installment(11, "2025-02-28", 7),
            *[make_installment(12, "2025-01-31")] * 2,
        ],
        solicitud_cliente=make_numbered_rows("id_solicitud", request(1, 2)),
    )


def test_deferral_adds_installments_and_forgives_last_original(mortgage, target):
    for _ in range(2):
        deferrals.apply_deferrals(mortgage, target, as_of=TODAY)
        assert collect_sorted_rows(
            target.read("schedule").drop("nro_solic_credito")
        ) == [
            (11, date(2025, 2, 28), 7, None, None, 7, None, "KEPT"),
            (
                12,
                date(2025, 1, 31),
                100_000,
                date(2025, 1, 31),
                100_000,
                0,
                2,
                "FORGIVEN",
            ),
            (13, date(2025, 3, 31), 100_500, None, None, 100_500, None, "ADDED"),
            (14, date(2025, 4, 30), 100_500, None, None, 100_500, None, "ADDED"),
        ]


def test_deferral_already_in_extract_is_not_reapplied(mortgage, target):
    deferrals.apply_deferrals(mortgage, target, as_of=TODAY)
    booked_installments = [
        make_installment(13, "2025-03-31"),
        make_installment(14, "2025-04-30"),
    ]
    append_extract_file(mortgage.folder, "cuota_credito", booked_installments)
    deferrals.apply_deferrals(mortgage, target, as_of=TODAY)
    assert collect_column(target.read("schedule"), "action") == ["KEPT"] * 4

    append_extract_file(
        mortgage.folder, "solicitud_cliente", [{"id_solicitud": 2, **request(1, 1)}]
    )
    deferrals.apply_deferrals(mortgage, target, as_of=TODAY)
    assert collect_column(
        target.read("schedule").filter("action = 'ADDED'"), "nro_cuota"
    ) == [15]


def test_deferral_withdrawn_after_second_request_is_reported_once(mortgage, target):
    deferrals.apply_deferrals(mortgage, target, as_of=TODAY)
    append_extract_file(
        mortgage.folder, "solicitud_cliente", [{"id_solicitud": 2, **request(1, 1)}]
    )
    for newly_withdrawn in (1, 0):
        metrics = deferrals.apply_deferrals(mortgage, target, as_of=TODAY)
        assert metrics["withdrawn_requests"] == {"row_count": newly_withdrawn}
        assert collect_sorted_rows(target.read("withdrawn_requests")) == [(1, 1)]


def test_statements_are_exported_in_order_without_truncation(mortgage, target):
    oversized_rows = [
        make_installment(n, None, "-1234567890123.25", loan=123456789012)
        for n in (2, 1)
    ]
    append_extract_file(mortgage.folder, "cuota_credito", oversized_rows)
    deferrals.apply_deferrals(mortgage, target, as_of=TODAY)
    lines = read_lines(export_statements(target)["folder"])

    assert [line.split() for line in lines[:12]] == [
        "DETALLE DE CUOTAS DEL CRÉDITO 1:".split(),
        ["=" * 73],
        "NRO_SOLIC NRO_CUOTA FECHA_VENC VALOR_CUOTA FECHA_PAGO".split()
        + "MONTO_PAGADO SALDO_POR_PAGAR COD_FORMA_PAGO".split(),
        ["-" * width for width in (10, 9, 11, 12, 11, 12, 15, 14)],
        "1 11 28/02/2025 7 PENDIENTE 0 7 -".split(),
        "1 12 31/01/2025 100,000 31/01/2025 100,000 0 2".split(),
        "1 13 31/03/2025 100,500 PENDIENTE 0 100,500 -".split(),
        "1 14 30/04/2025 100,500 PENDIENTE 0 100,500 -".split(),
        ["=" * 73],
        ["TOTALES:"],
        ["301,007", "100,000", "201,007"],
        ["=" * 73],
    ]
    assert [len(line) for line in lines[2:8]] == [101] * 6
    assert lines[16].split()[:3] == ["123456789012", "1", "-1,234,567,890,123"]
    assert lines[20] == f"{'':43}-2,469,135,780,247 {0:>12} -2,469,135,780,247"
    stored_rows = collect_sorted_rows(target.read("statement_lines"))
    assert [row[1:] for row in stored_rows] == list(
        zip([*range(1, 13), *range(1, 11)], lines)
    )


def test_exported_files_match_returned_lines(extracts, target):
    oversized_row = make_installment(2, None, "-1234567890123.5", loan=123456789012)
    source = extracts(
        cuota_credito=[
            *[make_installment(1, "2025-01-31", "1199.5")] * 2,
            oversized_row,
        ]
    )
    schedule.export_schedule(
        extracts(cuota_credito=[make_installment(9, None)]), target
    )
    schedule.export_schedule(source, target)
    (folder,) = target.current().folders("schedule_text")
    lines = sorted(read_lines(folder))
    assert lines == sorted(
        collect_column(ask(schedule.schedule_lines, source), "text_line")
    )
    assert [len(line) for line in lines] == [101, 101]
    assert lines[0].split() == [
        "1",
        "1",
        "31/01/2025",
        "1,200",
        "PENDIENTE",
        "0",
        "1,200",
        "-",
    ]
    assert lines[1].split()[:3] == ["1234567890", "2", "-1,234,567,8"]


def test_export_has_one_line_per_key_including_null_and_truncated_keys(extracts):
    keys = [
        (None, None),
        (None, 1),
        (1, None),
        (1, 1),
        (123456789012, 1),
        (123456789013, 1),
    ]
    rows = [make_installment(number, None, loan=loan) for loan, number in keys]
    source = extracts(cuota_credito=[*rows, *rows, make_installment(1, None, 7)])
    lines = collect_sorted_rows(ask(schedule.schedule_lines, source))

    assert [line[:2] for line in lines] == keys
    assert lines[0][2].split() == ["100,000", "PENDIENTE", "0", "100,000", "-"]
    assert lines[-1][2] == lines[-2][2]
    assert collect_sorted_rows(ask(schedule.schedule_lines, extracts())) == []


def test_export_is_range_partitioned_by_installment_key(extracts, target, large_tables):
    keys = [(loan, number) for loan in range(1, 41) for number in range(1, 25)]
    rows = [
        make_installment(number, None, loan=loan) for loan, number in reversed(keys)
    ]
    schedule.export_schedule(extracts(cuota_credito=rows * 2), target)

    files = sorted(target.read("schedule_lines").inputFiles())
    stored_keys = [
        row[:2] for file in files for row in target.spark.read.parquet(file).collect()
    ]
    assert len(files) > 1 and stored_keys == keys


def test_lines_are_formatted_once_for_files_and_table(extracts, target):
    formatter_calls = []

    def format_as_blank(value):
        formatter_calls.append(value)
        return value.cast("string").substr(1, 0)

    layout = [Cell("valor_cuota", 2, format_as_blank), Cell("nro_cuota", 3)]
    source = extracts(
        cuota_credito=[make_installment(1, None), make_installment(None, None)]
    )
    result_rows = collect_sorted_rows(
        ask(schedule.schedule_lines, source, layout=layout)
    )
    assert len(formatter_calls) == 1
    assert result_rows == [(1, None, "      "), (1, 1, "   1  ")]

    folder = schedule.export_schedule(source, target, layout=layout)["folder"]
    assert sorted(read_lines(folder)) == ["      ", "   1  "]

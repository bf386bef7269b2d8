"""Tests for card points, levies and transaction quarantine."""

import pytest

from cuadra import PublishRefused
from cuadra.plans.cards import levy, points, quarantine
from tests.building import (
    ask,
    catalog,
    append_extract_file,
    collect_sorted_rows,
    collect_column,
)
from tests.samples import (
    ADVANCE,
    BRACKETS,
    CARD_TABLES,
    PAYMENT,
    bracket,
    make_transaction,
)


def write_card_extracts(extracts, *transactions, **tables):
    return extracts(**(CARD_TABLES | tables), transaccion_tarjeta=list(transactions))


def test_points_at_band_boundaries(extracts):
    expected = {
        19_999: 250,
        20_000: 300,
        50_000: 300,
        "50000.50": 250,
        50_001: 550,
        100_000: 550,
    }
    expected |= {100_001: 700, -5: 250, None: 250}
    purchases = [
        make_transaction(number, amount) for number, amount in enumerate(expected)
    ]
    non_purchases = [
        make_transaction(20, 200_000, ADVANCE),
        make_transaction(21, 200_000, PAYMENT),
    ]
    detail_df = ask(
        points.card_points_detail,
        write_card_extracts(extracts, *purchases, *non_purchases),
    )
    assert collect_column(detail_df, "points", by="nro_transaccion") == [
        *expected.values(),
        250,
        0,
    ]


def test_rebuild_includes_late_arriving_rows_in_detail_and_summary(extracts, target):
    source = write_card_extracts(
        extracts, make_transaction(1, 100), make_transaction(2, 100, day="2024-12-31")
    )
    points.rebuild_points(source, target, year=2025)
    append_extract_file(
        source.folder,
        "transaccion_tarjeta",
        [make_transaction(1, 100), make_transaction(3, 50)],
    )
    metrics = points.rebuild_points(source, target, year=2025)
    assert metrics == {
        "points_detail": {"row_count": 2},
        "points_monthly": {"row_count": 1},
    }
    assert collect_sorted_rows(target.read("points_monthly")) == [
        ("032025", 150, 500, 0, 0, 0, 0)
    ]


def test_rerun_picks_up_new_catalog_codes(extracts):
    source = write_card_extracts(extracts, make_transaction(1, 100, kind=77))
    assert points.compute_points_for_year(source, 2025).isEmpty()
    append_extract_file(
        source.folder,
        "catalogo",
        catalog(cod_tptran_tarjeta={77: "Avance en Efectivo"}),
    )
    assert collect_column(points.compute_points_for_year(source, 2025), "points") == [
        250
    ]


def test_duplicate_national_id_does_not_double_count_points(extracts):
    duplicates = [
        {"nro_cliente": n, "numrun": 11, "dvrun": digit}
        for n, digit in ((2, "9"), (1, "K"))
    ]
    source = write_card_extracts(extracts, make_transaction(1, 100), cliente=duplicates)
    assert collect_sorted_rows(
        ask(points.card_points_detail, source), "dvrun", "points"
    ) == [("K", 250)]


def test_advance_without_cardholder_counts_toward_amount_but_not_levy(extracts, target):
    unbracketed = make_transaction(1, 10, ADVANCE)
    orphan = make_transaction(2, 1000, ADVANCE, card=404)
    source = write_card_extracts(
        extracts, unbracketed, orphan, make_transaction(3, 150, ADVANCE)
    )
    metrics = levy.rebuild_levy(source, target, year=2025)["levy_detail"]
    assert collect_column(target.read("levy_detail"), "levy", by="nro_transaccion") == [
        1,
        2,
    ]
    assert collect_sorted_rows(
        target.read("levy_monthly"), "total_amount", "total_levy"
    ) == [(1160, 3)]
    assert (metrics["row_count"], metrics["total_amount"], metrics["total_levy"]) == (
        2,
        160,
        3,
    )


@pytest.mark.parametrize(
    ("brackets", "amount"),
    [([*BRACKETS, bracket(3, 150, 300, 2)], 150), (BRACKETS[:1], 10)],
)
def test_invalid_brackets_leave_published_levies_unchanged(
    extracts, target, brackets, amount
):
    levy.rebuild_levy(
        write_card_extracts(extracts, make_transaction(1, 200, ADVANCE)),
        target,
        year=2025,
    )
    entries = [row for row in CARD_TABLES["catalogo"] if row not in BRACKETS] + brackets
    source = write_card_extracts(
        extracts, make_transaction(2, amount, ADVANCE), catalogo=entries
    )
    with pytest.raises(PublishRefused) as exc_info:
        levy.rebuild_levy(source, target, year=2025)
    assert collect_column(target.read("levy_detail"), "levy") == [2]
    assert collect_column(exc_info.value.draft.read("levy_detail"), "levy") == [None]


def test_quarantine_preserves_columns_and_records_all_reasons(extracts, target):
    invalid_row = make_transaction(2, None, kind=None, day=None, card=404)
    source = write_card_extracts(
        extracts, make_transaction(1, -5), invalid_row, invalid_row
    )
    for _ in range(2):
        quarantine.quarantine_transactions(source, target)
    columns = source.table("transaccion_tarjeta").columns
    assert target.read("clean_transactions").columns == columns
    assert target.read("quarantined_transactions").columns == [*columns, "reasons"]
    assert collect_column(target.read("clean_transactions"), "nro_transaccion") == [1]
    assert collect_column(target.read("quarantined_transactions"), "reasons") == [
        "NO_DATE,NO_AMOUNT,UNKNOWN_TYPE,UNKNOWN_CARD"
    ]


def test_levy_supports_large_number_of_brackets(extracts):
    extra_brackets = [
        bracket(10 + n, 10**6 + 10 * n, 10**6 + 10 * n + 9, n % 9)
        for n in range(10_002)
    ]
    advances = [
        make_transaction(1, 1_000_010, ADVANCE),
        make_transaction(2, 1_100_019, ADVANCE),
    ]
    advances.append(make_transaction(3, 1_100_020, ADVANCE))
    source = write_card_extracts(
        extracts, *advances, catalogo=CARD_TABLES["catalogo"] + extra_brackets
    )
    levies = collect_column(
        ask(levy.advance_levy_detail, source), "levy", by="nro_transaccion"
    )
    assert levies == [10_000, 22_000, 55_001]


@pytest.mark.parametrize("fault", [lambda df: df.limit(1), lambda df: df.union(df)])
def test_dropped_or_duplicated_rows_block_publish(extracts, target, monkeypatch, fault):
    source = write_card_extracts(
        extracts, make_transaction(1, 5), make_transaction(1, 5), make_transaction(2, 5)
    )
    quarantine.quarantine_transactions(source, target)
    faulty_df = fault(quarantine.screened_transactions(source))
    monkeypatch.setattr(quarantine, "screened_transactions", lambda _: faulty_df)
    with pytest.raises(PublishRefused):
        quarantine.quarantine_transactions(source, target)
    assert target.read("clean_transactions").count() == 2

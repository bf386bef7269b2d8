"""Tests comparing approximate aggregates with exact results on sample data and edge cases."""

from collections import Counter, defaultdict

import pytest

from cuadra import Extracts
from cuadra.plans.cards import estimates
from tests.building import ask
from tests.samples import ADVANCE, CARD_TABLES, make_transaction


@pytest.fixture(params=["sample", "odd rows"])
def source(request, spark, data_root, extracts):
    if request.param == "sample":
        return Extracts(spark, data_root / "sf0.01")
    rows = [make_transaction(n, n - 50, card=1000 + n) for n in range(400)]
    rows += [make_transaction(1, "9999999999999999.99", ADVANCE)] * 200
    rows += [
        make_transaction(2, None, kind=None, day=None),
        make_transaction(3, 1, day="1999-12-31"),
    ]
    null_amount_rows = [{**row, "monto_transaccion": None} for row in rows]
    return extracts(**CARD_TABLES, transaccion_tarjeta=null_amount_rows)


@pytest.fixture
def transactions(source):
    return source.table("transaccion_tarjeta").toArrow().to_pylist()


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_column_statistics(source, transactions):
    statistics = {
        r[0]: r[1:] for r in ask(estimates.approx_column_statistics, source).collect()
    }
    assert list(statistics) == list(transactions[0])
    for column, column_stats in statistics.items():
        values = [row[column] for row in transactions]
        assert column_stats == (
            len(values),
            values.count(None),
            approx_count(len(set(values) - {None})),
        )


def test_percentiles_are_observed_amounts_within_rank_tolerance(source, transactions):
    type_names = {
        r.codigo: r.nombre
        for r in source.catalog.entries("cod_tptran_tarjeta").collect()
    }
    amounts = defaultdict(list)
    for row in transactions:
        if (
            row["cod_tptran_tarjeta"] in type_names
            and row["monto_total_transaccion"] is not None
        ):
            amounts[type_names[row["cod_tptran_tarjeta"]]].append(
                row["monto_total_transaccion"]
            )
    percentiles = sorted(ask(estimates.approx_amount_quantiles, source).collect())
    assert len(percentiles) == 6 * len(amounts)
    assert percentiles == sorted(
        percentiles, key=lambda row: (row.transaction_type, row.amount)
    )
    for type_name, percentile, count, amount in percentiles:
        rank = count * percentile / 100
        tolerance = 0.002 * count + 1
        assert count == len(amounts[type_name]) and amount in amounts[type_name]
        assert sum(value < amount for value in amounts[type_name]) <= rank + tolerance
        assert sum(value <= amount for value in amounts[type_name]) >= rank - tolerance


def test_active_cardholders_are_counted_once_per_period(source, transactions):
    holder_by_card = {
        row.nro_tarjeta: row.numrun for row in source.table("tarjeta_cliente").collect()
    }
    holders_by_period = defaultdict(set)
    for row in transactions:
        day = row["fecha_transaccion"]
        holder = holder_by_card.get(row["nro_tarjeta"])
        if day and holder:
            for period in (f"{day:%Y-%m}", f"{day:%Y}", "ALL"):
                holders_by_period[period].add(holder)
    estimated_counts = dict(ask(estimates.approx_active_cardholders, source).collect())
    assert estimated_counts == {
        period: approx_count(len(holders))
        for period, holders in holders_by_period.items()
    }


def test_frequent_cards_include_all_heavy_hitters_and_exclude_rare_cards(
    source, transactions
):
    counts = Counter(row["nro_tarjeta"] for row in transactions)
    total = len(transactions)
    frequent_cards = ask(estimates.approx_frequent_cards, source).collect()
    assert {card for card in counts if counts[card] > total / 100} <= {
        row[0] for row in frequent_cards
    }
    for card, estimate, total_rows in frequent_cards:
        assert total_rows == total and counts[card] >= total / 200
        assert abs(estimate - counts[card]) <= total / 200

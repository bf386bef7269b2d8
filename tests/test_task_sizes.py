"""Test that deduplication task sizes stay bounded when the session has few shuffle partitions."""

import re

import pytest
from pyspark.sql import functions as F

from cuadra import Extracts
from cuadra.plans.cards.quarantine import quarantine_transactions, screened_transactions
from cuadra.plans.cards.segments import build_spending_features
from cuadra.plans.quality.counts import reconcile_counts
from tests.building import ask, make_numbered_rows, collect_sorted_rows, write_extracts
from tests.samples import ADVANCE, CARD_TABLES, PURCHASE

ROWS, CARDS = 1_200_000, 1_000
MAX_ROWS_PER_TASK = 450_000


@pytest.fixture(autouse=True, params=["200k", "-1"], ids=["broadcast", "shuffled"])
def two_partitions(request, configure):
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": request.param}
    configure({"spark.sql.shuffle.partitions": "2"} | broadcast_conf)


def write_card_extracts(spark, folder, card_expr, duplicate_ids_df):
    """Write synthetic transactions of amount 100, plus duplicates for ``duplicate_ids_df``.

    Card 0 has no match in the card table.
    """
    cardholders = [{"numrun": holder_id} for holder_id in range(1, CARDS)]
    write_extracts(
        folder,
        catalogo=CARD_TABLES["catalogo"],
        cliente=make_numbered_rows("nro_cliente", *cardholders),
        tarjeta_cliente=make_numbered_rows("nro_tarjeta", *cardholders),
    )
    spark.range(ROWS).union(duplicate_ids_df).selectExpr(
        f"{card_expr} AS nro_tarjeta",
        "id AS nro_transaccion",
        "DATE '2025-03-10' AS fecha_transaccion",
        f"IF(id < {ROWS // 4}, {ADVANCE}L, {PURCHASE}L) AS cod_tptran_tarjeta",
        "CAST(100 AS DECIMAL(18, 2)) AS monto_transaccion",
        "CAST(100 AS DECIMAL(18, 2)) AS monto_total_transaccion",
        "TIMESTAMP '2025-03-10 12:00:00' AS fecha_registro",
    ).write.mode("append").parquet(f"{folder}/transaccion_tarjeta.parquet")
    return Extracts(spark, folder)


@pytest.fixture(scope="module")
def even_cards(spark, tmp_path_factory):
    return write_card_extracts(
        spark, tmp_path_factory.mktemp("even"), f"id % {CARDS}", spark.range(9000)
    )


@pytest.fixture(scope="module")
def hot_card(spark, tmp_path_factory):
    card_expr = f"IF(id % 2 = 1, 7, id % {CARDS})"
    return write_card_extracts(
        spark, tmp_path_factory.mktemp("card"), card_expr, spark.range(9000)
    )


@pytest.fixture(scope="module")
def hot_copies(spark, tmp_path_factory):
    duplicate_ids_df = spark.range(ROWS // 2).selectExpr("7L AS id")
    return write_card_extracts(
        spark, tmp_path_factory.mktemp("copies"), f"id % {CARDS}", duplicate_ids_df
    )


@pytest.mark.parametrize("skew", ["even_cards", "hot_card", "hot_copies"])
def test_transactions_are_deduplicated_and_validated_with_bounded_task_size(
    request, skew
):
    validated_df = screened_transactions(request.getfixturevalue(skew))
    partition_counts_df = validated_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count("reasons")
    )
    _, row_counts, invalid_counts = zip(*partition_counts_df.collect(), strict=True)
    assert (sum(row_counts), sum(invalid_counts)) == (ROWS, ROWS // CARDS)
    assert max(row_counts) <= MAX_ROWS_PER_TASK


def test_quarantine_row_counts_reconcile_on_large_input(hot_copies, target):
    assert quarantine_transactions(hot_copies, target) == {
        "clean_transactions": {"row_count": ROWS - ROWS // CARDS},
        "quarantined_transactions": {"row_count": ROWS // CARDS},
    }


def min_card_shuffle_partitions(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return min(
        map(
            int, re.findall(r"Exchange hashpartitioning\(nro_tarjeta.*?, (\d+)\)", plan)
        )
    )


def test_spending_features_are_aggregated_with_bounded_task_size(even_cards):
    features_df = build_spending_features(even_cards)
    assert ROWS / min_card_shuffle_partitions(features_df) <= MAX_ROWS_PER_TASK
    assert collect_sorted_rows(features_df) == [
        (holder_id, ROWS // CARDS, 100, 0.25) for holder_id in range(1, CARDS)
    ]


@pytest.mark.parametrize("two_partitions", ["-1"], indirect=True)
@pytest.mark.parametrize("skew", ["even_cards", "hot_card"])
def test_spending_features_plan_buffers_each_transaction_once(request, skew):
    features_df = build_spending_features(request.getfixturevalue(skew))
    plan = features_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"HashAggregate.*nro_transaccion", plan)
    # One shuffle and one sort for each side of the join.
    assert plan.count("Exchange hashpartitioning(nro_tarjeta") == 2
    assert plan.count("Sort [nro_tarjeta") == 2


def test_reconciliation_counts_both_sides_with_bounded_task_size(even_cards):
    counts_df = ask(reconcile_counts, even_cards)
    assert ROWS / min_card_shuffle_partitions(counts_df) <= MAX_ROWS_PER_TASK
    unmatched_count = ROWS // CARDS
    assert collect_sorted_rows(counts_df)[0] == (
        "card_points_detail",
        ROWS,
        ROWS - unmatched_count,
        unmatched_count,
        False,
    )

"""Test streams across micro-batches, restarts and failures between publish and offset commit."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cuadra import Extracts
from cuadra.sources.store import Release
from cuadra.streaming import cards, rewards, sales, visits
from tests.building import (
    catalog,
    append_extract_file,
    make_records,
    collect_sorted_rows,
)
from tests.samples import ADVANCE, CARD_TABLES, make_sale, make_transaction, make_visit


def run_one_batch_and_stop(run_stream, source, target, monkeypatch, *, published):
    """Run one micro-batch and inject a failure just after or just before publishing its release."""
    original_publish = Release.publish

    def interrupt_publish(release):
        if published:
            original_publish(release)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Release, "publish", interrupt_publish)
        run_stream(source, target)


@pytest.mark.parametrize("published", [True, False])
def test_points_are_counted_once_despite_restart_and_late_duplicates(
    extracts, target, monkeypatch, published
):
    first_txn = make_transaction(1, 20_000)
    source = extracts(**CARD_TABLES, transaccion_tarjeta=[first_txn] * 3)
    run_one_batch_and_stop(
        cards.follow_points, source, target, monkeypatch, published=published
    )
    late_txns = [
        first_txn,
        make_transaction(2, None),
        make_transaction(3, 5, day="2019-01-01"),
    ]
    append_extract_file(
        source.folder,
        "transaccion_tarjeta",
        [*late_txns, make_transaction(4, 5, day=None)],
    )
    assert cards.follow_points(source, target) == {"batches": 2}
    assert collect_sorted_rows(
        target.read("points_by_month").drop("transaction_type")
    ) == [
        ("012019", 1, 5, 250),
        ("032025", 2, 20_000, 550),
    ]


def test_each_levy_is_appended_once(extracts, target, monkeypatch):
    first_txn = make_transaction(1, 200, ADVANCE)
    source = extracts(
        **CARD_TABLES, transaccion_tarjeta=[first_txn, make_transaction(2, 200)]
    )
    run_one_batch_and_stop(
        cards.follow_levies, source, target, monkeypatch, published=True
    )
    append_extract_file(
        source.folder,
        "transaccion_tarjeta",
        [first_txn, make_transaction(3, 50, ADVANCE)],
    )
    for _ in range(2):
        cards.follow_levies(source, target)
    assert collect_sorted_rows(target.read("levies"), "nro_transaccion", "levy") == [
        (1, 2),
        (3, 3),
    ]


def test_sequential_streams_can_share_target(extracts, target):
    source = extracts(
        **CARD_TABLES, transaccion_tarjeta=[make_transaction(1, 200, ADVANCE)]
    )
    cards.follow_points(source, target)
    cards.follow_levies(source, target)
    assert [target.read(table).count() for table in ("points_by_month", "levies")] == [
        1,
        1,
    ]


def test_resuming_stream_without_checkpoint_raises(extracts, target):
    with target.release() as release:
        release.marks["sales batches"] = 3
    with pytest.raises(FileNotFoundError, match="new target"):
        sales.follow_sales(extracts(), target)


def test_running_stream_ingests_new_files(spark, extracts, target):
    def wait_for_batches(count):
        deadline = time.monotonic() + 120
        while target.current().marks.get("sales batches") != count:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    source = extracts(venta=[make_sale(1, 1, 10)])
    with ThreadPoolExecutor(1) as executor:
        stream_future = executor.submit(
            sales.follow_sales, source, target, every="1 second"
        )
        try:
            wait_for_batches(1)
            append_extract_file(source.folder, "venta", [make_sale(1, 2, 30)])
            wait_for_batches(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(
        target.read("monthly_sales"), "sale_count", "revenue"
    ) == [(1, 30)]


def test_repeat_requests_increment_count_without_increasing_reward(
    extracts, target, monkeypatch
):
    def make_request(request_id, name, day):
        timestamp = f"2025-12-{day:02d} 10:00"
        return {
            "id_solicitud": request_id,
            "tipo": "PREMIO",
            "nombre": name,
            "fecha_registro": timestamp,
        }

    source = extracts(
        catalogo=catalog(cod_tipo_cliente={1: "Jubilados"}),
        cliente=[
            {"nro_cliente": n, "pnombre": f"c{n}", "cod_tipo_cliente": 1}
            for n in (1, 2)
        ],
        credito_cliente=[
            {"nro_solic_credito": 1, "nro_cliente": 1, "monto_solicitado": 100}
        ],
        solicitud_cliente=[
            make_request(1, "C1   ", 9),
            make_request(2, "C2   ", 9),
            make_request(3, "?", 9),
        ],
    )
    run_one_batch_and_stop(
        rewards.follow_reward_requests, source, target, monkeypatch, published=True
    )
    append_extract_file(
        source.folder, "solicitud_cliente", [make_request(4, "C1   ", 2)]
    )
    rewards.follow_reward_requests(source, target)
    assert collect_sorted_rows(
        target.read("rewards"), "nro_cliente", "requests", "last_request", "reward"
    ) == [
        (1, 2, 1, 3),
        (2, 1, 2, 0),
    ]
    assert collect_sorted_rows(
        target.read("unserved_requests"), "id_solicitud", "reason"
    ) == [(3, "NOT_FOUND")]


def test_monthly_sales_exclude_superseded_versions(extracts, target, monkeypatch):
    source = extracts(
        venta=[
            make_sale(1, 1, 900),
            make_sale(2, 2, 10),
            make_sale(3, 1, 7, day="2025-01-05"),
        ]
    )
    run_one_batch_and_stop(
        sales.follow_sales, source, target, monkeypatch, published=True
    )
    corrections = [
        make_sale(1, 2, 15),
        make_sale(2, 1, 999),
        make_sale(3, 2, 7, day=None),
        make_sale(1, 2, 15),
    ]
    append_extract_file(source.folder, "venta", corrections)
    sales.follow_sales(source, target)
    assert collect_sorted_rows(target.read("monthly_sales")) == [
        ("09/2025", 2, 25, Decimal("12.5"), 15, 10)
    ]


def test_batch_rewrites_only_affected_month_partitions(extracts, target):
    def ingest_sales(*rows):
        append_extract_file(source.folder, "venta", list(rows))
        sales.follow_sales(source, target)
        return set(target.current().folders("sale_amounts"))

    source = extracts()
    initial_folders = ingest_sales(
        make_sale(1, 1, 10), make_sale(2, 1, 20, day="2025-01-05")
    )
    summary_folders = target.current().folders("monthly_sales")
    assert ingest_sales(make_sale(1, 1, 10)) == initial_folders
    assert target.current().folders("monthly_sales") == summary_folders
    assert [
        folder[-7:] for folder in initial_folders - ingest_sales(make_sale(3, 1, 5))
    ] == ["09-2025"]
    revenues = collect_sorted_rows(target.read("monthly_sales"), "month_key", "revenue")
    assert revenues == [("01/2025", 20), ("09/2025", 15)]


def test_folio_range_filter_skips_gap_between_old_and_new_sales(spark):
    log_df = spark.range(100_000).toDF("folio")
    batch_df = log_df.filter("folio = 7 OR folio >= 99000")
    assert log_df.filter(sales._folio_range_filter(batch_df)).count() == 1001
    assert log_df.filter(sales._folio_range_filter(batch_df.limit(0))).isEmpty()


def test_request_rewrites_only_affected_rewards_partition(extracts, target):
    def ingest_requests(*requests):
        rows = make_records("id_solicitud nombre", *requests, tipo="PREMIO")
        append_extract_file(source.folder, "solicitud_cliente", rows)
        rewards.follow_reward_requests(source, target, keys_per_range=1)
        return set(target.current().folders("rewards"))

    source = extracts(
        catalogo=catalog(cod_tipo_cliente={1: "Jubilados"}),
        cliente=make_records(
            "nro_cliente pnombre", (1, "a"), (11, "b"), cod_tipo_cliente=1
        ),
    )
    initial_folders = ingest_requests((1, "A   "), (2, "B   "))
    assert ingest_requests((3, "nobody")) == initial_folders
    assert [
        folder[-3:] for folder in initial_folders - ingest_requests((4, "B   "))
    ] == ["=11"]
    assert collect_sorted_rows(target.read("rewards"), "nro_cliente", "requests") == [
        (1, 1),
        (11, 2),
    ]


def test_deduplication_reads_seen_keys_only_for_months_in_batch(extracts, target):
    march_txn = make_transaction(1, 200, ADVANCE)
    may_txn = make_transaction(2, 300, ADVANCE, day="2025-05-01")
    source = extracts(**CARD_TABLES, transaccion_tarjeta=[march_txn, may_txn])
    cards.follow_levies(source, target)
    (file,) = Path(target.path).glob("*/levies_seen/*2025-03/*.parquet")
    file.write_bytes(b"damaged on purpose, so that opening this file fails")
    append_extract_file(
        source.folder,
        "transaccion_tarjeta",
        [may_txn, may_txn | {"nro_transaccion": 3}],
    )
    cards.follow_levies(source, target)
    assert collect_sorted_rows(target.read("levies"), "nro_transaccion") == [
        (1,),
        (2,),
        (3,),
    ]
    assert not list(Path(target.path).glob("_checkpoints/*/state"))


def test_each_visit_is_loaded_or_quarantined_exactly_once(
    extracts, target, monkeypatch
):
    undated_visit = make_visit(2, fecha_atencion=None, tipo_atencion="otra")
    source = extracts(
        cliente=CARD_TABLES["cliente"],
        empleado=[
            {"id_emp": 1, "numrun_emp": 21, "medico": {}},
            {"id_emp": 2, "numrun_emp": 22},
        ],
        atencion=[make_visit(1), undated_visit],
    )
    run_one_batch_and_stop(
        visits.follow_visits, source, target, monkeypatch, published=True
    )
    append_extract_file(
        source.folder,
        "atencion",
        [make_visit(1), undated_visit, make_visit(3, med_run=22)],
    )
    visits.follow_visits(source, target)
    assert collect_sorted_rows(target.read("visits"), "ate_id") == [(1,)]
    assert collect_sorted_rows(
        target.read("quarantined_visits"), "ate_id", "status"
    ) == [
        (2, "MISSING_VALUE"),
        (3, "UNKNOWN_DOCTOR"),
    ]


def test_missing_source_raises_and_empty_source_yields_empty_tables(
    spark, target, tmp_path
):
    with pytest.raises(FileNotFoundError):
        sales.follow_sales(Extracts(spark, tmp_path), target)
    Path(tmp_path, "venta.parquet").mkdir()
    assert sales.follow_sales(Extracts(spark, tmp_path), target) == {"batches": 0}
    assert target.read("monthly_sales").isEmpty()

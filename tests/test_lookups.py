"""Tests for lookup and upsert I/O: Z-order layouts, key ranges and bracket joins."""

import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra import Store
from cuadra.functions.arrays import count_leading_matches, prefix_sums
from cuadra.operators.joins import join_bracket
from cuadra.plans.cards.levy import levy_tariff_review
from cuadra.plans.clinic import lookups
from cuadra.sources.interleaved import ZOrderLayout, find_rows_by_value
from cuadra.sources.keyed import KeyedTable
from tests.building import (
    ask,
    collect_rows,
    make_records,
    collect_sorted_rows,
    table,
    collect_column,
)
from tests.samples import ADVANCE, CARD_TABLES, bracket, make_transaction, make_visit


def count_scanned_rows(df: DataFrame) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def get_row_group_ranges(df: DataFrame, column: str) -> list[tuple]:
    footers = [
        pq.read_metadata(file.removeprefix("file://")) for file in df.inputFiles()
    ]
    row_groups = [
        footer.row_group(n) for footer in footers for n in range(footer.num_row_groups)
    ]
    statistics = [
        group.column(df.columns.index(column)).statistics for group in row_groups
    ]
    return [(stats.min, stats.max) for stats in statistics]


def test_patient_and_doctor_lookups_skip_most_row_groups(spark, extracts, target):
    rng = random.Random(1)
    # Skewed input: unevenly spaced IDs, and one doctor with a third of the visits.
    patients = [int(1.001**n) + n for n in range(20_000)]
    doctors = [*range(2000), *[700] * 1000]
    visits = [
        {"ate_id": n, "pac_run": rng.choice(patients), "med_run": rng.choice(doctors)}
        for n in range(64_000)
    ]
    lookups.store_clinic_lookups(
        extracts(atencion=visits + visits[:500]), target, group_rows=250
    )

    snapshot = Store(spark.newSession(), target.path).current()
    assert snapshot.read("atencion").count() == 64_000
    for column in lookups.VISIT_LOOKUP_COLUMNS:
        ranges = get_row_group_ranges(snapshot.read("atencion"), column)
        values = [row[column] for row in visits[:300] if row[column] != 700]
        assert len(ranges) >= 256
        assert (
            max(sum(low <= v <= high for low, high in ranges) for v in values)
            < len(ranges) / 5
        )
        for value in values[:3]:
            matched_df = find_rows_by_value(snapshot, "atencion", column, value)
            expected_ids = [row["ate_id"] for row in visits if row[column] == value]
            assert collect_column(matched_df, "ate_id", by="ate_id") == expected_ids
            assert count_scanned_rows(matched_df) <= min(
                64_000 / 8, 250 * (len(expected_ids) + 2)
            )


def test_lookup_matches_exactly_and_failed_run_leaves_store_unchanged(extracts, target):
    requests = [
        (1, 5, "A"),
        (1, 5, "A"),
        (2, 5, "a"),
        (3, None, "A "),
        (4, 6, ""),
        (7, 6, None),
    ]
    source = extracts(
        atencion=[make_visit(1, diagnostico=""), make_visit(2, pac_run=None)],
        solicitud_examen=make_records("nro_fila ate_id examen_codigo", *requests),
    )
    assert lookups.store_clinic_lookups(source, target) == {
        "atencion": 2,
        "solicitud_examen": 5,
    }
    with pytest.raises(ValueError):
        lookups.store_clinic_lookups(extracts(), target, requests_by=[])

    def find_row_ids(column, value):
        matched_df = find_rows_by_value(
            target.current(), "solicitud_examen", column, value
        )
        return collect_column(matched_df, "nro_fila", by="nro_fila")

    codes = "A", "A ", "", None
    assert [find_row_ids("examen_codigo", code) for code in codes] == [
        [1],
        [3],
        [],
        [4, 7],
    ]
    assert [find_row_ids("ate_id", visit_id) for visit_id in (5, None, 404)] == [
        [1, 2],
        [3],
        [],
    ]
    assert collect_sorted_rows(target.read("atencion")) == collect_sorted_rows(
        source.table("atencion")
    )
    with pytest.raises(LookupError):
        find_row_ids("resultados", "x")
    assert collect_sorted_rows(ask(lookups.clinic_lookup_store, source))[:4] == [
        ("atencion", "med_run", "21", 2, 1, 2),
        ("atencion", "pac_run", None, 1, 2, 2),
        ("atencion", "pac_run", "11", 1, 1, 1),
        ("solicitud_examen", "ate_id", None, 1, 3, 3),
    ]


def test_z_order_layout_splits_skewed_keys_across_files(spark, target, large_tables):
    df = spark.range(8000).selectExpr("id", "if(id < 6000, 1, id) AS a", "'x' AS b")
    with target.release() as release:
        ZOrderLayout(["a", "b"]).write(df, release, "rows")
    rows_per_file = collect_column(
        target.read("rows").groupBy("_metadata.file_name").count(), "count"
    )
    assert sum(rows_per_file) == 8000 and max(rows_per_file) < 2000


@pytest.mark.parametrize("size", [0, 7])
def test_z_order_layout_drops_only_exact_duplicates(spark, target, large_tables, size):
    # IDs may be duplicated or null, and a hash cannot distinguish which of two columns is null.
    rows = [(1, 5, "x", None), (1, 5, None, "x"), (1, 5, "x", ""), (1, 6, "x", None)]
    rows = [
        *rows,
        (None, 5, "x", None),
        (5, None, "x", None),
        (None, None, None, None),
    ][:size]
    duplicated_df = table(
        spark, "id long, a long, b string, c string", rows * 3
    ).repartition(4)
    with target.release() as release:
        ZOrderLayout(["a", "b"]).write(duplicated_df, release, "rows")
    assert Counter(collect_sorted_rows(target.read("rows"))) == Counter(rows)


def upsert_and_get_folders(target: Store, keys, version: int) -> set[str]:
    updates_df = table(
        target.spark, "key long, version int", [(key, version) for key in keys]
    )
    with target.release() as release:
        KeyedTable(release, "rows", "key", keys_per_range=100).upsert(updates_df)
    return set(target.current().folders("rows"))


def test_upserting_sparse_new_keys_does_not_rewrite_existing_ranges(target):
    dirs_before = upsert_and_get_folders(target, range(200), 1)
    sparse_keys = [n * 10**16 + 300 for n in range(-150, 150)]
    dirs_after = upsert_and_get_folders(target, sparse_keys, 2)

    assert (len(dirs_before), len(dirs_after)) == (2, 6) and dirs_before < dirs_after
    assert upsert_and_get_folders(target, [], 3) == dirs_after
    assert collect_column(target.read("rows"), "key", by="key") == sorted(
        [*range(200), *sparse_keys]
    )


def test_upsert_splits_oversized_range_without_rewriting_others(spark, target):
    dirs_before = upsert_and_get_folders(target, range(0, 600, 2), 1)
    dirs_after = upsert_and_get_folders(target, [200, 201], 2)

    assert [folder.rpartition("=")[2] for folder in dirs_before - dirs_after] == ["200"]
    assert sorted(
        spark.read.parquet(folder).count() for folder in dirs_after - dirs_before
    ) == [50, 51]


def test_random_upserts_keep_latest_row_per_key(target):
    rng, latest_versions = random.Random(2), {}
    for version in range(4):
        start = rng.randrange(-500, 500)
        keys = rng.sample(range(start, start + 400), 150)
        upsert_and_get_folders(target, keys, version)
        latest_versions |= dict.fromkeys(keys, version)
    bounds = [
        bound
        for key_range in target.current().marks["rows key ranges"]
        for bound in key_range
    ]

    assert collect_sorted_rows(target.read("rows")) == sorted(latest_versions.items())
    assert bounds == sorted(bounds)


@pytest.mark.parametrize("broadcast_limit", [-1, 1 << 30])
def test_bracket_join_matches_brute_force_with_gaps_overlaps_and_nulls(
    spark, broadcast_limit
):
    rng = random.Random(3)
    lower_bounds = [Decimal(rng.randrange(-200, 200)) / 4 for _ in range(60)]
    brackets = [
        (low, low + rng.randrange(-1, 4), rng.choice([None, 1, 7]))
        for low in lower_bounds
    ]
    brackets += [brackets[0], (None, 5, 3), (5, None, 3), (900, 800, Decimal("9.25"))]
    amounts = [None, 0, *(Decimal(n) / 4 for n in range(-210, 220))]

    def compute_expected_row(amount) -> tuple:
        candidates = (entry for entry in brackets if None not in (amount, *entry[:2]))
        rates = [rate for low, high, rate in candidates if low <= amount <= high] or [
            Decimal("9.25")
        ]
        return amount, len(rates), rates[0] if len(rates) == 1 else None

    tariff_df = table(
        spark, "low decimal(18,2), high decimal(18,2), rate decimal(5,2)", brackets
    )
    facts_df = table(spark, "amount decimal(18,2)", [(amount,) for amount in amounts])
    joined_df = join_bracket(
        facts_df, tariff_df, "amount", 900, broadcast_limit=broadcast_limit
    )
    assert joined_df.dtypes[1:] == [
        ("brackets_applying", "int"),
        ("rate", "decimal(5,2)"),
    ]
    assert collect_sorted_rows(joined_df) == [
        compute_expected_row(None),
        *map(compute_expected_row, sorted(amounts[1:])),
    ]


def test_tariff_review_counts_advances_in_gaps_and_overlaps(extracts):
    amounts = [99, 100, 999, 1000, "1000.01", 2000, 2001, 900_001, None]
    rows = [make_transaction(n, amount, ADVANCE) for n, amount in enumerate(amounts)]
    entries = [*CARD_TABLES["catalogo"], bracket(3, 1000, 2000, 2)]
    source = extracts(
        catalogo=entries,
        transaccion_tarjeta=[*rows, rows[0], make_transaction(20, 100)],
    )
    assert collect_rows(ask(levy_tariff_review, source)) == [
        (0, None, None, 0, None, "GAP", 1, 99),
        (1, 100, True, 1, 1, "COVERED", 2, 1099),
        (2, 1000, True, 2, None, "OVERLAP", 1, 1000),
        (3, 1000, False, 1, 2, "COVERED", 2, Decimal("3000.01")),
        (4, 2000, False, 0, None, "GAP", 1, 2001),
        (5, 600_001, True, 1, 5, "COVERED", 0, 0),
        (6, 900_000, False, 0, None, "GAP", 1, 900_001),
    ]


def test_bracket_join_scales_to_many_amounts_and_brackets(spark):
    # A nested loop join would take 10**10 comparisons.
    tariff_df = spark.range(50_000).selectExpr(
        "id * 4 AS low", "id * 4 + 1 AS high", "id AS rate"
    )
    joined_df = join_bracket(spark.range(200_000), tariff_df, "id", 4)
    assert joined_df.selectExpr("every(rate <=> if(id % 4 < 2, id div 4, 1))").first()[
        0
    ]


def test_count_leading_matches_and_prefix_sums_on_small_arrays(spark):
    arrays_df = spark.range(20).selectExpr(
        "slice(sequence(1, 20), 1, int(id)) AS numbers"
    )
    result_df = arrays_df.selectExpr(
        "numbers", "explode(sequence(0, 21)) AS wanted"
    ).withColumns(
        {
            "found": count_leading_matches(
                F.col("numbers"), lambda number: number <= F.col("wanted")
            ),
            "sums": prefix_sums(F.col("numbers")),
        }
    )
    for numbers, threshold, match_count, sums in result_df.collect():
        assert (match_count, sums) == (
            min(threshold, len(numbers)),
            list(accumulate(numbers)),
        )

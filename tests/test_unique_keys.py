"""Test multiple unique constraints on one table against simulated row-by-row inserts."""

import random

import pyarrow.parquet as pq
import pytest

from cuadra import PublishRefused
from cuadra.operators.checks import find_duplicate_values
from cuadra.operators.constraints import Unique
from cuadra.operators.uniqueness import reject_clashes
from cuadra.plans.quality import loading, unique_keys
from tests.awkward import write_edge_case_extracts
from tests.building import make_records, collect_sorted_rows, table

UNIQUE_KEYS = [Unique("a"), Unique(("b", "c"))]
RESULT_COLUMNS = ("id", "reasons", "clash_key", "duplicate_of")


def simulate_sequential_inserts(
    rows: dict[int, dict], keys: list[Unique]
) -> dict[int, tuple]:
    """Map each rejected row ID to its first violated unique key and the conflicting row's ID."""
    unique_index, conflicts = {}, {}
    for row_id, row in sorted(rows.items()):
        key_values = [(key.column, *(row[name] for name in key.names)) for key in keys]
        key_values = [value for value in key_values if None not in value]
        if duplicates := [value for value in key_values if value in unique_index]:
            conflicts[row_id] = duplicates[0][0], unique_index[duplicates[0]]
        else:
            unique_index |= dict.fromkeys(key_values, row_id)
    return conflicts


def assert_matches_sequential_inserts(spark, values: list[tuple], **options) -> None:
    rows = [(row_id, *row_values, None) for row_id, row_values in enumerate(values)]
    validated_df = table(
        spark, "id long, a long, b long, c string, reasons string", rows
    )
    result_df = reject_clashes(
        validated_df.repartition(3), UNIQUE_KEYS, "id", **options
    )
    conflicts = simulate_sequential_inserts(
        {n: dict(zip("abc", row_values)) for n, row_values in enumerate(values)},
        UNIQUE_KEYS,
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == [
        (n, "DUPLICATE", *conflicts[n]) if n in conflicts else (n, None, None, None)
        for n in range(len(values))
    ]


@pytest.mark.parametrize("replayed_rows", [20, 8192])
def test_overlapping_conflicts_with_skewed_key_match_sequential_inserts(
    spark, large_tables, replayed_rows
):
    rng = random.Random(4)
    values = [
        (
            rng.choice([7, None, *rng.sample(range(500), 2)]),
            rng.randrange(300),
            rng.choice(["x", "y", "y ", None]),
        )
        for _ in range(2000)
    ]
    assert_matches_sequential_inserts(spark, values, replayed_rows=replayed_rows)


def test_long_conflict_chains_load_alternate_rows(spark):
    def make_chain_row(chain_id: int, position: int) -> tuple:
        return (
            1000 * chain_id + position // 2,
            1000 * chain_id + (position + 1) // 2,
            "x",
        )

    chain_lengths = (60, 40, 25)
    values = [
        make_chain_row(n, position)
        for position in range(60)
        for n in range(3)
        if position < chain_lengths[n]
    ]
    assert_matches_sequential_inserts(spark, values, replayed_rows=30)


def test_resolves_conflict_chain_with_thousands_of_rows(spark):
    assert_matches_sequential_inserts(
        spark, [(n // 2, (n + 1) // 2, "x") for n in range(20_000)]
    )


def test_duplicate_reports_first_key_conflicting_with_earlier_loaded_row(spark):
    rows = [
        (1, 5, 1, "x", "BAD"),
        (2, 5, 1, "x", None),
        (3, 6, 1, "x", None),
        (4, 6, 2, "x", None),
        (5, 6, 1, "x", None),
        (6, 7, 1, None, None),
        (7, 8, 1, None, None),
    ]
    validated_df = table(
        spark, "id long, a long, b long, c string, reasons string", rows
    )
    assert collect_sorted_rows(
        reject_clashes(validated_df, UNIQUE_KEYS, "id"), *RESULT_COLUMNS
    ) == [
        (1, "BAD", None, None),
        (2, None, None, None),
        (3, "DUPLICATE", "b,c", 2),
        (4, None, None, None),
        (5, "DUPLICATE", "a", 4),
        (6, None, None, None),
        (7, None, None, None),
    ]
    assert collect_sorted_rows(find_duplicate_values(validated_df, UNIQUE_KEYS[1])) == [
        ("1,x", 4)
    ]


@pytest.mark.parametrize("damaged", [False, True])
def test_sample_data_load_matches_sequential_inserts(
    spark, data_root, tmp_path, damaged
):
    folder = data_root / "sf0.01"
    folder = write_edge_case_extracts(folder, tmp_path) if damaged else str(folder)
    expected = []
    for name, keys in unique_keys.UNIQUE_KEYS.items():
        arrow_table = pq.read_table(
            f"{folder}/{name.replace('turno', 'maestro')}.parquet"
        )
        rows = {
            row[arrow_table.column_names[0]]: {
                n: None if v == "" else v for n, v in row.items()
            }
            for row in arrow_table.to_pylist()
            if row.get("tabla", name) == name
        }
        required_columns = {column for key in keys for column in key.names} - {
            "mail",
            "celular",
        }
        valid_rows = {
            n: row
            for n, row in rows.items()
            if None not in map(row.get, required_columns)
        }
        conflicts = simulate_sequential_inserts(valid_rows, keys)
        for n in rows:
            status = (
                "DUPLICATE"
                if n in conflicts
                else "LOADED" if n in valid_rows else "INVALID"
            )
            expected.append((name, n, status, *conflicts.get(n, (None, None))))
    assert collect_sorted_rows(unique_keys.unique_keys_load(spark, folder)) == sorted(
        expected
    )


def test_load_is_idempotent_and_refuses_to_publish_duplicate_keys(
    extracts, target, monkeypatch
):
    customers = [
        (1, 7, "a@b.cl", 9),
        (2, 8, "a@b.cl", 5),
        (3, 8, "", 5),
        (4, 9, "", None),
    ]
    source = extracts(
        cliente=make_records("nro_cliente numrun mail celular", *customers)
    )
    keys = {"cliente": unique_keys.UNIQUE_KEYS["cliente"]}
    for _ in range(2):
        unique_keys.load_under_unique_keys(source, target, keys=keys)
    monkeypatch.setattr(loading, "reject_clashes", lambda df, *_: df)
    with pytest.raises(PublishRefused) as exc_info:
        unique_keys.load_under_unique_keys(source, target, keys=keys)

    columns = source.table("cliente").columns
    assert exc_info.value.figures == {"numrun": 1, "mail": 1, "celular": 1}
    assert collect_sorted_rows(target.read("cliente"), "nro_cliente") == [
        (1,),
        (3,),
        (4,),
    ]
    assert target.read("cliente").columns == columns
    assert target.read("cliente_rejected").columns == [
        *columns,
        *RESULT_COLUMNS[2:],
        "reasons",
    ]

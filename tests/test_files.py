"""Tests for delimited files, fixed-width files, clustered tables and views."""

import itertools
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cuadra.functions.money import pesos
from cuadra.sources.clustered import ClusteredLayout
from cuadra.sources.delimited import (
    CORRUPT_RECORD_COLUMN,
    read_delimited,
    write_delimited,
)
from cuadra.sources.fixed_width import (
    Cell,
    Listing,
    fixed_width_line,
    read_numbered_lines,
    write_listing,
)
from cuadra.sources.views import define_view
from tests.building import read_lines, collect_sorted_rows, table


def test_delimited_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic edge cases: every sequence of three of these tokens.
    tokens = [
        '"',
        ";",
        "\\",
        "\n",
        "\r",
        " ",
        "%",
        "%0A",
        "NULL",
        "#",
        "\0",
        "\ufeff",
        "ñ🙂",
        "",
    ]
    texts = {"".join(triple) for triple in itertools.product(tokens, repeat=3)} - {""}
    schema = "id bigint, first string, last string"
    rows = [
        (n, text, text[::-1]) for n, text in enumerate([*sorted(texts), "x" * 100_000])
    ]
    input_df = table(spark, schema, [*rows, (-1, "", None)])
    write_delimited(input_df, str(tmp_path / "text"))
    loaded_df = read_delimited(spark, str(tmp_path / "text"), schema)
    assert collect_sorted_rows(loaded_df) == [
        (-1, None, None, None),
        *((*row, None) for row in rows),
    ]


def test_corrupt_records_are_captured_without_affecting_valid_records(spark, tmp_path):
    # Synthetic records, deliberately malformed.
    corrupt_lines = [
        "x;01/02/2025;a",
        "2;31/02/2025;a",
        "3",
        '4;"01/02/2025;a',
        "5;01/02/2025;a;b",
    ]
    (tmp_path / "part.csv").write_text(
        "\n".join(["id;day;note", *corrupt_lines, "6;01/02/2025;ok"])
    )
    records = read_delimited(
        spark, str(tmp_path), "id int, day date, note string"
    ).collect()
    assert [record[CORRUPT_RECORD_COLUMN] for record in records] == [
        *corrupt_lines,
        None,
    ]


def test_fixed_width_line_pads_truncates_and_replaces_newlines(spark):
    layout = [
        Cell("name", 6, ellipsis=True),
        Cell("name", 3),
        Cell("pay", 7, pesos, missing="-", right_aligned=True),
    ]
    df = table(
        spark,
        "name string, pay int",
        [("Ñandú Paz", 1200), ("a\r\nb", None), (None, 0)],
    )
    assert [row[0] for row in df.select(fixed_width_line(layout)).collect()] == [
        "Ñan... Ñan  $1,200",
        "a  b   a         -",
        "                $0",
    ]


@pytest.mark.parametrize("size", [0, 500])
def test_listing_preserves_line_order_across_part_files(
    spark, tmp_path, large_tables, size
):
    df = spark.range(size).selectExpr("id", "2 AS pay").repartition(5)
    listing = Listing(
        "PAGOS", [Cell("id", 4), Cell("pay", 3, pesos)], ["id"], totals=["pay"]
    )
    write_listing(df, listing, str(tmp_path / "listing"))
    assert read_lines(tmp_path / "listing") == [
        *("PAGOS", "--------", "ID   PAY", "--------"),
        *(f"{row_id:<4} $2 " for row_id in range(size)),
        *("--------", f"Total registros: {size}", f"Total PAY: ${2 * size:,}"),
    ]
    loaded_df = read_numbered_lines(spark, {"pay": str(tmp_path / "listing")}).drop(
        "listing"
    )
    assert collect_sorted_rows(loaded_df) == list(
        enumerate(read_lines(tmp_path / "listing"), 1)
    )


def test_clustered_lookup_prunes_partitions(spark, target):
    states = [
        "OK",
        "ok",
        "A/Ñ",
        "A_Ñ",
        "007",
        " ",
        "x" * 400,
        "__HIVE_DEFAULT_PARTITION__",
        None,
    ]
    keys = [3, None, 1, 2]
    rows = list(itertools.product([2024, None], states, keys))
    layout = ClusteredLayout(["year", "state"], "key")
    with target.release() as release:
        layout.write(
            table(spark, "year bigint, state string, key int", rows), release, "rows"
        )
    stored_df = target.read("rows")
    assert sorted(
        collect_sorted_rows(layout.find(stored_df), "year", "state", "key"), key=str
    ) == sorted(rows, key=str)

    matched_df = layout.find(stored_df, year=2024, state="A/Ñ")
    (partition_dir,) = {
        row[0].split("/")[-2]
        for row in matched_df.select(F.input_file_name()).collect()
    }
    for file in Path(target.path).rglob("*.parquet"):
        assert pq.ParquetFile(file).read()["key"].to_pylist() == [1, 2, 3, None]
        if file.parts[-3:-1] != ("year=2024", partition_dir):
            file.write_bytes(b"damaged on purpose, so that opening this file fails")
    assert collect_sorted_rows(matched_df, "state", "key") == [
        ("A/Ñ", key) for key in (None, 1, 2, 3)
    ]


def test_skewed_key_is_written_by_multiple_tasks(spark, target, large_tables):
    df = spark.range(0, 8000, numPartitions=8).selectExpr("2024 AS year", "7 AS key")
    with target.release() as release:
        ClusteredLayout(["year"], "key").write(df, release, "rows")
    assert len(target.read("rows").inputFiles()) >= 4


def test_synonym_resolves_to_redefined_view(spark):
    define_view(spark.range(2), "figures", "cifras")
    define_view(spark.range(5), "figures")
    assert spark.sql("SELECT * FROM cifras").count() == 5
    with pytest.raises(ValueError, match="view names"):
        define_view(spark.range(1), "figures", "two words")

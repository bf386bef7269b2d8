"""Tests for join, update and ordering operators, using Python baselines and skewed data."""

import random
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cuadra.operators import changes, joins
from cuadra.operators.bloom import apply_bloom_filter
from cuadra.operators.ordered import (
    assign_surrogate_keys,
    running_total,
    sort_with_group_totals,
)
from cuadra.operators.rows import (
    take_distinct_rows,
    get_latest_per_key,
    get_latest_where,
)
from cuadra.operators.skew import (
    find_hot_keys,
    lookup,
    lookup_deduplicated,
    prefilter_by_keys,
)
from cuadra.operators.totals import reconcile_row_counts
from tests.building import collect_sorted_rows, table, collect_column


@pytest.fixture
def skewed_facts(spark):
    """Return a fact table where a third of the rows have key 7 and a sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id END AS key"
    )
    return spark.range(0, 30_000, numPartitions=16).selectExpr("id", key_expr)


def max_partition_size(df):
    with_partition_id = df.withColumn("partition", F.spark_partition_id())
    return max(Counter(collect_column(with_partition_id, "partition")).values())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed_facts, large_tables, how):
    lookup_df = spark.range(1, 30_000, 2).selectExpr("id AS key", "string(id) AS name")
    salted = lookup(skewed_facts, lookup_df, "key", how)
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        skewed_facts.join(lookup_df, "key", how)
    )


def test_lookup_spreads_hot_keys_across_partitions(
    spark, skewed_facts, large_tables, configure
):
    configure({"spark.sql.shuffle.partitions": "16"})
    assert set(collect_column(find_hot_keys(skewed_facts, "key"), "_hot_key")) == {
        7,
        None,
    }
    joined = lookup(skewed_facts, spark.range(30_000).toDF("key"), "key", "left")
    assert max_partition_size(joined) < 30_000 / 6


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("skew", ["none", "key", "copies"])
def test_lookup_deduplicates_regardless_of_skew(
    spark, skewed_facts, large_tables, how, skew
):
    facts = skewed_facts.filter("key <> 7") if skew == "none" else skewed_facts
    duplicates = spark.range(20_000 if skew == "copies" else 1).selectExpr(
        "2L AS id", "2L AS key"
    )
    with_duplicates = facts.union(facts.filter("id < 900")).union(duplicates)
    lookup_df = spark.range(1, 20_000).selectExpr("id AS key", "string(id) AS name")
    deduplicated = lookup_deduplicated(with_duplicates, lookup_df, "key", "id", how)
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(
        facts.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_deduplicates_both_sides_across_many_tasks(
    spark, skewed_facts, large_tables, monkeypatch, how
):
    monkeypatch.setattr("cuadra.operators.skew._ROWS_PER_TASK", 2_000)
    null_id_df = spark.createDataFrame(
        [(None, 7), (None, 8), (None, None)], "id long, key long"
    )
    facts = skewed_facts.union(null_id_df).withColumn(
        "note", F.col("id").cast("string")
    )
    lookup_df = spark.range(1, 20_000).selectExpr("id AS key", "string(id) AS name")
    lookup_df = lookup_df.union(
        spark.createDataFrame([(7, None), (None, "none")], "key long, name string")
    )
    deduplicated = lookup_deduplicated(
        facts.union(facts), lookup_df.union(lookup_df), "key", "id", how
    )
    assert deduplicated.columns == ["key", "id", "note", "name"]
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(
        facts.join(lookup_df, "key", how)
    )


def test_lookup_broadcasts_only_within_threshold(spark, skewed_facts, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10000"})

    def is_broadcast(num_rows):
        joined = lookup(skewed_facts, spark.range(num_rows).toDF("key"), "key")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        return "BroadcastHashJoin [key#" in plan

    assert is_broadcast(100)
    assert not is_broadcast(100_000)


def test_prefilter_applies_only_when_keys_fit_broadcast_threshold(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10000"})
    keys_df = table(spark, "id bigint", [(3,), (3,), (None,), (99,)])
    assert collect_sorted_rows(prefilter_by_keys(spark.range(10), keys_df, "id")) == [
        (3,)
    ]
    assert (
        prefilter_by_keys(spark.range(10), spark.range(5, 100_000), "id").count() == 10
    )


def test_join_unique_match_reports_match_count_and_status(spark):
    requests = table(
        spark, "id int, name string", [(1, "a"), (2, "b"), (3, "c"), (4, None)]
    )
    people = table(
        spark, "name string, person int", [("a", 10), ("b", 20), ("b", 21), (None, 30)]
    )
    matched = joins.join_unique_match(requests, people, "name", "person")
    assert collect_sorted_rows(matched, "id", "match_count", "status", "person") == [
        (1, 1, "FOUND", 10),
        (2, 2, "AMBIGUOUS", None),
        (3, 0, "NOT_FOUND", None),
        (4, 0, "NOT_FOUND", None),
    ]


def test_join_bracket_uses_fallback_for_gaps_and_preserves_row_count(spark):
    brackets = table(
        spark, "low int, high int, rate int", [(10, 20, 1), (20, 30, 2), (50, 60, 3)]
    )
    amounts = table(spark, "amount int", [(5,), (10,), (20,), (30,), (40,), (61,)])

    def join_rates(fallback):
        return collect_sorted_rows(
            joins.join_bracket(amounts, brackets, "amount", fallback)
        )

    assert join_rates(50) == [
        (5, 1, 3),
        (10, 1, 1),
        (20, 2, None),
        (30, 1, 2),
        (40, 1, 3),
        (61, 1, 3),
    ]
    assert join_rates(99)[:2] == [(5, 0, None), (10, 1, 1)]


def test_get_latest_per_key_preserves_nulls(spark):
    df = table(
        spark, "k int, v int, x string", [(1, 1, "old"), (1, 2, None), (1, 2, None)]
    )
    assert collect_sorted_rows(get_latest_per_key(df, "k", "v")) == [(1, 2, None)]


@pytest.mark.parametrize(
    "condition", ["x = 1", "x = 1 AND v > 0", "x IS NULL", "x = 9"]
)
def test_get_latest_where_excludes_superseded_rows(spark, condition):
    rng = random.Random(6)
    versions = [
        (key, v) for key in range(200) for v in rng.sample(range(-2, 3), key % 4)
    ]
    rows = [(*version, rng.choice([1, 2, None])) for version in versions]
    df = table(spark, "k int, v int, x int", rows)
    expected = collect_sorted_rows(get_latest_per_key(df, "k", "v").filter(condition))
    assert (
        collect_sorted_rows(get_latest_where(df, "k", "v", F.expr(condition)))
        == expected
    )


@pytest.mark.parametrize("copies", [1, 500])
def test_take_distinct_rows_counts_duplicates_once(spark, copies):
    df = table(spark, "x int", [(9,)] * copies + [(x,) for x in range(9)])
    assert collect_sorted_rows(take_distinct_rows(df, 3, [F.desc("x")])) == [
        (1, 9),
        (2, 8),
        (3, 7),
    ]


def test_update_by_key_reads_original_values_and_updates_each_row_once(spark):
    existing = table(
        spark, "k int, a int, b int", [(1, 10, 20), (2, 30, 40), (None, 0, 1)]
    )
    keys_df = table(spark, "k int", [(1,), (1,), (None,), (3,)])
    swapped = changes.update_by_key(
        existing, keys_df, ["k"], {"a": F.col("b"), "b": F.col("a")}
    )
    assert collect_sorted_rows(swapped) == [(None, 0, 1), (1, 20, 10), (2, 30, 40)]


def test_apply_defaults_fills_missing_columns_and_preserves_nulls(spark):
    schema = StructType.fromDDL(
        "k int, stock bigint, day date, price decimal(5,2), note string"
    )
    defaults = {"stock": 5, "day": date(2025, 12, 15), "price": Decimal("1.5")}
    input_df = table(spark, "stock bigint, k int", [(None, 1)])
    filled = changes.apply_defaults(input_df, schema, defaults)
    assert collect_sorted_rows(filled) == [
        (1, None, date(2025, 12, 15), Decimal("1.50"), None)
    ]
    with pytest.raises(ValueError, match="colour"):
        changes.apply_defaults(
            input_df.withColumn("colour", F.lit("red")), schema, defaults
        )


def test_surrogate_keys_have_no_gaps_across_partitions(spark, large_tables):
    df = (
        spark.range(5000)
        .selectExpr("id", "if(id % 3 = 0, 0, -id) AS arrived")
        .repartition(7)
    )
    keyed = assign_surrogate_keys(df, "key", ["arrived", "id"], start=50, step=3)
    assert collect_column(keyed.orderBy("arrived", "id"), "key") == list(
        range(50, 15_050, 3)
    )


@pytest.mark.parametrize(
    ("mode", "keys"),
    [
        ("always", [1, 2, 3]),
        ("when_omitted", [None, 70, None]),
        ("when_null", [1, 70, 2]),
    ],
)
def test_surrogate_key_modes(spark, mode, keys):
    df = table(spark, "arrived int, key bigint", [(1, None), (2, 70), (3, None)])
    assert (
        collect_column(
            assign_surrogate_keys(df, "key", ["arrived"], mode=mode),
            "key",
            by="arrived",
        )
        == keys
    )
    generated = assign_surrogate_keys(df.drop("key"), "key", ["arrived"], mode=mode)
    assert collect_column(generated, "key", by="arrived") == [1, 2, 3]


def test_running_total_accumulates_across_partitions(spark, large_tables):
    rng = random.Random(3)
    rows = [
        (
            rng.choice([1, 1, 1, None, rng.randrange(50)]),
            step,
            rng.choice([None, -2, 5]),
        )
        for step in range(4000)
    ]
    balances, expected = Counter(), []
    for key, _, amount in rows:
        balances[key] += amount or 0
        expected.append(balances[key])
    ledger = table(spark, "key int, step int, amount int", rows)
    result = running_total(ledger, "key", ["step"], "amount", "balance")
    assert collect_column(result, "balance", by="step") == expected


@pytest.mark.parametrize("key", ["coalesce(key, id % 500)", "id % 500"])
def test_sort_with_group_totals_computes_full_totals_regardless_of_skew(
    skewed_facts, large_tables, key
):
    df = skewed_facts.selectExpr(f"{key} AS key", "id", "nullif(id % 5, 0) AS amount")
    totals = Counter()
    for group_key, _, amount in collect_sorted_rows(df):
        totals[group_key] += amount or 0
    result = sort_with_group_totals(
        df.union(df.filter("id < 900")), "key", "id", sum="amount"
    )
    assert result.collect() == [
        (*row, totals[row[0]]) for row in collect_sorted_rows(df)
    ]
    assert max_partition_size(result) < 30_000 / 6


def test_reconcile_row_counts_requires_equal_nonzero_counts(spark):
    assert collect_sorted_rows(
        reconcile_row_counts(spark.range(0), spark.range(0))
    ) == [(0, 0, 0, False)]
    assert collect_sorted_rows(
        reconcile_row_counts(spark.range(3), spark.range(2))
    ) == [(3, 2, 1, False)]
    assert collect_sorted_rows(
        reconcile_row_counts(spark.range(3), spark.range(3))
    ) == [(3, 3, 0, True)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 100_000, 50)
    retained_ids = set(
        collect_column(apply_bloom_filter(spark.range(100_000), keys_df, "id"), "id")
    )
    assert retained_ids >= set(range(0, 100_000, 50))
    assert len(retained_ids) < 2000 + 1500
    assert apply_bloom_filter(spark.range(9), keys_df.limit(0), "id").isEmpty()

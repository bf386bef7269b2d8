"""Tests for filtering rows by id under each join strategy."""

import pytest
from pyspark.sql import functions as F

from cuadra.llm import corpus

JOIN_STRATEGY_THRESHOLDS = {
    "broadcast": (10_000, 10_000),
    "filtered": (-1, 10_000),
    "shuffled": (-1, -1),
}


@pytest.fixture
def use_plan(monkeypatch):
    def force_join_strategy(plan):
        for name, threshold in zip(
            ("MAX_BROADCAST_IDS", "MAX_USEFUL_KEYS"), JOIN_STRATEGY_THRESHOLDS[plan]
        ):
            monkeypatch.setattr(corpus, name, threshold)

    return force_join_strategy


@pytest.mark.parametrize("plan", JOIN_STRATEGY_THRESHOLDS)
@pytest.mark.parametrize(
    "wanted", [[], [None, 7, 7, 1 << 40, *range(-300, 300, 3)]], ids=len
)
def test_filter_by_ids_is_consistent_across_join_strategies(
    spark, use_plan, plan, wanted
):
    use_plan(plan)
    rows = [
        ("x", None, 0),
        ("y", 7, 0),
        ("y", 7, 0),
        *((None, n, n) for n in range(-500, 500)),
    ]
    df = spark.createDataFrame(rows, "bits string, doc_id int, id long")
    ids_df = spark.createDataFrame([(n,) for n in wanted], "doc_id long")
    non_null_ids = set(wanted) - {None}
    for join_type, keep_matches in (("left_semi", True), ("left_anti", False)):
        result_df = corpus.filter_by_ids(df, ids_df, join_type)
        expected = [row for row in rows if (row[1] in non_null_ids) == keep_matches]
        assert result_df.dtypes == df.dtypes
        assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
            expected, key=repr
        )


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(100_000).toDF("doc_id")
    might_contain = corpus.bloom_might_contain(
        df.filter("doc_id % 10 = 0"), "doc_id", 10_000
    )
    match_count, non_match_count = (
        F.count_if(F.expr(f"doc_id % 10 {op} 0")) for op in ("=", "<>")
    )
    true_positives, false_positives = (
        df.filter(might_contain).agg(match_count, non_match_count).first()
    )
    assert true_positives == 10_000
    assert false_positives < 0.02 * 90_000

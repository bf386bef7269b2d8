"""Tests for single-shuffle deduplication and sorting, with bounded task sizes even under skew."""

from collections.abc import Iterator
from typing import Any

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.operators.skew import deduplicate_and_sort

NUM_ROWS = 1_200_000
MAX_ROWS_PER_TASK = 500_000


def iter_plan_nodes(plan: Any) -> Iterator[Any]:
    yield plan
    for index in range(plan.children().size()):
        yield from iter_plan_nodes(plan.children().apply(index))


def count_shuffled_rows(df: DataFrame) -> int:
    nodes = iter_plan_nodes(df._jdf.queryExecution().executedPlan())
    shuffles = (node for node in nodes if node.nodeName() == "Exchange")
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    )


@pytest.mark.parametrize(
    ("key", "repeated", "copies_shuffled"),
    [
        ("id % 1000", "id % 9000", True),
        ("7", "id % 9000", True),
        ("id % 1000", "7L", False),
    ],
    ids=["even", "hot key", "hot copies"],
)
def test_deduplicate_and_sort_shuffles_once_with_bounded_partitions(
    spark, configure, key, repeated, copies_shuffled
):
    configure(
        {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.enabled": "false"}
    )
    duplicates = spark.range(NUM_ROWS // 2).selectExpr(f"{repeated} AS id")
    df = spark.range(NUM_ROWS).union(duplicates).selectExpr(f"{key} AS key", "id")
    deduplicated = deduplicate_and_sort(df, "key", "id", order=["key"])
    deduplicated = deduplicated.withColumn("task", F.spark_partition_id())
    result_pdf = deduplicated.toPandas()

    assert sorted(result_pdf["id"]) == list(range(NUM_ROWS))
    assert result_pdf["key"].is_monotonic_increasing
    assert result_pdf["task"].value_counts().max() <= MAX_ROWS_PER_TASK
    assert count_shuffled_rows(deduplicated) == pytest.approx(
        NUM_ROWS + copies_shuffled * NUM_ROWS // 2, abs=1000
    )

import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from cuadra.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import get_texts_by_id, documents, with_edge_case_rows


def assign_text_shards(docs_df, n_shards: int, **options):
    return assign_shards(
        docs_df, n_shards, size=F.octet_length("text"), key=F.col("text"), **options
    )


def group_by_shard(rows: list) -> dict[int, list]:
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return shards


def test_shards_are_balanced_despite_hot_key(spark, large_tables):
    rng = random.Random(3)
    texts = [f"{n} " + "x" * int(rng.expovariate(1 / 100)) for n in range(4000)]
    rows = list(enumerate(texts * 2 + ["y" * 100] * 4000))
    assignments = sorted(
        assign_text_shards(documents(spark, rows), 10, ranges_per_shard=32).collect()
    )

    sizes = [
        sum(row.size for row in shard_rows)
        for shard_rows in group_by_shard(assignments).values()
    ]
    assert [row.doc_id for row in assignments] == list(range(12_000))
    assert sizes == pytest.approx([sum(sizes) / 10] * 10, rel=0.07)
    assert all(a.shard == b.shard for a, b in zip(assignments, assignments[4000:8000]))
    reassigned_df = assign_text_shards(
        documents(spark, rows[::-1], partitions=5), 10, ranges_per_shard=32
    )
    assert sorted(reassigned_df.collect()) == assignments


def test_key_group_that_fits_in_one_shard_is_not_split(spark):
    # Each shard holds 1,000 of these records.
    group_sizes = [990, 900, 700, 600, 400, 200, 100, 70, 40]
    keys = [key for key, count in enumerate(group_sizes) for _ in range(count)] + [
        *range(10, 6010)
    ]
    random.Random(1).shuffle(keys)
    rows = [(doc_id, f"{key:8}") for doc_id, key in enumerate(keys)]
    assignments = sorted(assign_text_shards(documents(spark, rows), 10).collect())

    assert len({(key, row.shard) for key, row in zip(keys, assignments)}) == len(
        set(keys)
    )
    assert [*map(len, group_by_shard(assignments).values())] == pytest.approx(
        [1000] * 10, rel=0.04
    )


def test_unskewed_keys_are_range_partitioned_by_hash(spark):
    docs_df = documents(
        spark, [(n, f"{n // 2} " * (n // 2 % 9 + 1)) for n in range(6000)]
    )
    sorted_rows = sorted(
        docs_df.select(F.xxhash64("text"), "doc_id", F.length("text")).collect()
    )
    end_offsets = list(accumulate(size for _, _, size in sorted_rows))
    assignments = sorted(
        assign_text_shards(docs_df, 8).collect(), key=lambda row: (row.shard, row.slot)
    )

    assert [row.doc_id for row in assignments] == [row.doc_id for row in sorted_rows]
    assert all(
        abs(8 * end / end_offsets[-1] - row.shard - 0.5) < 0.53
        for row, end in zip(assignments, end_offsets)
    )


def test_edge_case_rows_get_unique_slots_and_are_written_by_shard(spark, tmp_path):
    rows = with_edge_case_rows([])
    assigned_df = assign_text_shards(documents(spark, rows), 40, carry=[F.col("text")])
    write_shards(assigned_df, str(tmp_path / "shards"))
    stored_rows = spark.read.parquet(str(tmp_path / "shards")).collect()

    assert set(group_by_shard(stored_rows)) <= set(range(40))
    assert sorted((row.doc_id, row.text or "") for row in stored_rows) == list(
        get_texts_by_id(rows).items()
    )
    assert all(row.size == len((row.text or "").encode()) for row in stored_rows)
    assert "Python" not in assigned_df._jdf.queryExecution().executedPlan().toString()


def test_empty_table_has_no_shards_and_zero_shard_count_is_rejected(spark):
    assert assign_text_shards(documents(spark, []), 4).collect() == []
    with pytest.raises(ValueError):
        assign_text_shards(documents(spark, []), 0)

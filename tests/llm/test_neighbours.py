import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cuadra.llm.neighbours import build_index, find_nearest_neighbours
from cuadra.llm.prefix_sets import PrefixBitsets
from cuadra.llm.projections import CollisionCounting, IndexPart, build_sorted_arrays
from tests.llm.corpora import with_conflicting_columns


def table(spark, rows):
    vectors_df = spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    )
    return with_conflicting_columns(vectors_df)


def compute_cosine_similarities(vectors: np.ndarray, query_id: int) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.where(
        np.arange(len(unit_vectors)) == query_id,
        -2,
        (unit_vectors * unit_vectors[query_id]).sum(axis=1),
    )


def make_clustered_vectors(count: int, dim: int, spread: float) -> np.ndarray:
    rng = np.random.default_rng(9)
    centroids = rng.standard_normal((count // 10, dim))
    return centroids[np.arange(count) % len(centroids)] + spread * rng.standard_normal(
        (count, dim)
    )


def build_index_and_measure_recall(vectors: np.ndarray) -> tuple[IndexPart, float]:
    """Index all vectors in one IndexPart, run 100 queries, and return the part and its recall@5."""
    lsh, hits = CollisionCounting(), 0
    part = IndexPart(
        np.arange(len(vectors)), vectors, *build_sorted_arrays(vectors, lsh), lsh
    )
    for query_id in range(100):
        neighbour_ids, _ = part.search(vectors[query_id], 6, floor=-2)
        hits += len(
            set(neighbour_ids)
            & set(np.argsort(-compute_cosine_similarities(vectors, query_id))[:5])
        )
    return part, hits / 500


def test_recall_is_high_and_duplicate_vectors_break_ties_by_id(spark):
    rng = np.random.default_rng(7)
    vectors = rng.standard_normal((3000, 32)) * rng.uniform(0.1, 50, (3000, 1))
    vectors[::3] = vectors[0]
    vectors_df = table(spark, enumerate(vectors.tolist()))
    queries_df = vectors_df.filter("vec_id % 25 = 0")
    results = find_nearest_neighbours(
        vectors_df, queries_df, 5, block_vectors=1500, batch_queries=50
    ).collect()

    hits = 0
    for query_id in range(0, 3000, 25):
        neighbours, exact_scores = sorted(
            row for row in results if row.query_id == query_id
        ), compute_cosine_similarities(vectors, query_id)
        ids = [row.vec_id for row in neighbours]
        expected_ids = np.argsort(-exact_scores, kind="stable")[:5].tolist()
        assert [row.rank for row in neighbours] == [1, 2, 3, 4, 5]
        assert [row.score for row in neighbours] == pytest.approx(
            sorted(exact_scores[ids])[::-1], abs=1e-12
        )
        assert query_id % 3 or ids == expected_ids
        hits += len(set(ids) & set(expected_ids))
    assert hits >= 0.95 * len(results)


def test_index_scores_few_candidates_on_unclustered_vectors():
    part, recall = build_index_and_measure_recall(
        np.random.default_rng(8).standard_normal((8000, 64))
    )

    assert recall >= 0.95
    assert part.scored < 0.1 * 100 * 8000
    assert part.touched < 0.7 * 100 * 8000 * 128


def test_index_scans_few_entries_on_clustered_vectors():
    part, recall = build_index_and_measure_recall(make_clustered_vectors(8000, 64, 0.1))

    assert recall >= 0.95
    assert part.scored < 100 * 15
    assert part.touched < 0.15 * 100 * 8000 * 128


@pytest.mark.parametrize(
    "arrays, vectors", [(1, 1), (2, 64), (7, 65), (128, 128), (33, 100)]
)
def test_prefix_bitset_collisions_match_window_scan(arrays, vectors):
    rng = np.random.default_rng(arrays)
    entries = np.array([rng.permutation(vectors) for _ in range(arrays)], np.uint16)
    windows = np.sort(rng.integers(0, vectors + 1, (2, 20, arrays)), axis=0)
    counts = np.zeros((20, vectors), int)
    for query_idx, array_idx in np.ndindex(20, arrays):
        counts[
            query_idx, entries[array_idx, slice(*windows[:, query_idx, array_idx])]
        ] += 1

    bitsets = PrefixBitsets(entries)
    for threshold in range(arrays + 2):
        actual = [indices.tolist() for indices in bitsets.colliding(windows, threshold)]
        assert actual == [
            np.flatnonzero(query_counts >= threshold).tolist()
            for query_counts in counts
        ]


def test_batch_search_is_no_worse_than_single_queries_and_scans_few_entries():
    vectors, queries = np.split(
        np.random.default_rng(3).standard_normal((8300, 64)), [8000]
    )
    queries[:2], min_scores = vectors[:2], np.array(
        [1 - 1e-9, 0.9, -2, -1, *[0.4] * 296]
    )
    lsh = CollisionCounting()
    part = IndexPart(np.arange(8000), vectors, *build_sorted_arrays(vectors, lsh), lsh)
    batch_scores = {
        i: scores for i, _, scores in part.search_all(queries, 5, min_scores)
    }

    assert part.touched < 0.05 * 300 * 8000 * 128
    assert part.scored < 0.1 * 300 * 8000
    for i, (query, min_score) in enumerate(zip(queries, min_scores)):
        _, single_scores = part.search(query, 5, min_score)
        assert len(single_scores) <= len(batch_scores[i]) <= 5
        assert all(batch_scores[i][: len(single_scores)] >= single_scores) and all(
            batch_scores[i] >= min_score
        )


def test_index_is_reusable_and_routes_queries_to_few_ranges(spark, large_tables):
    vectors = make_clustered_vectors(6400, 32, 0.05)
    vectors_df = table(spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df, block_vectors=100, max_examples=2000)
    queries_df = vectors_df.filter("vec_id < 100").select("vec_id", "embedding")

    assert (index.entries.count(), index.parts.count()) == (6400, 64)
    for k in (1, 5):
        actual = index.search(queries_df, k).select("query_id", "vec_id").collect()
        expected = {
            (n, vec_id)
            for n in range(100)
            for vec_id in np.argsort(-compute_cosine_similarities(vectors, n))[:k]
        }
        assert len(actual) == 100 * k and len(expected & set(actual)) >= 0.95 * len(
            expected
        )
    routes_df = index.routes(queries_df.withColumn("floor", F.lit(0.995)))
    assert routes_df.agg(F.avg(F.size("ranges"))).first()[0] < 64 / 8


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(1, [1.0, 0.0]), (2, [-1e300, 0.0]), (3, [0.0, 1e-300]), (3, [0.0, 1e-300])]
    rows += [
        (4, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    neighbours_df = find_nearest_neighbours(table(spark, rows), table(spark, rows), 5)

    assert sorted(map(tuple, neighbours_df.collect())) == [
        (1, 1, 3, 0.0),
        (1, 2, 2, -1.0),
        (2, 1, 3, 0.0),
        (2, 2, 1, -1.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]
    assert (
        find_nearest_neighbours(table(spark, []), table(spark, rows), 5).collect() == []
    )
    assert (
        find_nearest_neighbours(table(spark, rows), table(spark, []), 5).collect() == []
    )

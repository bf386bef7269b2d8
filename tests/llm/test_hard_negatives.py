import math

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cuadra.llm.hard_negatives import _SharedListIndex, mine_hard_negatives
from cuadra.llm.queries import training_triplets
from cuadra.llm.shared_lists import (
    LabelledVectors,
    TopKCandidates,
    Vectors,
    fit_cluster_centres,
    scan_shared_list,
)
from tests.llm.corpora import with_conflicting_columns


def table(spark, rows):
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label string"
    )
    return with_conflicting_columns(vectors_df)


def brute_force_triplets(rows: list[tuple], every: int) -> list[tuple]:
    quantized = [
        (n, [math.floor(256 * x) for x in vector], label) for n, vector, label in rows
    ]
    triplets = []
    for anchor_id, anchor_vector, anchor_label in quantized:
        if anchor_id % every:
            continue
        candidates = [
            (sum(map(int.__mul__, anchor_vector, v)), n, label)
            for n, v, label in quantized
            if n != anchor_id
        ]
        candidates.sort(key=lambda c: (-c[0], c[1]))
        for positive_score, positive_id, _ in [
            c for c in candidates if c[2] == anchor_label
        ][:5]:
            negatives = [
                c
                for c in candidates
                if c[2] != anchor_label
                and 50 * positive_score <= 100 * c[0] <= 95 * positive_score
            ]
            for rank, (negative_score, negative_id, _) in enumerate(negatives[:3], 1):
                triplets.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        positive_score,
                        negative_score,
                    )
                )
    return sorted(triplets)


def run_cluster_search(
    vectors: np.ndarray, clusters: np.ndarray, min_score: int, max_score: int, k: int
):
    """Return the top-k ids for each anchor and the number of scores computed.

    The anchors are the first ``len(clusters)`` vectors.
    """
    num_anchors = len(clusters)
    anchors, candidates = (
        LabelledVectors(np.arange(n), np.zeros(n), Vectors.of(vectors[:n]))
        for n in (num_anchors, len(vectors))
    )
    top_k = TopKCandidates(
        np.arange(num_anchors + 1),
        np.full(num_anchors, min_score),
        np.full(num_anchors, max_score),
        k,
    )
    cluster_members = (
        np.flatnonzero(clusters == cluster) for cluster in np.unique(clusters)
    )
    num_scored = sum(
        scan_shared_list(anchors, members, candidates, True, top_k)
        for members in cluster_members
    )
    return [
        top_k.leading(np.array([n]))[2].tolist() for n in range(num_anchors)
    ], num_scored


def exact_top_k(
    vectors: np.ndarray, anchor_id: int, min_score: int, max_score: int, k: int
) -> list[int]:
    scores = vectors @ vectors[anchor_id]
    order = np.argsort(-scores, kind="stable")
    return order[
        (order != anchor_id)
        & (scores[order] >= min_score)
        & (scores[order] <= max_score)
    ][:k].tolist()


def test_triplets_match_brute_force_with_ties_skew_and_multiple_batches(
    spark, large_tables
):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-4, 5, (900, 6)) / 256 + rng.uniform(0, 1 / 300, (900, 6))
    vectors[::3], vectors[10] = vectors[0], 0
    labels = rng.choice(list("aaaabcd"), 900).tolist()
    rows = list(zip(range(-100, 800), vectors.tolist(), labels))
    result_df = mine_hard_negatives(
        table(spark, rows),
        F.col("vec_id") % 2 == 0,
        block_vectors=40,
        batch_anchors=200,
    )
    assert sorted(result_df.collect()) == brute_force_triplets(rows, 2)


def test_candidates_are_routed_only_to_relevant_batches(spark, monkeypatch):
    def count_routed_candidates(index, entries_df, *args):
        routed_counts.append(entries_df.agg(F.sum(F.size("batches"))).first()[0])
        return original_walk(index, entries_df, *args)

    rng = np.random.default_rng(6)
    routed_counts = []
    original_walk = _SharedListIndex._walk
    monkeypatch.setattr(_SharedListIndex, "_walk", count_routed_candidates)
    vectors = np.eye(12)[np.arange(960) % 12] + 0.05 * rng.standard_normal((960, 12))
    rows = [(n, vector, str(n % 240)) for n, vector in enumerate(vectors.tolist())]
    result_df = mine_hard_negatives(table(spark, rows), F.lit(True), batch_anchors=80)

    assert sorted(result_df.collect()) == brute_force_triplets(rows, 1)
    # Each label falls in one of the 12 batches, and each topic's clusters span about two.
    assert routed_counts[0] == 960 and routed_counts[1] < 2.5 * 960


def test_handles_edge_case_vectors_and_ignores_invalid_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0], "a"),
        (2, [1.0], "a"),
        (3, [], "a"),
        (4, [-1.0, 0.0], "a"),
    ]
    valid_rows += [
        (5, [0.5, 0.0], "b"),
        (6, [0.499, 9.0], "b"),
        (7, [0.95, 0.0, 3.0], ""),
    ]
    valid_rows += [
        (8, [0.96, 0.0], "b"),
        (9, [0.0, 0.0], "c"),
        (10, [0.0, 1e7 + 1 / 256], "d"),
    ]
    valid_rows += [(11, [0.0, 1e7 + 3 / 256], "d"), (12, [0.0, 9e6 + 1 / 256], "e")]
    invalid_vectors = [
        None,
        [0.6, None],
        [0.6, math.nan],
        [-math.inf, 0.0],
        [1e300, 0.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (2, [0.5], "b"),
        (None, [0.6], "b"),
        (20, [0.6], None),
    ]
    rows += [(30 + n, vector, "b") for n, vector in enumerate(invalid_vectors)]

    result_df = mine_hard_negatives(table(spark, rows), F.lit(True))
    assert sorted(result_df.collect()) == brute_force_triplets(valid_rows, 1)
    assert mine_hard_negatives(table(spark, []), F.lit(True)).collect() == []


@given(
    st.lists(
        st.lists(st.integers(-3, 3), min_size=3, max_size=3), min_size=1, max_size=8
    ),
    st.integers(-20, 20),
    st.integers(0, 30),
)
@settings(deadline=None, database=None, max_examples=150)
def test_early_termination_never_misses_top_k_candidates(members, min_score, width):
    vectors = np.vstack([members, np.random.default_rng(1).integers(-3, 4, (600, 3))])
    actual, _ = run_cluster_search(
        vectors, np.zeros(len(members)), min_score, min_score + width, 3
    )
    assert actual == [
        exact_top_k(vectors, n, min_score, min_score + width, 3)
        for n in range(len(members))
    ]


def test_tight_clusters_prune_most_candidates():
    rng = np.random.default_rng(2)
    topics = 40 * rng.standard_normal((40, 32))
    vectors = np.floor(
        topics[np.arange(8000) % 40] + 6 * rng.standard_normal((8000, 32))
    )
    anchors = Vectors.of(vectors[:400])
    clusters = anchors.angles(fit_cluster_centres(anchors, 40)).argmin(axis=1)

    actual, num_scored = run_cluster_search(vectors, clusters, -(10**9), 10**9, 5)
    assert actual == [exact_top_k(vectors, n, -(10**9), 10**9, 5) for n in range(400)]
    assert num_scored < 0.06 * 400 * 8000


def test_sample_embedding_triplets_match_brute_force(spark, data_root):
    embeddings = pq.read_table(data_root / "sf0.1" / "embeddings.parquet")
    rows = list(
        zip(
            *(embeddings[name].to_pylist() for name in ("vec_id", "embedding", "label"))
        )
    )
    result_df = training_triplets(spark, str(data_root / "sf0.1"))
    assert sorted(result_df.collect()) == brute_force_triplets(rows, 50)

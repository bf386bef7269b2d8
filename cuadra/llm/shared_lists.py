"""Exact top-k inner product search for a cluster of anchors, using one shared candidate list.

This implements the MAXIMUS index (Abuzaid, Sethi, Bailis and Zaharia, 2019). Every member lies
within some angle of the cluster centre, so a candidate's angle to the centre bounds its inner
product with any member. Candidates are sorted once by that upper bound. A member's scan terminates
early when the bound falls below the lowest score that could still enter its top k.
"""

from dataclasses import dataclass

import numpy as np

from cuadra.llm.batches import ranges

# Angles have rounding error, so bounds are widened by this much to never fall below a true score.
_BOUND_TOLERANCE = 1e-6
# Batches of members scan the list in blocks of growing size, with one matrix product per block.
_WALKERS = 256
_FIRST_STRETCH = 128
_LONGEST_STRETCH = 2048
_EXACT_DOUBLE_LIMIT = 2.0**52
_KMEANS_ITERATIONS = 5


@dataclass(frozen=True)
class Vectors:
    """Integer vectors stored as doubles, with their L2 norms."""

    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "Vectors":
        """Create vectors from the rows of a matrix."""
        values = values.astype(np.float64, copy=False)
        return cls(values, np.linalg.norm(values, axis=1))

    def take(self, indices: np.ndarray) -> "Vectors":
        """Return the vectors at the given indices."""
        return Vectors(self.values[indices], self.lengths[indices])

    def units(self) -> np.ndarray:
        """Return the vectors normalized to unit length, leaving zero vectors unchanged."""
        return self.values / np.where(self.lengths > 0, self.lengths, 1)[:, None]

    def angles(self, centres: np.ndarray) -> np.ndarray:
        """Return each vector's angle to each unit centre. Zero vectors are orthogonal to all."""
        num_dims = min(self.values.shape[1], centres.shape[1])
        products = self.values[:, :num_dims] @ centres[:, :num_dims].T
        return np.arccos(
            np.clip(products / np.maximum(self.lengths, 1)[:, None], -1, 1)
        )

    def scores(self, others: "Vectors") -> np.ndarray:
        """Return the exact pairwise inner products with ``others``."""
        if self.lengths.max() * others.lengths.max() < _EXACT_DOUBLE_LIMIT:
            return (self.values @ others.values.T).astype(np.int64)
        return self.values.astype(np.int64) @ others.values.astype(np.int64).T


@dataclass(frozen=True)
class LabelledVectors:
    """Vectors with their ids and integer-encoded labels."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: Vectors


class TopKCandidates:
    """The running top ``k`` candidates of each query, limited to scores from ``low`` to ``high``.

    Anchor ``i`` owns the queries from ``bounds[i]`` to ``bounds[i + 1]`` and must have at least
    one. Ties are broken by the lower id.
    """

    def __init__(
        self, bounds: np.ndarray, low: np.ndarray, high: np.ndarray, k: int
    ) -> None:
        self._bounds = bounds
        self._high = high
        self._k = k
        self._scores = np.repeat(low[:, None], k, axis=1)
        self._ids = np.full(self._scores.shape, np.iinfo(np.int64).max)
        self._filled = np.zeros(self._scores.shape, bool)

    def floors(self, anchors: np.ndarray) -> np.ndarray:
        """Return, per anchor, the lowest score that could still enter a top k of its queries."""
        counts = np.diff(self._bounds)[anchors]
        kth_scores = self._scores[ranges(self._bounds[anchors], counts), -1]
        return np.minimum.reduceat(kth_scores, np.cumsum(counts) - counts)

    def offer(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Insert each candidate into the top k of every query of its anchor where it qualifies."""
        counts = np.diff(self._bounds)[anchors]
        queries = ranges(self._bounds[anchors], counts)
        scores, ids = np.repeat(scores, counts), np.repeat(ids, counts)
        threshold = self._scores[queries, -1]
        qualifies = (scores > threshold) | (scores == threshold) & (
            ids <= self._ids[queries, -1]
        )
        qualifies &= scores <= self._high[queries]
        existing = self.leading(np.unique(queries[qualifies]))
        queries, scores, ids = (
            np.append(a[qualifies], b) for a, b in zip((queries, scores, ids), existing)
        )
        order = np.lexsort((ids, -scores, queries))
        rank = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        selected = order[rank < self._k]
        positions = queries[selected], rank[rank < self._k]
        self._scores[positions], self._ids[positions] = scores[selected], ids[selected]
        self._filled[positions] = True

    def leading(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, score and id of each current top-k entry of the given queries."""
        row, rank = np.nonzero(self._filled[queries])
        query_indices = queries[row]
        return (
            query_indices,
            self._scores[query_indices, rank],
            self._ids[query_indices, rank],
        )


def score_upper_bounds(
    candidates: Vectors, centres: np.ndarray, max_angles: np.ndarray
) -> np.ndarray:
    """Bound each candidate's score against any unit vector within ``max_angles`` of each centre."""
    min_angles = np.maximum(
        candidates.angles(centres) - max_angles - _BOUND_TOLERANCE, 0
    )
    return candidates.lengths[:, None] * (np.cos(min_angles) + _BOUND_TOLERANCE)


def scan_shared_list(
    anchors: LabelledVectors,
    members: np.ndarray,
    candidates: LabelledVectors,
    same_label: bool,
    top_k: TopKCandidates,
) -> int:
    """Update ``top_k`` with each member's qualifying candidates and return the number of scores.

    ``members`` holds the anchor indices of one cluster. An anchor is never matched to its own id.
    """
    order, upper_bounds = _build_shared_list(
        anchors.vectors.take(members), candidates.vectors
    )
    norms, num_scored = anchors.vectors.lengths, 0
    for start in range(0, len(members), _WALKERS):
        active = members[start : start + _WALKERS]
        offset = 0
        block_size = _FIRST_STRETCH
        while offset < len(order):
            active = active[
                norms[active] * upper_bounds[offset] >= top_k.floors(active)
            ]
            if not len(active):
                break
            block = order[offset : offset + block_size]
            scores = anchors.vectors.take(active).scores(candidates.vectors.take(block))
            eligible = scores >= top_k.floors(active)[:, None]
            eligible &= (
                anchors.labels[active, None] == candidates.labels[block]
            ) == same_label
            eligible &= anchors.ids[active, None] != candidates.ids[block]
            rows, cols = np.nonzero(eligible)
            top_k.offer(active[rows], scores[rows, cols], candidates.ids[block[cols]])
            num_scored += scores.size
            offset = offset + block_size
            block_size = min(2 * block_size, _LONGEST_STRETCH)
    return num_scored


def fit_cluster_centres(sample: Vectors, max_clusters: int) -> np.ndarray:
    """Fit 1 to ``max_clusters`` unit centres by spherical k-means with farthest-first seeding."""
    points = sample.units()[sample.lengths > 0]
    if not len(points):
        return np.zeros((1, points.shape[1]))
    seeds, max_similarity = [0], points @ points[0]
    while len(seeds) < max_clusters and max_similarity.min() < 1 - _BOUND_TOLERANCE:
        seeds.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, points @ points[seeds[-1]])
    centres = points[seeds]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centres)
        np.add.at(sums, (points @ centres.T).argmax(axis=1), points)
        centres = Vectors.of(sums).units()
    return centres


def _build_shared_list(
    members: Vectors, candidates: Vectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate indices by descending upper bound, and those bounds for a unit member."""
    centre = Vectors.of(members.units().sum(axis=0, keepdims=True)).units()
    upper_bounds = score_upper_bounds(
        candidates, centre, members.angles(centre).max(axis=0)
    )[:, 0]
    order = np.argsort(-upper_bounds, kind="stable")
    return order, upper_bounds[order]

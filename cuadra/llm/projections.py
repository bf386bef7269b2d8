"""Query-aware LSH (Huang et al., 2015) within an index partition, and range partitioning.

A partition holds one sorted array of its vectors per random projection. A vector collides with a
query in a projection if it falls in a window centred on the query's projected value. Widening the
windows replaces rehashing at a larger radius. Vectors that reach the collision threshold are scored
exactly, and the search stops once the radius covers the k-th best. Queries with a known radius and
wide windows are counted in batches (:mod:`cuadra.llm.prefix_sets`).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from cuadra.llm.batches import run_start_mask
from cuadra.llm.prefix_sets import PrefixBitsets, bitset_word_count

# Projected unit vectors and vector indices within a partition are both stored as 16-bit integers.
VALUE_TYPE = np.dtype("<i2")
PLACE_TYPE = np.dtype("<u2")
_QUANTISATION_SCALE = 32_000
# Sorted arrays store only the first value of each page, so windows are page-aligned.
PAGE_ENTRIES = 16
# Offsetting arrays by this much lets them be searched as one, even with the widest windows.
_SPACING = 8 * _QUANTISATION_SCALE

# Window half-width as a multiple of the radius; best separates near from slightly further vectors.
_WINDOW = 1.5
_INITIAL_RADIUS = 1 / 8
_RADIUS_GROWTH = 3
_CALIBRATION_DRAWS = 2000


@dataclass(frozen=True)
class CollisionCounting:
    """LSH parameters. Each true neighbour is found with probability about ``recall`` or higher."""

    projections: int = 128
    recall: float = 0.97
    seed: int = 1


class Projections:
    """Random projections for vectors of dimension ``size``, with calibrated search bounds.

    With high probability, a vector exactly at the search radius has at least ``threshold``
    collisions, and its distance in the first ``n`` projections is at most ``leading_share[n]`` times
    the radius. Orthogonal directions reduce the variance of both but are not independent, so the
    bounds are estimated by Monte Carlo sampling rather than derived analytically.
    """

    def __init__(self, method: CollisionCounting, size: int) -> None:
        rng = np.random.default_rng(method.seed)
        miss_rate = 1 - method.recall
        gaussian = rng.standard_normal((method.projections, size))
        bases = (
            gaussian[start : start + size] for start in range(0, len(gaussian), size)
        )
        self._directions = np.vstack([np.linalg.qr(basis.T)[0].T for basis in bases])
        offsets = rng.standard_normal((size, _CALIBRATION_DRAWS))
        projected = self._directions @ offsets / np.linalg.norm(offsets, axis=0)
        self.window = _WINDOW / math.sqrt(size)
        self.threshold = int(
            np.quantile((np.abs(projected) <= self.window).sum(axis=0), miss_rate)
        )
        squared_bounds = np.quantile(
            np.cumsum(projected**2, axis=0), 1 - miss_rate / 3, axis=1
        )
        self.leading_share = np.sqrt(np.append(0, squared_bounds))

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the quantised projections of the L2-normalised vectors."""
        values = (
            vectors
            @ self._directions.T
            / np.linalg.norm(vectors, axis=-1, keepdims=True)
        )
        return np.rint(values * _QUANTISATION_SCALE).astype(VALUE_TYPE)


@lru_cache(maxsize=8)
def projections_for(method: CollisionCounting, size: int) -> Projections:
    """Return the projections, which are cached per process and identical across processes."""
    return Projections(method, size)


@dataclass(frozen=True)
class Ranges:
    """A k-d tree that splits at the median of the first projection, then the second, and so on.

    Range 1 is the root, and range ``n`` is split at ``cuts[n]`` into ``2n`` and ``2n + 1``.
    """

    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray) -> "Ranges":
        """Fit ranges that divide ``sample`` evenly. It has one column per tree level."""
        cuts = np.full(1 << sample.shape[1], 0.5)
        nodes = np.ones(len(sample), np.int64)
        for values in sample.T:
            order = np.lexsort((values, nodes))
            group_starts = np.flatnonzero(run_start_mask(nodes[order]))
            median_rows = order[
                group_starts + (np.diff(group_starts, append=len(order)) - 1) // 2
            ]
            cuts[nodes[median_rows]] += values[median_rows]
            nodes = 2 * nodes + (values > cuts[nodes])
        return cls(cuts)

    def reached(
        self, vectors: np.ndarray, radii: np.ndarray | None, projections: Projections
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and the ranges to probe for them.

        Each vector's own range comes first, followed by other ranges that may hold a neighbour
        within its radius.
        """
        depth = len(self.cuts).bit_length() - 1
        values = projections.of(vectors)
        rows = np.arange(len(vectors))
        nodes = np.ones(len(vectors), np.int64)
        slack = np.zeros(len(vectors))
        if radii is not None:
            slack = (
                radii * _QUANTISATION_SCALE * projections.leading_share[depth] + depth
            ) ** 2
        for level in range(depth):
            margin = values[rows, level] - self.cuts[nodes]
            nodes = 2 * nodes + (margin > 0)
            sibling_slack = slack - margin**2
            crossing = np.flatnonzero(sibling_slack >= 0)
            rows = np.append(rows, rows[crossing])
            nodes = np.append(nodes, nodes[crossing] ^ 1)
            slack = np.append(slack, sibling_slack[crossing])
        return rows, nodes


def build_sorted_arrays(
    vectors: np.ndarray, method: CollisionCounting
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per projection, the vector indices in sorted order and each page's first value."""
    if len(vectors) > np.iinfo(PLACE_TYPE).max:
        raise ValueError("A part of an index has too many vectors.")
    values = np.ascontiguousarray(
        projections_for(method, vectors.shape[1]).of(vectors).T
    )
    order = np.argsort(values, axis=1, kind="stable")
    return order.astype(PLACE_TYPE), np.take_along_axis(
        values, order[:, ::PAGE_ENTRIES], 1
    )


class IndexPart:
    """One index partition: vectors and their arrays from :func:`build_sorted_arrays`.

    ``touched`` counts the array entries and prefix bitset words read by searches, and ``scored``
    counts exact similarity computations.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        entries: np.ndarray,
        page_values: np.ndarray,
        method: CollisionCounting,
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._norms = np.sqrt((vectors**2).sum(axis=1))
        self._projections = projections_for(method, vectors.shape[1])
        self._numbers = np.arange(len(entries))
        self._pages = page_values.shape[1]
        self._entries = entries.ravel()
        self._page_values = (page_values + _SPACING * self._numbers[:, None]).ravel()
        self.touched = self.scored = 0

    def search_all(
        self, queries: np.ndarray, k: int, floors: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each query's row index with neighbours at least as near as :meth:`search` finds."""
        windows = self._windows(
            self._projections.of(queries), cosine_to_distance(floors)[:, None]
        )
        bitset_cost = 2 * len(self._numbers) * bitset_word_count(len(self._ids))
        is_wide = (floors >= -1) & ((windows[1] - windows[0]).sum(axis=1) > bitset_cost)
        for row in np.flatnonzero(~is_wide):
            yield row, *self.search(queries[row], k, floors[row])
        if is_wide.any():
            bitsets = PrefixBitsets(self._entries.reshape(len(self._numbers), -1))
            candidates_per_query = bitsets.colliding(
                windows[:, is_wide], self._projections.threshold
            )
            for row, candidates in zip(np.flatnonzero(is_wide), candidates_per_query):
                self.touched += bitset_cost
                cosines = self._cosines(candidates, queries[row])
                yield row, *_top_k(self._ids[candidates], cosines, k, floors[row])

    def search(
        self, query: np.ndarray, k: int, floor: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and cosines of the top ``k`` found, nearest first and none below ``floor``."""
        centres = self._projections.of(query)
        max_radius = cosine_to_distance(floor)
        unscored = np.ones(len(self._ids), bool)
        collisions = np.zeros(len(self._ids), np.int64)
        ids = self._ids[:0]
        scores = np.zeros(0)
        windows = None
        radius = max_radius if floor >= -1 else _INITIAL_RADIUS
        while True:
            new_windows = (
                self._windows(centres, radius) + len(self._ids) * self._numbers
            )
            collisions = self._widened(collisions, windows, new_windows)
            windows = new_windows
            # Score the top k by collision count even below the threshold, to bound the radius early.
            min_collisions = self._projections.threshold
            if radius < max_radius:
                min_collisions = min(
                    min_collisions, np.sort(collisions[unscored])[-k:][0]
                )
            candidates = np.flatnonzero(unscored & (collisions >= min_collisions))
            unscored[candidates] = False
            scores = np.append(scores, self._cosines(candidates, query))
            ids, scores = _top_k(
                np.append(ids, self._ids[candidates]), scores, k, floor
            )
            kth_distance = (
                cosine_to_distance(scores[-1]) if len(ids) == k else max_radius
            )
            if kth_distance <= radius or not unscored.any():
                return ids, scores
            radius = min(radius * _RADIUS_GROWTH, kth_distance)

    def _cosines(self, indices: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Compute cosines by row-wise sum, which unlike matmul scores equal vectors identically."""
        self.scored += len(indices)
        products = self._vectors.take(indices, axis=0)
        products *= query
        return products.sum(axis=1) / (self._norms[indices] * np.sqrt((query**2).sum()))

    def _windows(self, centres: np.ndarray, radius: float | np.ndarray) -> np.ndarray:
        """Return the window start and end offsets, relative to each projection's array."""
        half_width = (
            np.ceil(
                np.minimum(radius * self._projections.window, 2) * _QUANTISATION_SCALE
            ).astype(int)
            + 1
        )
        centres = centres + _SPACING * self._numbers
        # Transpose so that lookups in the same array are consecutive, for cache locality.
        bounds = np.array([centres - half_width, centres + half_width + 1]).T
        pages = (
            np.searchsorted(self._page_values, bounds).T - self._pages * self._numbers
        )
        pages[0] -= 1
        return np.clip(pages * PAGE_ENTRIES, 0, len(self._ids))

    def _widened(
        self,
        counts: np.ndarray,
        old_windows: np.ndarray | None,
        new_windows: np.ndarray,
    ) -> np.ndarray:
        """Update collision counts from the newly covered entries, or the uncovered ones if fewer."""
        (low, high), starts = new_windows, len(self._ids) * self._numbers
        old_low, old_high = (low, low) if old_windows is None else old_windows
        covered = np.append(low, old_high), np.append(old_low, high)
        uncovered = np.append(starts, high), np.append(low, starts + len(self._ids))
        if (covered[1] - covered[0]).sum() <= (uncovered[1] - uncovered[0]).sum():
            return counts + self._count(*covered)
        return len(self._numbers) - self._count(*uncovered)

    def _count(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        runs = map(slice, starts.tolist(), ends.tolist())
        entries = np.concatenate([self._entries[run] for run in runs], dtype=np.intp)
        self.touched += len(entries)
        return np.bincount(entries, minlength=len(self._ids))


def cosine_to_distance(cosine: float | np.ndarray) -> float | np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int, floor: float
) -> tuple[np.ndarray, np.ndarray]:
    ids = ids[scores >= floor]
    scores = scores[scores >= floor]
    top_indices = np.lexsort((ids, -scores))[:k]
    return ids[top_indices], scores[top_indices]

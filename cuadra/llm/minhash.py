"""Shingle sets, MinHash signatures, and an inverted-index join over bounded tiles of documents."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from cuadra.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    offsets_to_segment_ids,
    ranges,
    run_start_mask,
    segment_sums,
    flatten_texts,
)
from cuadra.llm.words import NON_WHITESPACE, Words, mix64

_HASHES_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class MinHash:
    """Match texts whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    A pair exactly at the threshold is missed (too few signature collisions) with probability
    below ``miss_rate``. That probability drops steeply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    coordinates: int = 128
    miss_rate: float = 1e-6

    @cached_property
    def min_collisions(self) -> int:
        """The minimum number of signature coordinates on which a candidate pair must agree."""
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(sum(probability <= self.miss_rate for probability in cdf), 1)

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
        shingles, offsets = Words.of(texts, NON_WHITESPACE).shingles(self.shingle_words)
        for doc_shingles in np.split(shingles, offsets[1:-1]):
            doc_shingles.sort()
        is_first = run_start_mask(shingles)
        is_first[offsets[offsets < len(shingles)]] = True
        return shingles[is_first], lengths_to_offsets(segment_sums(is_first, offsets))

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one key per set and coordinate, combining the coordinate and its minimum hash."""
        seeds = mix64(np.arange(1, self.coordinates + 1, dtype=np.uint64)) | np.uint64(
            1
        )
        minima = np.zeros((self.coordinates, len(offsets) - 1), np.uint64)
        nonempty = np.flatnonzero(np.diff(offsets))
        step = _HASHES_PER_CHUNK // (len(shingles) + 1) + 1
        for start in range(0, self.coordinates, step):
            hashed = np.multiply.outer(seeds[start : start + step], shingles)
            minima[start : start + step, nonempty] = np.minimum.reduceat(
                hashed, offsets[nonempty], 1
            )
        return np.ascontiguousarray(mix64(minima.T + seeds)).view(np.int64)

    def abridged(self, signatures: np.ndarray) -> pa.BinaryArray:
        """Truncate each key to two bytes. This keeps all collisions and rarely adds false ones."""
        offsets = self.coordinates * np.arange(len(signatures) + 1)
        return to_binary_array(signatures.astype(np.uint16).ravel(), offsets)

    def collide(self, docs: pa.Table) -> pa.Table:
        """Return rows that reach ``min_collisions`` with another ``component`` in their ``tile``.

        Each probe-side row (``probes``) looks up its ``prefix`` keys in an inverted index of the
        build-side rows (``posted``), skipping rows in its own component. The longer posting lists
        are never merged: collisions with the remaining candidates are counted on the truncated
        (``abridged``) signatures. Each returned row has its row index in ``place``, and probe rows
        list their candidates' indices in ``partners``, by descending collision count.
        """
        # Sort so that a retried task assigns the same row indices.
        docs = docs.sort_by([("tile", "ascending"), ("doc_id", "ascending")])
        signatures, _ = flatten_texts(docs["abridged"].combine_chunks())
        signatures = signatures.view(np.uint16).reshape(len(docs), self.coordinates)
        component = docs["component"].to_numpy()
        matches = [np.zeros(0, np.int64)] * len(docs)
        for probe, candidates in _iter_prefix_candidates(docs):
            candidates = candidates[component[candidates] != component[probe]]
            collisions = (signatures[candidates] == signatures[probe]).sum(axis=1)
            num_matches = np.count_nonzero(collisions >= self.min_collisions)
            matches[probe] = candidates[np.argsort(-collisions)[:num_matches]]
        indices = np.concatenate(matches)
        offsets = lengths_to_offsets([*map(len, matches)])
        return (
            docs.select(["bundle", "doc_id", "component"])
            .append_column("place", pa.array(np.arange(len(docs))))
            .append_column("partners", to_list_array(indices.astype(np.int32), offsets))
            .take(np.union1d(indices, offsets_to_segment_ids(offsets)))
        )

    def confirm(self, docs: pa.Table) -> pa.Table:
        """Verify candidate pairs and return edges ``(a, b)`` that span the matching components.

        ``docs`` is the output of :meth:`collide` joined with ``text``. Pairs are verified on their
        full shingle sets, and pairs that are already connected are skipped.
        """
        docs = docs.sort_by("place")
        shingles, offsets = self.sets(docs["text"].combine_chunks())
        indices, pair_offsets = flatten_lists(docs["partners"])
        pair_rows = np.searchsorted(docs["place"], indices)
        initial = docs["component"].to_numpy()
        component = initial.copy()
        for probe in np.flatnonzero(np.diff(pair_offsets)):
            candidates = pair_rows[pair_offsets[probe] : pair_offsets[probe + 1]]
            candidates = candidates[component[candidates] != component[probe]]
            batch_size = 1
            while len(candidates):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                matches = batch[self._confirmed(shingles, offsets, probe, batch)]
                if len(matches):
                    merged = component[np.append(matches, probe)]
                    component[np.isin(component, merged)] = merged.min()
                    candidates = candidates[component[candidates] != component[probe]]
                batch_size *= 8
        _, first_rows = np.unique(initial, return_index=True)
        relabelled = first_rows[initial[first_rows] != component[first_rows]]
        return pa.table({"a": initial[relabelled], "b": component[relabelled]})

    def _confirmed(
        self,
        shingles: np.ndarray,
        offsets: np.ndarray,
        probe: int,
        candidates: np.ndarray,
    ) -> np.ndarray:
        probe_set = shingles[offsets[probe] : offsets[probe + 1]]
        sizes = offsets[candidates + 1] - offsets[candidates]
        other_sets = shingles[ranges(offsets[candidates], sizes)]
        in_probe = (
            probe_set.take(np.searchsorted(probe_set, other_sets), mode="clip")
            == other_sets
        )
        intersection = segment_sums(in_probe, lengths_to_offsets(sizes))
        return 100 * intersection >= self.percent * (
            len(probe_set) + sizes - intersection
        )


def _iter_prefix_candidates(docs: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe row with the build-side rows in its tile that share a prefix key.

    No pair is yielded twice.
    """
    keys, offsets = flatten_lists(docs["prefix"])
    is_indexed = docs["posted"].to_numpy()
    rows = offsets_to_segment_ids(offsets)
    keys = keys ^ docs["tile"].to_numpy()[rows]
    entries = np.flatnonzero(is_indexed[rows])
    entries = entries[np.argsort(keys[entries])]
    starts, ends = (
        np.searchsorted(keys[entries], keys, side) for side in ("left", "right")
    )
    postings = rows[entries]
    for probe in np.flatnonzero(docs["probes"].to_numpy()):
        key_slice = slice(offsets[probe], offsets[probe + 1])
        matched = np.zeros(len(docs), bool)
        matched[
            postings[ranges(starts[key_slice], ends[key_slice] - starts[key_slice])]
        ] = True
        yield probe, np.flatnonzero(matched[:probe] if is_indexed[probe] else matched)

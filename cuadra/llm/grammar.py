"""Re-Pair grammar compression (Larsson and Moffat, 2000) for the token ids of one shard.

The original algorithm replaces one pair at a time. Here, each pass replaces every repeated pair
wherever it is more frequent than its two overlapping neighbours, which covers all occurrences of
the most frequent pair. Passes continue until no pair is frequent enough for a rule. Pairs of
existing symbols can only become less frequent, so each pass counts only the pairs that were still
repeated in the previous pass and those created by its replacements.
"""

from dataclasses import dataclass

import numpy as np

from cuadra.llm.batches import lengths_to_offsets, ranges, run_start_mask
from cuadra.llm.tokenization import ID_TYPE
from cuadra.llm.words import mix64

# Storing a rule takes three integers, so it needs at least three uses to break even.
_MIN_USES = 3


@dataclass(frozen=True)
class Grammar:
    """Production rules and the compressed ``sequence`` of symbols that results from applying them.

    Symbols below ``terminals`` are token ids. Nonterminal ``terminals + i`` represents the pair
    ``left[i]``, ``right[i]``, which expands to ``lengths[i]`` token ids.
    """

    terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> "Grammar":
        """Compress ``ids`` until no pair has three non-overlapping occurrences in the sequence."""
        terminals = int(ids.max(initial=0)) + 1
        sequence = ids.astype(ID_TYPE)
        left, right, lengths = np.ones((3, terminals + len(ids) // _MIN_USES), ID_TYPE)
        num_symbols = terminals
        candidates = np.arange(len(sequence) - 1)
        while len(candidates):
            repeated, ranks, overlapping = _repeated(sequence, candidates, num_symbols)
            if not len(repeated):
                break
            positions, rules = _select_replacements(repeated, ranks)
            rules += num_symbols
            left[rules], right[rules] = sequence[positions], sequence[positions + 1]
            new_rules = slice(num_symbols, num_symbols := int(rules.max()) + 1)
            lengths[new_rules] = lengths[left[new_rules]] + lengths[right[new_rules]]
            sequence[positions] = rules
            keep_mask = np.ones(len(sequence), bool)
            is_candidate = np.zeros(len(sequence), bool)
            keep_mask[positions + 1] = False
            is_candidate[repeated] = is_candidate[overlapping] = is_candidate[
                positions - 1
            ] = True
            sequence = sequence[keep_mask]
            candidates = np.flatnonzero(is_candidate[keep_mask][:-1])
        nonterminals = slice(terminals, num_symbols)
        return cls(
            terminals,
            left[nonterminals],
            right[nonterminals],
            lengths[nonterminals],
            sequence,
        )

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the symbols that overlap it."""
        lengths = np.concatenate([np.ones(self.terminals, np.int64), self.lengths])
        offsets = lengths_to_offsets(lengths.take(self.sequence))
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        if start >= stop:
            return self.sequence[:0]
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        ids = np.empty(offsets[last] - offsets[first], ID_TYPE)
        symbols = self.sequence[first:last]
        positions = offsets[first:last] - offsets[first]
        while len(symbols):
            ids[positions] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.terminals)
            rules = symbols.take(nonterminal_idx).astype(np.intp) - self.terminals
            positions = positions.take(nonterminal_idx)
            left = self.left.take(rules)
            symbols = np.concatenate([left, self.right.take(rules)])
            positions = np.concatenate([positions, positions + lengths.take(left)])
        return ids[start - offsets[first] : stop - offsets[first]]


def _repeated(
    sequence: np.ndarray, places: np.ndarray, symbols: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions of frequent pairs, their ranks, and the positions skipped as overlaps.

    Only pairs starting at ``places`` are counted, and a pair needs ``_MIN_USES`` occurrences. Pairs
    overlap within a run of one symbol, so only every second one counts. Rank increases with
    frequency. Ties are broken by hash, so each pass compresses a repeated passage throughout.
    """
    pairs = sequence.take(places).astype(np.int64)
    pairs *= symbols
    pairs += sequence[1:].take(places)
    repeat_idx = np.flatnonzero(pairs[1:] == pairs[:-1]) + 1
    repeat_idx = repeat_idx[places[repeat_idx] == places[repeat_idx - 1] + 1]
    run_start = np.where(np.diff(repeat_idx, prepend=-1) > 1, repeat_idx, 0)
    overlapping = repeat_idx[(repeat_idx - np.maximum.accumulate(run_start)) % 2 == 0]
    pairs[overlapping] = symbols * symbols
    order, pairs = (
        array[: len(places) - len(overlapping)] for array in _sort_pairs(pairs, symbols)
    )
    is_first = run_start_mask(pairs)
    has_min_uses = pairs[_MIN_USES - 1 :] == pairs[: 1 - _MIN_USES]
    starts = np.flatnonzero(has_min_uses & is_first[: len(has_min_uses)])
    counts = (
        np.flatnonzero(has_min_uses & np.append(is_first, True)[_MIN_USES:])
        + _MIN_USES
        - starts
    )
    pair_ranks = np.empty(len(counts), np.int32)
    tie_break = (mix64(pairs[starts].view(np.uint64)) >> 40).view(np.int64)
    pair_ranks[np.argsort(counts << 24 | tie_break)] = np.arange(1, len(counts) + 1)
    ranks = np.zeros(len(places), np.int32)
    ranks[order[ranges(starts, counts)]] = np.repeat(pair_ranks, counts)
    frequent_idx = np.flatnonzero(ranks > 0)
    return places.take(frequent_idx), ranks.take(frequent_idx), places[overlapping]


def _select_replacements(
    places: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of non-overlapping pairs to replace and their zero-based rule ids."""
    has_gap = np.diff(places) > 1
    is_rising = ranks[1:] > ranks[:-1]
    peaks = np.flatnonzero(
        np.append(True, has_gap | is_rising) & np.append(has_gap | ~is_rising, True)
    )
    peak_ranks = ranks.take(peaks).astype(np.intp)
    has_min_uses = np.bincount(peak_ranks) >= _MIN_USES
    selected = np.flatnonzero(has_min_uses.take(peak_ranks))
    return places.take(peaks.take(selected)), (np.cumsum(has_min_uses) - 1).take(
        peak_ranks.take(selected)
    )


def _sort_pairs(pairs: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and the sorted pairs. May overwrite the input array."""
    index_bits = len(pairs).bit_length()
    if (symbols * symbols).bit_length() + index_bits > 63:
        order = np.argsort(pairs)
        return order, pairs[order]
    # Sorting values with their index packed into the low bits is several times faster than argsort.
    pairs <<= index_bits
    pairs |= np.arange(len(pairs))
    pairs.sort()
    return pairs & ((1 << index_bits) - 1), pairs >> index_bits

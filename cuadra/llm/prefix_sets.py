"""Count collisions in wide windows of sorted arrays without scanning their entries.

At evenly spaced checkpoints along each array, a bitset records the vectors before the checkpoint.
The vectors in a window of any width are then the difference of two bitsets. Windows are summed
across arrays with a bit-sliced adder, which processes 64 vectors per operation.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np

# With this many, 128 arrays of 8,192 vectors take 17 MB and a window grows by under 2% of its array.
_NUM_CHECKPOINTS = 128
_WORD_TYPE, _WORD_BITS = np.dtype("<u8"), 64
# Sized so that one array's window bitsets for a chunk of queries fit in the CPU cache.
_WORDS_PER_CHUNK = 1 << 13


def bitset_word_count(num_vectors: int) -> int:
    """Return the number of 64-bit words in a bitset of ``num_vectors`` vectors."""
    return math.ceil(num_vectors / _WORD_BITS)


class PrefixBitsets:
    """Prefix bitsets of sorted arrays. Each row of ``entries`` holds the indices of all vectors."""

    def __init__(self, entries: np.ndarray) -> None:
        self._vectors = entries.shape[1]
        self._stride, self._words = math.ceil(
            self._vectors / _NUM_CHECKPOINTS
        ), bitset_word_count(self._vectors)
        self._sets = np.zeros(
            (len(entries), _NUM_CHECKPOINTS + 1, self._words), _WORD_TYPE
        )
        next_checkpoint_offsets = (
            np.arange(self._vectors) // self._stride + 1
        ) * self._words
        for bitsets, indices in zip(self._sets, entries):
            bits = 1 << (indices % _WORD_BITS).astype(_WORD_TYPE)
            np.add.at(
                bitsets.ravel(), next_checkpoint_offsets + indices // _WORD_BITS, bits
            )
        for checkpoint in range(_NUM_CHECKPOINTS):
            self._sets[:, checkpoint + 1] |= self._sets[:, checkpoint]

    def colliding(self, windows: np.ndarray, threshold: int) -> Iterator[np.ndarray]:
        """Yield, for each query, the indices of the vectors in at least ``threshold`` windows.

        ``windows`` holds the start offsets and then the end offsets, each with one row per query
        and one column per array. Windows are rounded outward to the nearest checkpoints.
        """
        starts = windows[0] // self._stride
        ends = -(-windows[1] // self._stride)
        chunk_size = math.ceil(_WORDS_PER_CHUNK / self._words)
        for offset in range(0, len(starts), chunk_size):
            chunk = slice(offset, offset + chunk_size)
            arrays = zip(self._sets, starts[chunk].T, ends[chunk].T)
            candidates = _members_in_at_least(
                (sets[end] ^ sets[start] for sets, start, end in arrays), threshold
            )
            bits = np.unpackbits(
                candidates.view(np.uint8), 1, self._vectors, bitorder="little"
            )
            yield from map(np.flatnonzero, bits.view(bool))


def _members_in_at_least(bitsets: Iterable[np.ndarray], threshold: int) -> np.ndarray:
    """Return the bits set in at least ``threshold`` bitsets. Requires at least one bitset."""
    meets_threshold = ~_WORD_TYPE.type(0)
    carries = bitsets
    while carries:
        sum_bits, carries = _carry_save_add(iter(carries))
        meets_threshold = (
            meets_threshold & sum_bits if threshold & 1 else meets_threshold | sum_bits
        )
        threshold >>= 1
    return np.zeros_like(meets_threshold) if threshold else meets_threshold


def _carry_save_add(
    bitsets: Iterator[np.ndarray],
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sum bits (parity) and half as many carry bitsets, each with twice the weight."""
    sum_bits, carries = next(bitsets), []
    for first in bitsets:
        second = next(bitsets, 0)
        half_sum = first ^ second
        carries.append(first & second | half_sum & sum_bits)
        sum_bits = sum_bits ^ half_sum
    return sum_bits, carries

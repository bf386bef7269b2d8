"""Tokenization of text batches, with 64-bit hashing of words and word n-grams."""

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from cuadra.llm.batches import lengths_to_offsets, ranges, segment_sums, flatten_texts

# SplitMix64 generator constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NON_WHITESPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9a-z\x80-\xFF]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


@dataclass
class Words:
    """A tokenized batch of texts. Text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes) -> "Words":
        """ASCII-lowercase the texts and tokenize them into maximal runs of a :func:`byte_class`."""
        raw, text_offsets = flatten_texts(texts)
        data = raw.tobytes().lower()
        in_word = np.frombuffer(b"\0" + data.translate(word_bytes) + b"\0", bool)
        continues_word = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word[1:] ^ continues_word)
        ends = np.flatnonzero(in_word[:-1] ^ continues_word)
        return cls(data, starts, ends - starts, np.searchsorted(starts, text_offsets))

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return self.hash_spans(self.starts, self.lengths)

    def hash_spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash the full contents of each byte span, reading it in 8-byte chunks."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )

        def hash_chunk(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            value = uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(value + remaining.astype(np.uint64) * _GOLDEN_GAMMA)

        hashes = hash_chunk(starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_idx] - 1) // 8
        span_idx = np.repeat(long_idx, extra_chunks)
        chunk_offsets = 8 * ranges(np.ones_like(extra_chunks), extra_chunks)
        tail_hashes = hash_chunk(
            starts[span_idx] + chunk_offsets, lengths[span_idx] - chunk_offsets
        )
        hashes[long_idx] = mix64(
            hashes[long_idx]
            + segment_sums(mix64(tail_hashes), lengths_to_offsets(extra_chunks))
        )
        return hashes

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's n-grams of ``size`` words, and the per-text offsets."""
        num_windows = max(len(self.starts) - size + 1, 0)
        rolling_hashes = np.zeros(num_windows, np.uint64)
        for i in range(size):
            rolling_hashes *= _GOLDEN_GAMMA
            rolling_hashes += self.hashes[i : i + num_windows]
        ngram_counts = np.maximum(np.diff(self.bounds) - size + 1, 0)
        return mix64(
            rolling_hashes[ranges(self.bounds[:-1], ngram_counts)]
        ), lengths_to_offsets(ngram_counts)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`grams`, but hash a non-empty text under ``size`` words as one shingle."""
        ngrams, offsets = self.grams(size)
        word_counts = np.diff(self.bounds)
        is_short = (word_counts > 0) & (word_counts < size)
        positions = ranges(
            np.zeros(is_short.sum(), np.int64), word_counts[is_short]
        ).astype(np.uint64)
        positional_hashes = mix64(
            self.hashes[ranges(self.bounds[:-1][is_short], word_counts[is_short])]
            + positions
        )
        text_hashes = segment_sums(
            positional_hashes, lengths_to_offsets(word_counts[is_short])
        )
        return np.insert(
            ngrams, offsets[:-1][is_short], text_hashes
        ), offsets + lengths_to_offsets(is_short)

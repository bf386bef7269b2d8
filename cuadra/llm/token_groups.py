"""Align two tokenizations of a batch of texts into groups, split at shared token boundaries."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cuadra.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    flatten_texts,
)
from cuadra.llm.pieces import PieceEncoder, PieceModel
from cuadra.llm.tokenization import ID_TYPE, Encoder

# An id pair is packed into one integer, with tokenizer B's id in the low ID_BITS bits.
ID_BITS = 21
ID_MASK = (1 << ID_BITS) - 1


@dataclass(frozen=True)
class Side:
    """One tokenizer's output. Text ``i`` has the tokens from ``bounds[i]`` to ``bounds[i + 1]``.

    A token's code is its id shifted left by one bit, with the low bit set if it ends a group.
    """

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_binaries(cls, serialized: pa.Array) -> "Side":
        """Deserialize the output of :meth:`binaries`."""
        data, bounds = flatten_texts(serialized)
        return cls(data.view(ID_TYPE), bounds // ID_TYPE.itemsize)

    def binaries(self) -> pa.BinaryArray:
        """Serialize each text's codes as little-endian 32-bit integers."""
        return to_binary_array(self.codes, self.bounds)

    @cached_property
    def group_bounds(self) -> np.ndarray:
        """The start offset of each group, followed by the end offset of the last group."""
        return np.append(0, np.flatnonzero((self.codes & 1).astype(bool)) + 1)

    def distinct_ids(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group index, id and count of each distinct id per group, in group order."""
        packed_keys = (
            offsets_to_segment_ids(self.group_bounds) << ID_BITS | self.codes >> 1
        )
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        return packed_keys >> ID_BITS, packed_keys & ID_MASK, counts


@dataclass(frozen=True)
class TokenGroups:
    """The aligned tokens of several texts. Both sides have the same groups, in the same order."""

    a: Side
    b: Side

    @cached_property
    def bounds(self) -> np.ndarray:
        """Group offsets: text ``i`` has the groups from ``bounds[i]`` to ``bounds[i + 1]``."""
        return np.searchsorted(self.a.group_bounds, self.a.bounds)

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each group's packed id pairs, their link counts, and the offsets of each text.

        On a long run of one character, the two sides may never share a token boundary. Repeated ids
        within a group are therefore counted instead of being paired individually.
        """
        a_groups, a_ids, a_counts = self.a.distinct_ids()
        b_groups, b_ids, b_counts = self.b.distinct_ids()
        b_bounds = lengths_to_offsets(np.bincount(b_groups))
        match_counts = np.diff(b_bounds)[a_groups]
        b_indices = ranges(b_bounds[a_groups], match_counts)
        pairs = np.repeat(a_ids << ID_BITS, match_counts) | b_ids[b_indices]
        link_counts = np.repeat(a_counts, match_counts) * b_counts[b_indices]
        return (
            pairs,
            link_counts,
            lengths_to_offsets(match_counts)[np.searchsorted(a_groups, self.bounds)],
        )

    def written(self) -> pa.StringArray:
        """Format each text's groups as ``a1,a2|b1;a3|b2,b3``, or as "" if it has no tokens."""
        a, b = self.a, self.b
        num_codes = (
            1 << int(max(a.codes.max(initial=1), b.codes.max(initial=1))).bit_length()
        )
        merged = np.empty(len(a.codes) + len(b.codes), ID_TYPE)
        merged[
            ranges(a.group_bounds[:-1] + b.group_bounds[:-1], np.diff(a.group_bounds))
        ] = a.codes
        b_positions = ranges(
            a.group_bounds[1:] + b.group_bounds[:-1], np.diff(b.group_bounds)
        )
        merged[b_positions] = b.codes + num_codes
        formatted = to_list_array(
            _format_codes(num_codes).take(merged), a.bounds + b.bounds
        )
        return pc.ascii_rtrim(pc.binary_join(formatted, ""), ";")


class Aligner:
    """Aligns a byte-level ``tokenizers`` vocabulary (A) with a SentencePiece model (B)."""

    def __init__(self, vocabulary: bytes, model: bytes) -> None:
        encoder_a = Encoder(vocabulary)
        piece_model = PieceModel(model)
        self._encoders = encoder_a, PieceEncoder(piece_model)
        self._spellings = encoder_a.spellings(), piece_model.spellings()
        self._lengths = [
            pc.binary_length(token_bytes).to_numpy() for token_bytes in self._spellings
        ]
        if max(map(len, self._spellings)) > ID_MASK:
            raise ValueError(f"A vocabulary may have at most {ID_MASK} entries.")

    def align(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, TokenGroups]]:
        """Yield each slice's rows and token groups, prefixing non-empty texts with a space."""
        texts = batch["text"].cast(pa.string())
        prefixed = pc.binary_join_element_wise(
            pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
        )
        batch = batch.drop_columns("text").append_column("text", prefixed)
        encoded = (encoder.encode_slices(batch) for encoder in self._encoders)
        for (rows, *a), (_, *b) in zip(*encoded, strict=True):
            yield rows, self._grouped(self._faithful(rows["text"], [a, b]))

    def _faithful(
        self, texts: pa.Array, sides: list
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return ids and offsets, dropping the tokens of texts either side cannot round-trip."""
        round_trips = np.ones(len(texts), bool)
        for (ids, bounds), token_bytes in zip(sides, self._spellings):
            decoded = pc.binary_join(to_list_array(token_bytes.take(ids), bounds), b"")
            round_trips &= pc.equal(decoded, texts.cast(pa.binary())).to_numpy(
                zero_copy_only=False
            )
        ids_and_counts = ((ids, np.diff(bounds)) for ids, bounds in sides)
        return [
            (
                ids[np.repeat(round_trips, counts)],
                lengths_to_offsets(counts * round_trips),
            )
            for ids, counts in ids_and_counts
        ]

    def _grouped(self, sides: list[tuple[np.ndarray, np.ndarray]]) -> TokenGroups:
        end_offsets = [
            np.cumsum(lengths.take(ids))
            for (ids, _), lengths in zip(sides, self._lengths)
        ]
        boundary_counts = np.zeros(end_offsets[0].max(initial=0) + 1, np.uint8)
        for side_ends in end_offsets:
            boundary_counts[side_ends] += 1
        flagged_sides = zip(
            sides, (boundary_counts[side_ends] == 2 for side_ends in end_offsets)
        )
        return TokenGroups(
            *(
                Side(ids << 1 | is_group_end, bounds)
                for (ids, bounds), is_group_end in flagged_sides
            )
        )


@lru_cache(maxsize=1)
def aligner_for(vocabulary: bytes, model: bytes) -> Aligner:
    """Return the per-process aligner, whose pre-token caches are reused across tasks."""
    return Aligner(vocabulary, model)


@lru_cache(maxsize=4)
def _format_codes(codes: int) -> pa.StringArray:
    """Build a lookup table from code to token id and trailing delimiter, for A and then for B."""
    return pa.array(
        [
            f"{code >> 1}{delimiters[code & 1]}"
            for delimiters in (",|", ",;")
            for code in range(codes)
        ]
    )

"""Harmonic bin packing (Lee and Lee, 1985) of tokenized documents into training sequences.

A piece longer than 1/(k+1) and at most 1/k of the sequence capacity is in size class k, and a
sequence of that class holds exactly k pieces. The shortest pieces share the last class, whose
sequences are filled next-fit. Each partition thus keeps one open sequence per class and is packed
independently: token ids are shuffled only for the few sequences that are still open at the end.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cuadra.llm.batches import map_batches
from cuadra.llm.corpus import deduplicate_documents
from cuadra.llm.tokenization import ID_TYPE, encoder_for, read_vocabulary
from cuadra.runtime.scratch import materialize

# A sequence id is the partition id followed by a serial number. Pools, which repack leftover
# pieces, use the upper half of the serial number range.
_SERIAL_BITS = 32
_WORKERS_PER_POOL = 64

_INTEGER_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "pool",
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)


class Piece(NamedTuple):
    """A contiguous span of a document's token ``ids``, beginning at token offset ``start``."""

    doc_id: int
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass(frozen=True)
class HarmonicClasses:
    """Size classes and document splitting rules for harmonic packing.

    ``max_slack`` is the fraction of its slot that a piece may leave unused. A piece that would
    leave more is split to fill a slot of the next class, and the same rule applies to the
    remainder. With ``max_slack=1``, a document is split only if it exceeds the sequence capacity.
    """

    capacity: int = 2048
    classes: int = 16
    max_slack: float = 0.1

    def class_of(self, length: int) -> int:
        """Return how many pieces of this length fit in a sequence, capped at ``classes``."""
        return min(self.capacity // length, self.classes)

    def cut(self, doc_id: int, token_ids: np.ndarray) -> Iterator[Piece]:
        """Split a document into pieces and yield them in order."""
        start = 0
        while start < len(token_ids):
            length = min(len(token_ids) - start, self.capacity)
            size_class = self.class_of(length)
            if size_class < self.classes and length < (1 - self.max_slack) * (
                self.capacity // size_class
            ):
                length = self.capacity // (size_class + 1)
            yield Piece(
                doc_id,
                start,
                length,
                len(token_ids),
                token_ids[start : start + length].tobytes(),
            )
            start += length


class _OpenSequences:
    """Packing state that holds at most one open sequence per size class."""

    def __init__(self, rule: HarmonicClasses) -> None:
        self._rule = rule
        self._open: dict[int, list[Piece]] = {}
        self._short_ids = 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a piece and yield the sequence that is closed as a result, if any."""
        size_class = self._rule.class_of(piece.length)
        if size_class == self._rule.classes:
            if self._short_ids + piece.length > self._rule.capacity:
                self._short_ids = 0
                yield self._open.pop(size_class)
            self._short_ids += piece.length
        self._open.setdefault(size_class, []).append(piece)
        if (
            size_class < self._rule.classes
            and len(self._open[size_class]) == size_class
        ):
            yield self._open.pop(size_class)

    def merged(self) -> list[list[Piece]]:
        """Return the open sequences, merged where they fit using first-fit decreasing."""
        sequences: list[list[Piece]] = []
        for pieces in sorted(self._open.values(), key=_filled, reverse=True):
            remaining = self._rule.capacity - _filled(pieces)
            if target := next(
                (other for other in sequences if _filled(other) <= remaining), None
            ):
                target.extend(pieces)
            else:
                sequences.append(list(pieces))
        return sequences


def pack_documents(
    documents: DataFrame,
    vocabulary_path: str,
    *,
    end_id: int,
    rule: HarmonicClasses = HarmonicClasses(),
) -> DataFrame:
    """Tokenize and pack documents, returning each piece with its document and sequence offsets.

    The columns are ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    and ``ids``, which holds little-endian 32-bit token ids. Sequence ids are not contiguous. Each
    document ends with ``end_id``, and a null or empty text produces only that token. Rows with a
    null ``doc_id`` are dropped, and duplicate ids are deduplicated by keeping the greatest text.
    Texts are never truncated, other columns are ignored, and empty input produces an empty result.
    """
    vocabulary = read_vocabulary(vocabulary_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        sequences = _OpenSequences(rule)
        sequence_ids = count(partition_id << _SERIAL_BITS)
        for doc_ids, token_ids, offsets in encoder_for(vocabulary).encode(
            batches, end_id
        ):
            closed = []
            for doc_id, doc_token_ids in zip(
                doc_ids.tolist(), np.split(token_ids, offsets[1:-1])
            ):
                for piece in rule.cut(doc_id, doc_token_ids):
                    closed.extend(sequences.add(piece))
            yield _sequences_to_batch(closed, sequence_ids)
        yield _sequences_to_batch(
            sequences.merged(), sequence_ids, pool=partition_id // _WORKERS_PER_POOL
        )

    def repack_pool(leftovers: pa.Table) -> pa.Table:
        sequences, closed = _OpenSequences(rule), []
        ordered = leftovers.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        for row in ordered.select(Piece._fields).to_pylist():
            closed.extend(sequences.add(Piece(**row)))
        sequence_ids = count(
            (2 * leftovers["pool"][0].as_py() + 1) << (_SERIAL_BITS - 1)
        )
        return pa.Table.from_batches(
            [_sequences_to_batch(closed + sequences.merged(), sequence_ids)]
        )

    schema = from_arrow_schema(_PIECE_SCHEMA)
    pieces = materialize(
        map_batches(deduplicate_documents(documents), pack_partition, schema), "zstd"
    )
    repacked = (
        pieces.where(F.col("pool").isNotNull())
        .groupBy("pool")
        .applyInArrow(repack_pool, schema)
    )
    return pieces.where(F.col("pool").isNull()).unionByName(repacked).drop("pool")


def assemble_sequences(
    pieces: DataFrame, *, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return each sequence's padded ``ids``, ``length`` and attention boundary ``offsets``."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(ordered.alias("pieces"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.rpad(token_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
        )
    )


def _filled(pieces: list[Piece]) -> int:
    return sum(piece.length for piece in pieces)


def _sequences_to_batch(
    sequences: list[list[Piece]], sequence_ids: Iterator[int], pool: int | None = None
) -> pa.RecordBatch:
    rows = []
    for pieces, sequence_id in zip(sequences, sequence_ids):
        offset = 0
        for piece in pieces:
            placement = {"sequence_id": sequence_id, "offset": offset, "pool": pool}
            rows.append(piece._asdict() | placement)
            offset += piece.length
    return pa.RecordBatch.from_pylist(rows, _PIECE_SCHEMA)

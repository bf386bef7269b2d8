"""Detect benchmark contamination in a corpus by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The k-gram with the lowest hash in each window of words is selected as its fingerprint. Identical
windows have the same fingerprint, so joining documents to benchmark items on it finds every shared
window. Each match is then expanded to its surrounding windows, which are joined to the benchmark's
windows. Each window is stored once, regardless of how many items contain it: windows with the same
item set form an equivalence class, and a document is joined to each class's items only once.

A fixed-size bitset of the benchmark's fingerprints prefilters the corpus scan, dropping most
non-matching fingerprints. A larger benchmark adds false positives but never false negatives.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    map_slices,
    ranges,
    run_start_mask,
)
from cuadra.llm.corpus import (
    select_id_and_text,
    deduplicate_by_key,
    deduplicate_documents,
    filter_by_ids,
)
from cuadra.llm.words import ALPHANUMERIC, Words, mix64
from cuadra.operators.skew import lookup
from cuadra.runtime.scratch import materialize

_FILTER_BITS = 1 << 26
_ANCHORS_SCHEMA = "anchors array<struct<fingerprint: long, width: int, first: long, context: array<long>>>"


def compute_benchmark_overlap(
    documents: DataFrame, benchmark: DataFrame, *, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find the words in each document that are covered by a window of any benchmark item.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lower-cased. A window is
    ``window`` consecutive words of an item, or the whole item if it is shorter. The output columns
    are ``doc_id``, ``n_words``, ``n_hit``, the merged ``spans`` of matched words (``start``,
    exclusive ``end``) and the sorted ``item_ids``. ``gram`` affects performance only.

    Null or empty text has no words. Rows with a null ``doc_id`` are dropped, and duplicate ids are
    resolved by keeping the greatest text. Duplicate item ids are listed once; an item with a null
    id still produces hits but is not listed. Text is never truncated, and other columns are
    ignored. An empty corpus produces no rows, and an empty benchmark produces no hits.
    """
    winnowed, items = _compute_fingerprints(
        deduplicate_documents(documents), benchmark, window, gram
    )
    classes, class_items = build_window_classes(
        _windows(items).select("window", "item_id")
    )
    hits = _aggregate_hits(_occurrences(winnowed, items, classes, "inner"), class_items)
    hit_words = F.coalesce("hit_words", F.array())
    return winnowed.join(hits, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.size(hit_words).cast("long").alias("n_hit"),
        _merge_into_spans(hit_words).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, *, window: int = 10, gram: int = 5
) -> DataFrame:
    """Return the documents with no :func:`compute_benchmark_overlap` hits, keeping all columns.

    Item ids are not needed here, so the join from windows to items is skipped.
    """
    documents = deduplicate_by_key(documents)
    winnowed, items = _compute_fingerprints(
        select_id_and_text(documents), benchmark, window, gram
    )
    windows = materialize(_windows(items).select("window").distinct())
    contaminated_ids = (
        _occurrences(winnowed, items, windows, "left_semi").select("doc_id").distinct()
    )
    return filter_by_ids(documents, contaminated_ids, "left_anti")


def build_window_classes(item_windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build two lookup tables: ``window`` to ``class``, and ``class`` to ``item_ids``.

    A class is keyed by a 128-bit digest of its items, which supports map-side aggregation. Its
    item list is no longer than that of any single document containing one of its windows.
    """
    pairs = materialize(item_windows.distinct())
    digest_parts = (F.bit_xor(F.xxhash64(F.lit(seed), "item_id")) for seed in (1, 2))
    classes = materialize(
        pairs.groupBy("window").agg(F.struct(*digest_parts).alias("class"))
    )
    representatives = classes.groupBy("class").agg(F.min("window").alias("window"))
    items_by_class = lookup(pairs, representatives, "window").groupBy("class")
    return classes, materialize(
        items_by_class.agg(F.collect_list("item_id").alias("item_ids"))
    )


def winnow(
    words: Words, width: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text index, start position and fingerprint per window run sharing a minimum k-gram."""
    gram = min(gram, width)
    grams, offsets = words.grams(gram)
    grams_per_window = width - gram + 1
    # Pack the position into the low 32 bits so the minimum identifies its k-gram (leftmost on ties).
    packed = grams >> 32 << 32 | np.arange(len(grams), dtype=np.uint64)
    minima = packed[: max(len(grams) - grams_per_window + 1, 0)].copy()
    for shift in range(1, grams_per_window):
        np.minimum(minima, packed[shift : shift + len(minima)], out=minima)
    windows = ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - grams_per_window + 1, 0)
    )
    run_starts = windows[run_start_mask(minima[windows])]
    selected = (minima[run_starts] & 0xFFFFFFFF).astype(np.int64)
    text_idx = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(selected, offsets))
    )
    return (
        text_idx,
        run_starts - offsets[text_idx],
        mix64(grams[selected] + np.uint64(width)).view(np.int64),
    )


def _compute_fingerprints(
    documents: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return documents with ``n_words`` and prefiltered ``anchors``, and one row per item anchor."""

    def winnow_items(batch: pa.RecordBatch) -> dict:
        words = Words.of(batch["text"], ALPHANUMERIC)
        item_widths = np.minimum(np.diff(words.bounds), window)
        anchors = _extract_anchors(
            words, range(1, window + 1), gram, lambda w, idx, _: item_widths[idx] == w
        )
        return {"item_id": batch["item_id"], "anchors": anchors}

    schema = f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, {_ANCHORS_SCHEMA}"
    items = map_slices(benchmark.select("item_id", "text"), winnow_items, schema)
    items = materialize(items.select("item_id", F.inline("anchors")))
    widths = sorted({window, *items.agg(F.collect_set("width")).first()[0]})
    bitset = documents.sparkSession.sparkContext.broadcast(
        _build_fingerprint_bitset(items)
    )

    def might_match(
        _width: int, _text_idx: np.ndarray, fingerprints: np.ndarray
    ) -> np.ndarray:
        bits = fingerprints & (_FILTER_BITS - 1)
        return bitset.value[bits >> 6] >> (bits & 63) & 1 == 1

    def winnow_documents(batch: pa.RecordBatch) -> dict:
        words = Words.of(batch["text"], ALPHANUMERIC)
        anchors = _extract_anchors(words, widths, gram, might_match)
        return {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(words.bounds),
            "anchors": anchors,
        }

    schema = f"doc_id long, n_words long, {_ANCHORS_SCHEMA}"
    return materialize(map_slices(documents, winnow_documents, schema)), items


def _extract_anchors(
    words: Words, widths: Sequence[int], gram: int, predicate: Callable
) -> pa.ListArray:
    """Return each text's fingerprints that pass ``predicate``, with their windows' word hashes."""
    text_idx_chunks, anchors = [], []
    for width in widths:
        text_idx, starts, fingerprints = winnow(words, width, gram)
        selected = np.flatnonzero(predicate(width, text_idx, fingerprints))
        # A next start of 0 marks a text's last run, since the following run begins another text.
        next_starts = np.append(starts, 0)[selected + 1]
        text_idx = text_idx[selected]
        starts = starts[selected]
        fingerprints = fingerprints[selected]
        lengths = (
            np.where(
                next_starts, next_starts + width - 1, np.diff(words.bounds)[text_idx]
            )
            - starts
        )
        context = words.hashes.view(np.int64)[
            ranges(words.bounds[text_idx] + starts, lengths)
        ]
        fields = {
            "fingerprint": pa.array(fingerprints),
            "width": pa.array(np.full(len(selected), width, np.int32)),
            "first": pa.array(starts),
            "context": to_list_array(context, lengths_to_offsets(lengths)),
        }
        text_idx_chunks.append(text_idx)
        anchors.append(pa.StructArray.from_arrays(list(fields.values()), list(fields)))
    text_idx = np.concatenate(text_idx_chunks)
    sorted_anchors = pa.concat_arrays(anchors).take(np.argsort(text_idx, kind="stable"))
    return to_list_array(
        sorted_anchors,
        lengths_to_offsets(np.bincount(text_idx, minlength=len(words.bounds) - 1)),
    )


def _build_fingerprint_bitset(items: DataFrame) -> np.ndarray:
    bit = F.pmod("fingerprint", F.lit(_FILTER_BITS)).cast("int")
    nonzero_blocks = (
        items.select(bit.alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("place"))
        .agg(F.expr("bit_or(shiftleft(1L, bit % 64))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(_FILTER_BITS // 64, np.int64)
    bitset[nonzero_blocks["place"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return bitset


def _occurrences(
    winnowed: DataFrame, items: DataFrame, windows: DataFrame, how: str
) -> DataFrame:
    """Expand matching document fingerprints into windows and join them to ``windows``."""
    anchors = winnowed.select("doc_id", F.inline("anchors"))
    hits = lookup(
        anchors, items.select("fingerprint").distinct(), "fingerprint", "left_semi"
    )
    return lookup(_windows(hits), windows, "window", how, keys_like=_windows(anchors))


def _aggregate_hits(occurrences: DataFrame, class_items: DataFrame) -> DataFrame:
    """Collect the sorted ``hit_words`` positions and ``item_ids`` for each document with hits."""
    spans = F.collect_set(F.struct("start", "width"))
    positions = F.transform(
        spans, lambda span: F.sequence(span.start, span.start + span.width - 1)
    )
    hits = materialize(
        occurrences.groupBy("doc_id").agg(
            F.sort_array(F.array_distinct(F.flatten(positions))).alias("hit_words"),
            F.collect_set("class").alias("classes"),
        )
    )
    matched_items = (
        lookup(
            hits.select("doc_id", F.explode("classes").alias("class")),
            class_items,
            "class",
        )
        .select("doc_id", F.explode("item_ids").alias("item_id"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return hits.join(matched_items, "doc_id", "left")


def _windows(anchors: DataFrame) -> DataFrame:
    """Explode anchors into one row per window, adding the ``window`` hash and ``start`` position."""
    shift = F.col("shift")
    shifts = F.explode(F.sequence(F.lit(0), F.size("context") - F.col("width")))
    window_hash = F.xxhash64(
        "fingerprint", F.slice("context", shift + 1, F.col("width"))
    )
    exploded = anchors.withColumn("shift", shifts)
    return exploded.withColumns(
        {"window": window_hash, "start": F.col("first") + shift}
    )


def _merge_into_spans(positions: Column) -> Column:
    next_positions = F.transform(positions, lambda position: position + 1)
    starts = F.array_except(positions, next_positions)
    ends = F.array_except(next_positions, positions)
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )

"""Corpus-wide alignment of the tokens that cover the same text span in two tokenizers.

The alignment can be used to transfer embeddings or teacher predictions to another vocabulary. The
corpus is grouped by full text, so each distinct text is tokenized and aligned only once; duplicates
are combined map-side before the shuffle. Pair counts are weighted by the duplicate count, and
metrics are joined back to the documents on a hash of the text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadra.llm.batches import (
    to_list_array,
    map_batches,
    offsets_to_segment_ids,
    run_start_mask,
    segment_sums,
    slice_by_bytes,
)
from cuadra.llm.corpus import deduplicate_documents
from cuadra.llm.token_groups import ID_BITS, ID_MASK, Side, TokenGroups, aligner_for
from cuadra.llm.tokenization import read_vocabulary, remove_added_tokens
from cuadra.operators.skew import lookup
from cuadra.runtime.scratch import materialize

ALIGNMENT_METRICS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


@dataclass(frozen=True)
class Alignment:
    """Materialized tables for an aligned corpus.

    ``documents`` maps each ``doc_id`` to its ``text_key``. ``texts`` has one row per ``text_key``,
    with its document count (``copies``) and its ``a_tokens`` and ``b_tokens`` encoded as in
    :class:`~cuadra.llm.token_groups.Side`. ``pairs`` has one row per linked ``a_id`` and ``b_id``,
    with its document frequency (``count``) and whether that is the highest for the ``a_id``
    (``is_best``).
    """

    documents: DataFrame
    texts: DataFrame
    pairs: DataFrame


def align_tokenizers(
    documents: DataFrame, vocabulary_path: str, model_path: str
) -> Alignment:
    """Align a byte-level ``tokenizers`` vocabulary (A) with a SentencePiece model (B).

    Both tokenize the text with a leading space and treat special tokens as plain text. Tokens are
    split into groups at shared token boundaries, and each token is linked to every token from the
    other tokenizer in its group. All pairs tied for the highest count are marked as best.

    A text has no tokens if it is null or empty, or if either tokenization does not round-trip byte
    for byte. Rows with a null ``doc_id`` are dropped, and duplicate ids are resolved by keeping the
    lexicographically greatest text. Texts are never truncated, other columns are ignored, and empty
    input produces empty tables.
    """
    vocabulary = remove_added_tokens(read_vocabulary(vocabulary_path))
    model = read_vocabulary(model_path)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, groups in aligner_for(vocabulary, model).align(batch):
                columns = {"text_key": rows["text_key"], "copies": rows["copies"]}
                tokens = {
                    "a_tokens": groups.a.binaries(),
                    "b_tokens": groups.b.binaries(),
                }
                yield pa.record_batch(columns | tokens)

    deduped_df = deduplicate_documents(documents)
    text_key = F.unhex(F.sha2("text", 256)).alias("text_key")
    distinct_df = (
        deduped_df.groupBy("text")
        .agg(F.count("*").alias("copies"))
        .select(text_key, "copies", "text")
    )
    schema = "text_key binary, copies long, a_tokens binary, b_tokens binary"
    aligned_df = materialize(map_batches(distinct_df, align_batches, schema), "zstd")
    return Alignment(
        materialize(deduped_df.select("doc_id", text_key)),
        aligned_df,
        _count_token_pairs(aligned_df),
    )


def compute_alignment_metrics(
    alignment: Alignment,
    *,
    carry: Sequence[Column | str] = ("groups",),
    common_pairs: int = 1_000_000,
) -> DataFrame:
    """Return the :data:`ALIGNMENT_METRICS` and the ``carry`` columns for each ``doc_id``.

    The metrics are the token count for each tokenizer, the group and link counts, the number of
    links with a best pair, and the sum of pair counts over all links. All are 0 for a text with no
    tokens. ``carry`` selects from the serialized ``groups``, formatted as ``a1,a2|b1;a3|b2,b3``.

    The ``common_pairs`` most frequent pairs are broadcast, and the remaining links use a shuffle
    join. This setting affects performance only.
    """
    pair_key = (F.shiftleft("a_id", ID_BITS) + F.col("b_id")).alias("pair")
    pairs_df = alignment.pairs.select(pair_key, "count", F.col("is_best").cast("byte"))
    top_pairs = (
        pairs_df.orderBy(F.desc("count"), "pair")
        .limit(common_pairs)
        .toArrow()
        .sort_by("pair")
    )
    top_pairs_bc = pairs_df.sparkSession.sparkContext.broadcast(
        top_pairs.combine_chunks()
    )

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, groups in _iter_token_groups(batches):
            yield pa.record_batch(
                {"text_key": rows["text_key"]}
                | _compute_partial_metrics(groups, top_pairs_bc.value)
            )

    metric_fields = ", ".join(f"{name} long" for name in ALIGNMENT_METRICS)
    schema = f"text_key binary, {metric_fields}, groups string, rare array<struct<pair:long, links:long>>"
    partial_df = map_batches(alignment.texts, compute_metrics, schema)
    partial_df = materialize(
        partial_df.select("text_key", *ALIGNMENT_METRICS, *carry, "rare")
    )
    link_count = F.col("links")
    rare_metrics_df = (
        lookup(partial_df.select("text_key", F.inline("rare")), pairs_df, "pair")
        .groupBy("text_key")
        .agg(F.sum(link_count * F.col("is_best")), F.sum(link_count * F.col("count")))
        .toDF("text_key", "rare_n_best", "rare_count_sum")
    )
    totals = {
        n: F.col(n) + F.coalesce(f"rare_{n}", F.lit(0)) for n in ("n_best", "count_sum")
    }
    text_metrics_df = (
        partial_df.drop("rare")
        .join(rare_metrics_df, "text_key", "left")
        .withColumns(totals)
    )
    output_columns = partial_df.drop("text_key", "rare").columns
    return lookup(alignment.documents, text_metrics_df, "text_key").select(
        "doc_id", *output_columns
    )


def _count_token_pairs(aligned_df: DataFrame) -> DataFrame:
    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, groups in _iter_token_groups(batches):
            pairs, _, offsets = groups.links()
            pair_row_keys = np.sort(pairs * len(rows) + offsets_to_segment_ids(offsets))
            pairs, row_ids = np.divmod(
                pair_row_keys[run_start_mask(pair_row_keys)], len(rows)
            )
            run_starts = np.flatnonzero(run_start_mask(pairs))
            counts = segment_sums(
                rows["copies"].to_numpy()[row_ids], np.append(run_starts, len(pairs))
            )
            yield pa.record_batch({"pair": pairs[run_starts], "count": counts})

    # Each window partition is bounded by the size of the other vocabulary.
    max_count = F.max("count").over(Window.partitionBy("a_id"))
    return materialize(
        map_batches(aligned_df.drop("text_key"), count_pairs, "pair long, count long")
        .groupBy("pair")
        .agg(F.sum("count").alias("count"))
        .selectExpr(f"pair >> {ID_BITS} AS a_id", f"pair & {ID_MASK} AS b_id", "count")
        .withColumn("is_best", F.col("count") == max_count)
    )


def _iter_token_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenGroups]]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["a_tokens"]):
            sides = (
                Side.from_binaries(batch[name][row_slice])
                for name in ("a_tokens", "b_tokens")
            )
            yield batch[row_slice], TokenGroups(*sides)


def _compute_partial_metrics(groups: TokenGroups, top_pairs: pa.Table) -> dict:
    """Compute per-text metrics using only ``top_pairs``, returning unmatched links as ``rare``."""
    pairs, link_counts, offsets = groups.links()
    encoded = pa.array(pairs).dictionary_encode()
    top_keys = top_pairs["pair"].to_numpy()
    distinct_pairs = encoded.dictionary.to_numpy()
    dict_indices = encoded.indices.to_numpy()
    positions = np.searchsorted(top_keys, distinct_pairs)
    is_rare = positions == np.searchsorted(top_keys, distinct_pairs, "right")
    pair_stats = top_pairs.take(pa.array(positions, mask=is_rare))

    def sum_over_links(column: str) -> np.ndarray:
        return segment_sums(
            link_counts * pair_stats[column].fill_null(0).to_numpy().take(dict_indices),
            offsets,
        )

    rare_indices = np.flatnonzero(is_rare.take(dict_indices))
    rare_links = pa.StructArray.from_arrays(
        [pairs[rare_indices], link_counts[rare_indices]], ["pair", "links"]
    )
    return {
        "n_a": np.diff(groups.a.bounds),
        "n_b": np.diff(groups.b.bounds),
        "n_groups": np.diff(groups.bounds),
        "n_links": segment_sums(link_counts, offsets),
        "n_best": sum_over_links("is_best"),
        "count_sum": sum_over_links("count"),
        "groups": groups.written(),
        "rare": to_list_array(rare_links, np.searchsorted(rare_indices, offsets)),
    }

"""Compute exact SentencePiece token counts without generating token ids for any document.

Texts are split into pre-tokens at positions that no vocabulary piece can span. Pieces are counted
once per distinct pre-token, and those counts are joined to each document's pre-tokens. Word
frequencies make that join heavily skewed, so it runs in two parts: a bounded table of common
pre-tokens is broadcast, and only the frequencies of the rare ones are shuffled.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.llm.batches import (
    BATCH_BYTES,
    to_list_array,
    map_batches,
    map_slices,
    offsets_to_segment_ids,
    segment_sums,
    slice_by_bytes,
    make_text_udf,
)
from cuadra.llm.corpus import deduplicate_documents, uniform
from cuadra.llm.pieces import PieceModel
from cuadra.llm.tokenization import read_vocabulary
from cuadra.operators.skew import lookup
from cuadra.runtime.scratch import materialize

_MAX_COMMON_BYTES = 32


def count_tokens(
    documents: DataFrame,
    model_path: str,
    *,
    common_pre_tokens: int = 400_000,
    sample_size: int = 20_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per document, excluding BOS and EOS tokens.

    A sample of about ``sample_size`` documents determines which ``common_pre_tokens`` to broadcast.
    Both parameters only tune the join and never affect the counts. A null or empty text has zero
    bytes and zero tokens. Rows with a null ``doc_id`` are dropped, and duplicate ids keep only the
    greatest text. Models that normalize text or lack byte fallback are rejected. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    model = read_vocabulary(model_path)
    texts_df = deduplicate_documents(documents)
    _get_piece_model(model)
    sample_df = texts_df.filter(
        uniform("doc_id") < sample_size / max(texts_df.count(), 1)
    )
    common_table = _find_common_pre_tokens(sample_df, model, common_pre_tokens)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in slice_by_bytes(batch["text"], BATCH_BYTES):
                yield from _count_pre_tokens(
                    batch[group], _get_piece_model(model), common_table
                )

    schema = "doc_id long, n_bytes long, n_tokens long, rare array<struct<word:string, times:long>>"
    partial_counts_df = materialize(
        map_batches(texts_df, count_batches, schema), "zstd"
    )
    frequencies_df = partial_counts_df.select("doc_id", F.inline("rare"))
    rare_words_df = frequencies_df.select("word").distinct()
    piece_counts_df = materialize(
        rare_words_df.withColumn("pieces", _pieces("word", model)), "zstd"
    )
    rare_counts_df = lookup(frequencies_df, piece_counts_df, "word").select(
        "doc_id", (F.col("times") * F.col("pieces")).alias("n_tokens")
    )
    return (
        partial_counts_df.drop("rare")
        .unionByName(rare_counts_df, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens"))
    )


@lru_cache(maxsize=1)
def _get_piece_model(model: bytes) -> PieceModel:
    return PieceModel(model)


def _pieces(word_column: str, model: bytes) -> Column:
    return make_text_udf(lambda words: _get_piece_model(model).count(words), "int")(
        word_column
    )


def _find_common_pre_tokens(sample_df: DataFrame, model: bytes, limit: int) -> pa.Table:
    """Return up to ``limit`` of the sample's most frequent short pre-tokens, with piece counts."""

    def count_frequencies(batch: pa.RecordBatch) -> dict:
        value_counts = pc.value_counts(_get_piece_model(model).split(batch["text"])[0])
        return {
            "word": value_counts.field("values"),
            "times": value_counts.field("counts"),
        }

    return (
        map_slices(sample_df, count_frequencies, "word string, times long")
        .filter(F.octet_length("word") <= _MAX_COMMON_BYTES)
        .groupBy("word")
        .agg(F.sum("times").alias("times"))
        .orderBy(F.desc("times"), F.length("word"), "word")
        .limit(limit)
        .select("word", _pieces("word", model).alias("pieces"))
        .toArrow()
        .combine_chunks()
    )


def _count_pre_tokens(
    batch: pa.RecordBatch, piece_model: PieceModel, common_table: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token count for common pre-tokens and the frequencies of rare ones."""
    chunks = [batch[chunk] for chunk in slice_by_bytes(batch["text"])]
    pre_tokenized = [piece_model.split(chunk["text"]) for chunk in chunks]
    common_indices = pc.index_in(
        pa.chunked_array([words for words, _ in pre_tokenized]), common_table["word"]
    )
    piece_counts = np.append(common_table["pieces"].to_numpy(), 0)
    offset = 0
    for chunk, (words, bounds) in zip(chunks, pre_tokenized):
        chunk_indices = (
            common_indices[offset : offset + len(words)].fill_null(-1).to_numpy()
        )
        offset += len(words)
        rare_positions = np.flatnonzero(chunk_indices < 0)
        dict_encoded = words.take(rare_positions).dictionary_encode()
        doc_word_keys = (
            offsets_to_segment_ids(bounds)[rare_positions] << 32
            | dict_encoded.indices.to_numpy()
        )
        doc_word_keys, frequencies = np.unique(doc_word_keys, return_counts=True)
        rare_fields = [
            dict_encoded.dictionary.take(doc_word_keys & 0xFFFFFFFF),
            pa.array(frequencies),
        ]
        rare_bounds = np.searchsorted(doc_word_keys, np.arange(len(bounds)) << 32)
        columns = {
            "doc_id": chunk["doc_id"],
            "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
            "n_tokens": segment_sums(piece_counts[chunk_indices], bounds),
            "rare": to_list_array(
                pa.StructArray.from_arrays(rare_fields, ["word", "times"]), rare_bounds
            ),
        }
        yield pa.record_batch(columns)

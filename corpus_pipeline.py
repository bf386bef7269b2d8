"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage and never truncates text. The filtering
stages preserve all input columns, including extra ones, and return empty output for empty input.
From the second stage on, ``doc_id`` is unique: rows with a null ``doc_id`` are dropped, and
duplicate ids are resolved by keeping the lexicographically greatest text.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cuadra.llm.corpus import read_table
from cuadra.llm.decontamination import remove_contaminated
from cuadra.llm.near_duplicates import remove_near_duplicates
from cuadra.llm.queries import labelled_chain, training_pieces
from cuadra.llm.secret_scan import mask_secrets
from cuadra.llm.toxicity import remove_toxic
from cuadra.runtime.scratch import apply_materialized_stages


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain fitted on the labelled data in ``sf_dir``.

    Null and empty texts are kept. Toxic content has the same weight regardless of text length.
    """
    return remove_toxic(docs, labelled_chain(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Null and empty texts are never treated as duplicates. Long texts are compared in full.
    """
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with any benchmark item in ``sf_dir``.

    Null and empty texts are kept. A single match anywhere in the text drops the document.
    """
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in every document and update ``n_chars`` if present. No rows are filtered.

    Null and empty texts are unchanged. Long texts are scanned in full.
    """
    return mask_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a training sequence.

    A null or empty text yields only the EOS token. Long texts span as many chunks as needed.
    """
    return training_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing to Parquet between stages.

    Each intermediate output is deleted as soon as the next one is written.
    """
    stages = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    return apply_materialized_stages(read_table(spark, sf_dir, "documents"), stages)

"""Queries that run each corpus operator over its full table with production parameters.

Where an operator's output is large, such as token ids or spans, the query returns a digest of it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm.alignment import align_tokenizers, compute_alignment_metrics
from cuadra.llm.corpus import read_table
from cuadra.llm.decontamination import compute_benchmark_overlap
from cuadra.llm.hard_negatives import mine_hard_negatives
from cuadra.llm.near_duplicates import find_near_duplicate_groups
from cuadra.llm.neighbours import find_nearest_neighbours
from cuadra.llm.packing import HarmonicClasses, pack_documents
from cuadra.llm.personal_data import find_personal_data
from cuadra.llm.secret_scan import find_secrets
from cuadra.llm.sharding import assign_shards
from cuadra.llm.token_counts import count_tokens
from cuadra.llm.token_files import read_documents, write_token_files
from cuadra.llm.tokenization import ID_TYPE, tokenizer_path
from cuadra.llm.toxicity import ToxicityChain, fit_chain, score_toxicity
from cuadra.llm.url_filter import (
    UrlRule,
    fit_url_model,
    classify_urls,
    label_by_content,
    cross_validate_by_host,
)
from cuadra.runtime.scratch import allocate_scratch_folder

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
# Keywords that flag a site as advertising, adult content, gambling, drugs or spam.
UNWANTED_TERMS = (
    "ads",
    "adult",
    "porn",
    "xxx",
    "bets",
    "casino",
    "poker",
    "pills",
    "spam",
)

BASE_SECRET_KINDS = ("assign", "access", "hex")
BASE_PERSONAL_KINDS = ("email", "ip", "card", "phone")
RECORD_OVERHEAD_BYTES = 16


def labelled_chain(spark: SparkSession, data_dir: str) -> ToxicityChain:
    """Fit a classifier chain on the ``labels`` table: low quality first, then toxicity."""
    labels = read_table(spark, data_dir, "labels")
    labels = labels.select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic"
    )
    return fit_chain(
        read_table(spark, data_dir, "documents"), labels, ["low_quality", "toxic"]
    )


def training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents with byte-level BPE and pack the chunks into 2,048-token sequences."""
    path = tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    return pack_documents(
        documents, path, end_id=1, rule=HarmonicClasses(capacity=2048)
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return training_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Return each document's low-quality and toxicity probabilities, and whether it is toxic."""
    documents = read_table(spark, data_dir, "documents")
    return score_toxicity(
        documents, labelled_chain(spark, data_dir), threshold=threshold
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a tree model trained on content labels."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages, URL_RULES, fit_url_model(label_by_content(pages, UNWANTED_TERMS))
    )


def url_model_validation(
    spark: SparkSession, data_dir: str, *, folds: int = 3
) -> DataFrame:
    """Return precision and recall of the :func:`url_verdicts` model on held-out hosts."""
    labelled = label_by_content(read_table(spark, data_dir, "pages"), UNWANTED_TERMS)
    return cross_validate_by_host(labelled, folds=folds)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the base kinds."""
    return _summarise_spans(
        find_secrets(read_table(spark, data_dir, "documents")), BASE_SECRET_KINDS
    )


def document_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 40
) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and keeping identical texts adjacent.

    Assignments depend on the sizes of all documents, so the shard for a larger shard count cannot
    be determined and ``grown_shard`` is null.
    """
    text = F.coalesce("text", F.lit(""))
    assigned = assign_shards(
        read_table(spark, data_dir, "documents"),
        shards,
        size=F.octet_length(text) + RECORD_OVERHEAD_BYTES,
        key=text,
        carry=[F.crc32(text).alias("text_crc32")],
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and report the matching items."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return compute_benchmark_overlap(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and SentencePiece tokens per document, flagging those over the context limit."""
    path = tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    counts = count_tokens(read_table(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def stored_token_ids(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token files, then read back and summarise each document."""
    path = tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    output_dir = allocate_scratch_folder(spark)
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, path, end_id=2
    )
    return read_documents(spark, output_dir).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def similar_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 5, every: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each vector whose id is a multiple of ``every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % every == 0), k
    )


def training_triplets(
    spark: SparkSession, data_dir: str, *, every: int = 50
) -> DataFrame:
    """Mine five positives, each with three hard negatives, per id divisible by ``every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return mine_hard_negatives(vectors, F.col("vec_id") % every == 0)


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data spans, with counts and a digest for the base kinds."""
    findings = find_personal_data(read_table(spark, data_dir, "documents"))
    return _summarise_spans(findings, BASE_PERSONAL_KINDS)


def tokenizer_agreement(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report how typical it is."""
    paths = (
        tokenizer_path(n, tokenizer_dir)
        for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    alignment = align_tokenizers(read_table(spark, data_dir, "documents"), *paths)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return compute_alignment_metrics(alignment, carry=[digest.alias("groups_sha256")])


def _summarise_spans(found: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return found.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )

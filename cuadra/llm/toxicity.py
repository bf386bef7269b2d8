"""Toxicity classification with a classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Each category has a linear model whose inputs are a text's word features and the probabilities of
the preceding categories. Training uses out-of-fold predictions for those probabilities, so later
models weight them by how well they generalise to unseen texts. The chain is fitted on a bounded
sample and scores a corpus in one pass without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.llm.batches import (
    to_list_array,
    flatten_lists,
    map_slices,
    offsets_to_segment_ids,
    release_memory,
    run_start_mask,
    make_text_udf,
)
from cuadra.llm.corpus import bounded_sample, deduplicate_documents, uniform
from cuadra.llm.linear import FEATURE_BITS, FeatureSets, LogisticModel, fit_logistic
from cuadra.llm.words import ALPHANUMERIC, Words, mix64
from cuadra.runtime.scratch import materialize

# Approximate a word's stem by a fixed-length prefix, so that inflected forms share a feature.
_STEM_BYTES = 5


@dataclass(frozen=True)
class ToxicityChain:
    """A classifier chain with one fitted model per category, in prediction order."""

    categories: tuple[str, ...]
    models: tuple[LogisticModel, ...]

    def probabilities(self, text: Column | str) -> Column:
        """Return a struct of probabilities by category; the last is 0 for a text without words."""
        fields = ", ".join(f"`{name}`: double" for name in self.categories)
        return make_text_udf(self.predict, f"struct<{fields}>")(text)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Compute :meth:`probabilities` for one batch of texts."""
        feature_sets = _hash_features(Words.of(texts, ALPHANUMERIC))
        probs = np.zeros((len(texts), 0))
        for model in self.models:
            probs = np.column_stack([probs, model.predict(feature_sets, probs)])
        probs[np.diff(feature_sets.bounds) == 0, -1] = 0
        return pa.StructArray.from_arrays(list(probs.T), self.categories)


def fit_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    max_examples: int = 20_000,
    max_features: int = 16_000_000,
    folds: int = 3,
) -> ToxicityChain:
    """Fit a classifier chain on ``labels``, which has ``doc_id`` and a 0/1 column per category.

    Uses at most ``max_examples`` labelled documents, untruncated, and downsamples further if their
    total feature count exceeds about ``max_features``. A null label excludes its document from
    that category only. Most near-duplicates are merged into one example, and conflicting labels
    resolve to 1. A category without labels predicts 0.5 for every text that contains words.
    """
    label_cols = [f"mark_{i}" for i in range(len(categories))]
    max_labels = [F.max(label_col).alias(label_col) for label_col in label_cols]
    labelled = (
        labels.select("doc_id", *(labels[name].cast("int") for name in categories))
        .toDF("doc_id", *label_cols)
        .dropna(how="all", subset=label_cols)
    )
    sampled_labels = (
        bounded_sample(labelled, max_examples).groupBy("doc_id").agg(*max_labels)
    )
    sampled_labels = F.broadcast(materialize(sampled_labels))
    texts = deduplicate_documents(
        documents.select("doc_id", "text").join(sampled_labels, "doc_id", "left_semi")
    )
    schema = "doc_id long, family long, features array<int>"
    examples = materialize(
        map_slices(texts, _featurize_rows, schema).join(sampled_labels, "doc_id")
    )
    total_features = examples.agg(F.sum(F.size("features"))).first()[0] or 1
    sample = examples.filter(
        uniform("doc_id", "family") < max_features / total_features
    )
    feature_sets, labels_by_category = _deduplicate_by_family(
        sample.toArrow(), label_cols
    )
    release_memory()
    return ToxicityChain(
        tuple(categories), _fit_category_models(feature_sets, labels_by_category, folds)
    )


def score_toxicity(
    documents: DataFrame, chain: ToxicityChain, *, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``p_<category>`` and ``toxic`` for each input row.

    A text is toxic if the probability of the chain's last category exceeds ``threshold``. Null,
    empty and wordless texts are never toxic, regardless of the training labels. Duplicate rows and
    null ids are preserved, texts are not truncated, other columns are ignored, and empty input
    returns no rows.
    """
    scored = documents.select("doc_id", chain.probabilities("text").alias("p"))
    return scored.select(
        "doc_id",
        *(F.col("p")[name].alias(f"p_{name}") for name in chain.categories),
        (F.col("p")[chain.categories[-1]] > threshold).alias("toxic"),
    )


def remove_toxic(
    documents: DataFrame, chain: ToxicityChain, *, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` flags as toxic, keeping all columns."""
    return documents.filter(
        chain.probabilities("text")[chain.categories[-1]] <= threshold
    )


def _hash_features(words: Words) -> FeatureSets:
    """Return the distinct hashed word and stem features of each text."""
    text_bits = offsets_to_segment_ids(words.bounds).astype(np.uint64) << FEATURE_BITS
    long_idx = np.flatnonzero(words.lengths >= _STEM_BYTES)
    stems = mix64(
        words.hash_spans(words.starts[long_idx], np.full(len(long_idx), _STEM_BYTES))
    )
    shift = 64 - FEATURE_BITS
    pairs = np.sort(
        np.concatenate(
            [text_bits | words.hashes >> shift, text_bits[long_idx] | stems >> shift]
        )
    )
    pairs = pairs[run_start_mask(pairs)].astype(np.int64)
    offsets = np.searchsorted(pairs, np.arange(len(words.bounds)) << FEATURE_BITS)
    return FeatureSets((pairs & (1 << FEATURE_BITS) - 1).astype(np.int32), offsets)


def _featurize_rows(rows: pa.RecordBatch) -> dict:
    """Compute each row's features and ``family``, a MinHash that near-duplicates usually share."""
    words = Words.of(rows["text"], ALPHANUMERIC)
    feature_sets, (shingles, offsets) = _hash_features(words), words.shingles(5)
    min_hashes = np.zeros(len(rows), np.int64)
    non_empty = np.flatnonzero(np.diff(offsets))
    min_hashes[non_empty] = np.minimum.reduceat(
        shingles.view(np.int64), offsets[non_empty]
    )
    features = to_list_array(feature_sets.features, feature_sets.bounds)
    return {"doc_id": rows["doc_id"], "family": min_hashes, "features": features}


def _deduplicate_by_family(
    sample: pa.Table, label_cols: list[str]
) -> tuple[FeatureSets, list[np.ndarray]]:
    """Return one example per family and its labels (-1 if unknown) to avoid cross-fold leakage."""
    families = sample["family"].to_numpy()
    order = np.lexsort((sample["doc_id"].to_numpy(), families))
    group_starts = np.flatnonzero(run_start_mask(families[order]))
    sorted_labels = (
        sample[label_col].fill_null(-1).to_numpy()[order] for label_col in label_cols
    )
    labels = [
        np.maximum.reduceat(values, group_starts).astype(float)
        for values in sorted_labels
    ]
    return (
        FeatureSets(*flatten_lists(sample["features"].take(order[group_starts]))),
        labels,
    )


def _fit_category_models(
    feature_sets: FeatureSets, labels_by_category: list[np.ndarray], folds: int
) -> tuple[LogisticModel, ...]:
    fold_ids = np.arange(len(feature_sets.bounds) - 1) % folds
    prev_probs = np.zeros((len(fold_ids), 0))
    models = []
    for labels in labels_by_category:
        has_label = labels >= 0
        models.append(
            fit_logistic(
                feature_sets.rows(has_label), prev_probs[has_label], labels[has_label]
            )
        )
        if len(models) < len(labels_by_category):
            prev_probs = np.column_stack(
                [
                    prev_probs,
                    _predict_out_of_fold(feature_sets, prev_probs, labels, fold_ids),
                ]
            )
    return tuple(models)


def _predict_out_of_fold(
    feature_sets: FeatureSets,
    prev_probs: np.ndarray,
    labels: np.ndarray,
    fold_ids: np.ndarray,
) -> np.ndarray:
    """Predict each example's probability with a model fitted on the other folds."""
    predictions = np.zeros(len(labels))
    for fold_id in np.unique(fold_ids):
        test_mask = fold_ids == fold_id
        train_mask = (fold_ids != fold_id) & (labels >= 0)
        model = fit_logistic(
            feature_sets.rows(train_mask), prev_probs[train_mask], labels[train_mask]
        )
        predictions[test_mask] = model.predict(
            feature_sets.rows(test_mask), prev_probs[test_mask]
        )
    return predictions

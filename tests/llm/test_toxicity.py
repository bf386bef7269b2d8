import math
import random

import numpy as np
import pyarrow as pa
import pytest

from cuadra.llm.linear import FeatureSets, fit_logistic
from cuadra.llm.toxicity import (
    _hash_features,
    _predict_out_of_fold,
    fit_chain,
    score_toxicity,
    remove_toxic,
)
from cuadra.llm.words import ALPHANUMERIC, Words
from tests.llm.corpora import documents, generate_words, with_edge_case_rows

# Made-up insults.
INSULTS = ["grubnik", "snarvel", "blatch", "Vexmol"]
LABEL_SCHEMA = "doc_id long, shouting int, insult int"


def example(seed: int) -> tuple[str, int, int]:
    rng = random.Random(seed)
    vocabulary = generate_words(0, 300)
    words = rng.choices(vocabulary, k=rng.randint(5, 200))
    has_insult = rng.random() < 0.2
    has_shouting = rng.random() < (0.8 if has_insult else 0.1)
    words += rng.choices(INSULTS, k=2 * has_insult) + ["aaargh"] * has_shouting
    rng.shuffle(words)
    return " ".join(words), int(has_shouting), int(has_insult)


@pytest.fixture(scope="module")
def chain(spark):
    rows = with_edge_case_rows(example(doc_id)[0] for doc_id in range(100, 900))
    labels = [(doc_id, *example(doc_id)[1:]) for doc_id in range(100, 900)]
    labels += [
        labels[0],
        (None, 1, 1),
        (-2, 0, 0),
        (-1, None, 0),
        (0, None, None),
        (9999, 1, 1),
    ]
    labels = spark.createDataFrame(labels, LABEL_SCHEMA)
    return fit_chain(
        documents(spark, rows), labels, ["shouting", "insult"], max_examples=600
    )


def test_held_out_documents_are_classified_accurately(spark, chain):
    held_out = {doc_id: example(doc_id) for doc_id in range(2000, 2400)}
    rows = [(doc_id, text) for doc_id, (text, _, _) in held_out.items()]
    scores = score_toxicity(documents(spark, rows), chain).collect()

    assert np.mean([row.toxic == held_out[row.doc_id][2] for row in scores]) >= 0.99
    assert (
        np.mean([(row.p_shouting > 0.5) == held_out[row.doc_id][1] for row in scores])
        >= 0.99
    )


def test_keeps_edge_case_rows_and_removes_long_text_ending_in_insult(spark, chain):
    rows = with_edge_case_rows(
        [" ".join([*generate_words(5, 50_000), "grubnik", "BLATCH!"])]
    )
    docs_df = documents(spark, rows)
    filtered_df = remove_toxic(docs_df, chain)

    assert filtered_df.columns == docs_df.columns
    assert [row.doc_id for row in docs_df.exceptAll(filtered_df).collect()] == [100]
    assert score_toxicity(docs_df, chain).count() == len(rows)


def test_chained_model_uses_previous_probability_as_feature(chain):
    first, second = chain.models
    assert len(first.weights) == len(first.features) + 1
    assert len(second.weights) == len(second.features) + 2
    assert second.weights[-2] > 0


def test_out_of_fold_predictions_do_not_leak_labels():
    # Each pair of examples shares a unique feature and belongs to a single fold.
    pair_ids = np.arange(120) // 2
    feature_sets = FeatureSets(pair_ids, np.arange(121))
    labels = (pair_ids % 2).astype(float)
    predictions = _predict_out_of_fold(
        feature_sets, np.zeros((120, 0)), labels, pair_ids % 3
    )
    assert predictions == pytest.approx(np.full(120, 0.5), abs=0.01)


def test_empty_training_set_flags_nothing_as_toxic(spark):
    labels_df = spark.createDataFrame([], LABEL_SCHEMA)
    chain = fit_chain(documents(spark, []), labels_df, ["shouting", "insult"])

    assert chain.predict(pa.array(["grubnik"])).to_pylist() == [
        {"shouting": 0.5, "insult": 0.5}
    ]
    assert remove_toxic(documents(spark, [(1, "grubnik")]), chain).count() == 1
    assert score_toxicity(documents(spark, []), chain).collect() == []


def test_scores_match_python_reference(spark, chain):
    def compute_expected_scores(text: str) -> list[float]:
        words = Words.of(pa.array(text.split()), ALPHANUMERIC)
        features = set(_hash_features(words).features.tolist())
        probabilities = []
        for model in chain.models:
            weights = model.weights.tolist()
            margin = sum(
                w for n, w in zip(model.features.tolist(), weights) if n in features
            )
            margin += sum(
                p * w
                for p, w in zip([*probabilities, 1], weights[len(model.features) :])
            )
            probabilities.append(1 / (1 + math.exp(-margin)))
        return probabilities

    rows = [(doc_id, example(doc_id)[0]) for doc_id in range(3000, 3100)]
    scores = sorted(score_toxicity(documents(spark, rows), chain).collect())
    for row, (_, text) in zip(scores, rows, strict=True):
        assert [row.p_shouting, row.p_insult] == pytest.approx(
            compute_expected_scores(text)
        )


def test_model_selects_all_informative_features():
    # Each of 6,000 features occurs in three positive rows. Every row also has one of seven uninformative features.
    feature_ids = np.arange(36_000) // 3
    labels = (np.arange(36_000) < 18_000).astype(float)
    feature_ids[18_000:] = np.arange(18_000, 36_000)
    features = np.column_stack([feature_ids, 50_000 + np.arange(36_000) % 7])
    feature_sets = FeatureSets(features.ravel(), 2 * np.arange(36_001))
    dense_features = np.zeros((36_000, 0))
    model = fit_logistic(feature_sets, dense_features, labels)

    assert model.features.tolist() == list(range(6000))
    assert ((model.predict(feature_sets, dense_features) > 0.5) == labels).all()


@pytest.mark.parametrize("noise", [0.0, 0.2, 0.5])
def test_fitted_weights_satisfy_l1_optimality_conditions(noise):
    rng = np.random.default_rng(5)
    has_feature = rng.random((1500, 900)) < np.geomspace(0.5, 0.01, 900)
    labels = (has_feature[:, 700:730].any(axis=1) ^ (rng.random(1500) < noise)).astype(
        float
    )
    feature_sets = FeatureSets(
        np.nonzero(has_feature)[1], np.append(0, has_feature.sum(axis=1).cumsum())
    )
    model = fit_logistic(feature_sets, np.zeros((1500, 0)), labels)
    weights = np.zeros(900)
    weights[model.features] = model.weights[:-1]

    errors = 1 / (1 + np.exp(-(has_feature @ weights + model.weights[-1]))) - labels
    scaled_gradient = errors @ has_feature / (0.3 * has_feature.sum(axis=0) ** 0.25)
    is_active = weights != 0
    assert scaled_gradient[is_active] == pytest.approx(
        -np.sign(weights[is_active]), abs=0.1001
    )
    assert np.abs(scaled_gradient[~is_active]).max() < 1.1001


def test_text_without_words_is_not_toxic_despite_toxic_majority_class(spark):
    rows = [(n, f"w{n}") for n in range(40)]
    labels_df = spark.createDataFrame(
        [(n, 0, int(n % 4 > 0)) for n, _ in rows], LABEL_SCHEMA
    )
    chain = fit_chain(documents(spark, rows), labels_df, ["shouting", "insult"])
    docs_df = documents(spark, list(enumerate([None, "", " ?! ", "unknown"])))

    assert [row.toxic for row in sorted(score_toxicity(docs_df, chain).collect())] == [
        0,
        0,
        0,
        1,
    ]
    assert sorted(row.doc_id for row in remove_toxic(docs_df, chain).collect()) == [
        0,
        1,
        2,
    ]

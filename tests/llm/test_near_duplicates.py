import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cuadra.llm import near_duplicates
from cuadra.llm.minhash import MinHash
from cuadra.llm.near_duplicates import find_near_duplicate_groups
from tests.llm.corpora import (
    get_texts_by_id,
    documents,
    generate_words,
    with_edge_case_rows,
)


def brute_force_near_duplicates(texts: dict[int, str]) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    components = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((components[a], components[b]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return [(i, len(shingles[i]), components[i], components[i] == i) for i in texts]


def make_edge_case_texts() -> list[str]:
    rng = random.Random(1)
    # Sharing 75 of 100 shingles is a match and 74 is not; in a chain, only adjacent texts match.
    texts = [
        generate_words(seed, n)
        for seed in range(1, 21)
        for n in (104, 79 if seed % 2 else 78)
    ]
    texts += [
        generate_words(30, 400)[start : start + 104] for start in range(0, 200, 12)
    ]
    texts += [generate_words(31, 60)] * 30
    # Two large groups similar to each other, and texts dominated by one shared passage.
    for suffix in (generate_words(33, 22), generate_words(34, 22)):
        texts += [[*generate_words(32, 90), *suffix, f"copy{i}"] for i in range(40)]
    texts += [
        generate_words(35, 64) + generate_words(1000 + i, rng.randint(6, 30))
        for i in range(80)
    ]
    # Variants that match the original but not each other.
    texts += [
        generate_words(36, 84) + generate_words(2000 + i, 20 * bool(i))
        for i in range(90)
    ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("blocks", [{}, {"first_block": 2, "later_block": 9}])
def test_groups_match_brute_force(spark, large_tables, blocks):
    rows = with_edge_case_rows(make_edge_case_texts())
    groups_df = find_near_duplicate_groups(documents(spark, rows), **blocks)

    assert groups_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted(map(tuple, groups_df.collect())) == brute_force_near_duplicates(
        get_texts_by_id(rows)
    )


def test_templated_texts_are_grouped_without_joining_all_blocks(spark, monkeypatch):
    # With 90 template shingles, two texts match if their suffixes total at most 30 words. The shortest has 8.
    suffix_lengths = [8, *[22] * 20, *[23] * 20, *range(24, 50), *[30] * 200]
    texts = [
        generate_words(40, 94) + [f"w{n}x{i}" for i in range(length)]
        for n, length in enumerate(suffix_lengths)
    ]
    random.Random(2).shuffle(texts)
    rows = list(enumerate(map(" ".join, texts)))
    original_all_blocks = near_duplicates._all_blocks
    block_counts = []

    def spy_all_blocks(assignments_df):
        block_counts.extend(row.outer_blocks for row in assignments_df.collect())
        return original_all_blocks(assignments_df)

    monkeypatch.setattr(near_duplicates, "_all_blocks", spy_all_blocks)
    actual = find_near_duplicate_groups(
        documents(spark, rows), first_block=4, later_block=4
    ).collect()

    assert sorted(map(tuple, actual)) == brute_force_near_duplicates(
        get_texts_by_id(rows)
    )
    assert sum(not row.kept for row in actual) == 20
    assert max(block_counts, default=0) <= 4


def test_text_is_not_fetched_for_pairs_below_collision_threshold(spark, monkeypatch):
    def spy_colliding(tiles_df, members_df, minhash):
        candidates_df = original_colliding(tiles_df, members_df.drop("text"), minhash)
        doc_ids_per_call.append(
            [{row.doc_id for row in df.collect()} for df in (tiles_df, candidates_df)]
        )
        return candidates_df

    # Any two texts share at most one of their two passages, except for the first and the last.
    texts = [
        generate_words(a, 60) + generate_words(b, 60)
        for a, b in combinations(range(9), 2)
    ]
    rows = list(enumerate(map(" ".join, [*texts, [*texts[0], "again"]])))
    original_colliding = near_duplicates._colliding
    doc_ids_per_call = []
    monkeypatch.setattr(near_duplicates, "_colliding", spy_colliding)

    groups_df = find_near_duplicate_groups(documents(spark, rows))
    assert sorted(groups_df.collect()) == brute_force_near_duplicates(dict(rows))
    assert doc_ids_per_call == [[set(range(37)), {0, 36}], [set(), set()]]


def test_candidate_pairs_are_independent_of_row_order():
    minhash, ids = MinHash(), [0, 1, 2, 3]
    signatures = minhash.signatures(
        *minhash.sets(pa.array(" ".join(generate_words(1, 99 + n)) for n in ids))
    )
    columns = {"bundle": [0] * 4, "tile": [7, 7, 8, 9], "doc_id": ids, "component": ids}
    columns |= {
        "probes": [True] * 4,
        "posted": [True] * 4,
        "prefix": signatures.tolist(),
    }
    assignments = pa.table(columns | {"abridged": minhash.abridged(signatures)})

    assert minhash.collide(assignments)["partners"].to_pylist() == [[], [0]]
    assert minhash.collide(assignments.take(ids[::-1])) == minhash.collide(assignments)


def test_signature_collision_rate_matches_jaccard_similarity():
    minhash = MinHash()
    texts = pa.array(
        " ".join(generate_words(seed, n_words))
        for seed in range(500)
        for n_words in (104, 79)
    )
    signatures = minhash.signatures(*minhash.sets(texts))
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)

    assert collisions.mean() == pytest.approx(96, abs=1)
    assert collisions.std() == pytest.approx(np.sqrt(128 * 0.75 * 0.25), rel=0.15)
    assert collisions.min() >= minhash.min_collisions == 71


def test_empty_corpus_has_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []

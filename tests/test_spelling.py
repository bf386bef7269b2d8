"""Tests for fuzzy matching within edit distance 1, against a brute-force baseline."""

import random

import pytest

from cuadra.operators.spelling import join_fuzzy_match
from tests.building import collect_sorted_rows, table


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_fuzzy_join_matches_brute_force(spark, configure, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    rng = random.Random(2)

    def generate_words(count):
        return [
            "".join(rng.choices("AAÑ 🙂", k=rng.randrange(9))) for _ in range(count)
        ]

    request_words = generate_words(400)
    candidate_words = generate_words(150)
    expected = []
    for request_id, word in enumerate(request_words):
        distances = [edit_distance(word, candidate) for candidate in candidate_words]
        min_distance = min(distances)
        if min_distance > 1:
            expected.append((request_id, None, "NOT_FOUND", None))
        elif distances.count(min_distance) > 1:
            expected.append((request_id, min_distance, "AMBIGUOUS", None))
        else:
            expected.append(
                (request_id, min_distance, "FOUND", distances.index(min_distance))
            )

    requests = table(spark, "request int, word string", list(enumerate(request_words)))
    candidates = table(
        spark, "candidate int, word string", list(enumerate(candidate_words))
    )
    matched = join_fuzzy_match(requests, candidates, "request", "word", "candidate")
    assert (
        collect_sorted_rows(matched, "request", "typos", "status", "candidate")
        == expected
    )

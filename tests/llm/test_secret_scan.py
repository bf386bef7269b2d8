import re
import time
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cuadra.llm.automaton import build_anchored_automaton
from cuadra.llm.secret_scan import RULES, SecretScanner, find_secrets, mask_secrets
from tests.llm.corpora import documents, with_edge_case_rows

# All credentials below are fake test data.
SAMPLE_TEXTS = [
    "é😀 Password = 'abcdefghijkl' and API_KEY:0123456789abcdef0",
    "token=abcdefghijk is too short, AKIA0000000000000 too, AKIA00000000000000 is not",
    "token=secret = abcdefghijklmnop",
    "secret" + " " * 700 + "=" + " " * 700 + "z" * 900 + " " + "f" * 1000,
    "ghp_000000000000000000000000 ftp://nobody:made-up@host eyJmade-up-0.eyJmade-up-0.made-up-0",
    "-----BEGIN TEST PRIVATE KEY-----\n"
    + "MadeUp+/\n" * 90
    + "-----END TEST PRIVATE KEY----- end",
    "ends with 0123456789",
    "abcdef begins",
]
TEXT_FRAGMENTS = [
    "token",
    "Api_Key",
    "passwd",
    "AKIA",
    "0123abcd",
    "XYZ12345",
    *"=: '\"a-é\n",
    " " * 130,
]


def brute_force(text: str | None) -> list[tuple]:
    spans = [
        (match.start(), rule_idx, rule.kind, match.end())
        for rule_idx, rule in enumerate(RULES)
        for match in re.finditer(
            f"{rule.context}(?P<secret>{rule.secret})", text or "", re.ASCII
        )
        if len(match["secret"]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_spans_match_regex_reference(spark):
    rows = with_edge_case_rows(SAMPLE_TEXTS)
    actual = find_secrets(documents(spark, rows, partitions=1)).collect()

    expected = Counter((doc_id, tuple(brute_force(text))) for doc_id, text in rows)
    assert (
        Counter((row.doc_id, tuple(map(tuple, row.spans))) for row in actual)
        == expected
    )
    assert {span.kind for row in actual for span in row.spans} == {
        rule.kind for rule in RULES
    }
    assert brute_force(SAMPLE_TEXTS[0]) == [
        ("assign", 3, 27),
        ("assign", 33, 58),
        ("hex", 41, 58),
    ]
    assert brute_force(SAMPLE_TEXTS[2]) == []


def test_automaton_matches_regex_reference_on_arbitrary_texts():
    scanner = SecretScanner(RULES)

    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
            max_size=5,
        )
    )
    @settings(deadline=None, database=None, max_examples=400)
    def assert_matches_reference(texts):
        actual = scanner.spans(pa.array(texts, pa.string())).to_pylist()
        assert [[tuple(s.values()) for s in spans] for spans in actual] == [
            *map(brute_force, texts)
        ]

    assert_matches_reference()


def test_long_whitespace_run_is_scanned_in_linear_time():
    scanner = SecretScanner(RULES)
    spaces = " " * 1_000_000
    texts = [f"{spaces}a", f"token{spaces}={'x' * 12}"]
    start_time = time.process_time()
    actual = scanner.spans(pa.array(texts)).to_pylist()

    assert time.process_time() - start_time < 4
    assert actual == [[], [{"kind": "assign", "start": 0, "end": len(texts[1])}]]


def test_equivalent_patterns_compile_to_same_minimal_automaton():
    # The four states of the textbook DFA, plus the dead state.
    assert (
        len(build_anchored_automaton(["(a|b)*abb"]).accepts)
        == len(build_anchored_automaton(["(a*b*)*ab{2}"]).accepts)
        == 5
    )
    assert [
        end
        for end, _ in build_anchored_automaton(["a{2,3}|ab?"]).matches_from(b"aaaa", 0)
    ] == [1, 2, 3]


@pytest.mark.parametrize("pattern", [r"(a)\1", "^a", "a+?", "a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        build_anchored_automaton([pattern])


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    docs_df = documents(
        spark, [(1, SAMPLE_TEXTS[0]), (2, "clean"), (3, None)]
    ).withColumn("n", F.lit(-1))
    masked_df = mask_secrets(docs_df, mask="#", length_column="n")

    assert masked_df.columns == docs_df.columns
    assert [(row.text, row.n) for row in sorted(masked_df.collect())] == [
        ("é😀 #' and #", 11),
        ("clean", -1),
        (None, -1),
    ]


def test_empty_corpus_has_no_secrets(spark):
    empty_df = documents(spark, [])
    assert find_secrets(empty_df).collect() == mask_secrets(empty_df).collect() == []

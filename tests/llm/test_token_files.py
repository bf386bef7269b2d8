from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from cuadra.llm import grammar as passes
from cuadra.llm.grammar import Grammar
from cuadra.llm.token_files import read_documents, read_token_range, write_token_files
from cuadra.llm.tokenization import tokenizer_path
from tests.llm.corpora import (
    get_texts_by_id,
    documents,
    generate_words,
    with_edge_case_rows,
)

RUNS_STRATEGY = st.lists(st.tuples(st.integers(0, 3), st.integers(1, 9)), max_size=60)


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_path("word_bpe_49k.json")


def numbers(row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()


def max_pair_frequency(grammar: Grammar) -> int:
    """Return the highest non-overlapping count of any adjacent symbol pair in the grammar's sequence."""
    symbols = grammar.sequence.tolist()
    counts = Counter()
    last_position = {}
    for position, pair in enumerate(zip(symbols, symbols[1:])):
        if last_position.get(pair) != position - 1:
            counts[pair], last_position[pair] = counts[pair] + 1, position
    return max(counts.values(), default=0)


@given(RUNS_STRATEGY, st.integers(0, 200), st.integers(0, 200))
@settings(deadline=None, database=None, max_examples=400)
def test_grammar_expands_any_range_to_original_ids(runs, start, stop):
    ids = [value for value, run_length in runs for _ in range(run_length)]
    grammar = Grammar.of(np.array(ids, np.uint32))

    assert grammar.expand().tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]
    assert max_pair_frequency(grammar) < 3


def test_grammar_builds_nested_rules_from_most_frequent_pairs():
    grammar = Grammar.of(np.array([0, 1, 2, 0, 1, 2, 0, 1, 2, 3, 0, 1], np.uint32))

    assert (grammar.left.tolist(), grammar.right.tolist()) == ([0, 4], [1, 2])
    assert grammar.lengths.tolist() == [2, 3]
    assert grammar.sequence.tolist() == [5, 5, 5, 3, 4]


def test_repeated_text_compresses_to_small_grammar():
    ids = np.tile(np.random.default_rng(6).integers(0, 50_000, 500), 200).astype(
        np.uint32
    )
    grammar = Grammar.of(ids)
    assert len(grammar.sequence) + 3 * len(grammar.left) < len(ids) / 50


@pytest.mark.parametrize(
    "passage", [np.arange(200), np.random.default_rng(1).permutation(200)]
)
def test_repeated_passage_is_fully_compressed_with_only_local_recounts(
    passage, monkeypatch
):
    def spy_repeated(sequence, positions, symbols):
        scan_sizes.append(len(positions))
        return original_repeated(sequence, positions, symbols)

    ids = np.random.default_rng(7).integers(200, 50_000, (200, 2600))
    ids[:, :200], scan_sizes, original_repeated = passage, [], passes._repeated
    monkeypatch.setattr(passes, "_repeated", spy_repeated)
    grammar = Grammar.of(ids.ravel())

    assert len(grammar.sequence) == 200 * 2401 and grammar.lengths.max() == 200
    assert max_pair_frequency(grammar) < 3 and (grammar.expand() == ids.ravel()).all()
    assert sum(scan_sizes) < 1.3 * ids.size


def test_token_files_round_trip_documents_and_ranges(
    spark, large_tables, path, tmp_path
):
    rows = with_edge_case_rows(" ".join(generate_words(n % 20, n)) for n in range(150))
    folder = str(tmp_path)
    write_token_files(documents(spark, rows), folder, path, end_id=2, shard_tokens=2000)

    stream = []
    expected = []
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in get_texts_by_id(rows).items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append((doc_id, len(stream), ids))
        stream += ids
    stored_rows = sorted(read_documents(spark, folder).collect())
    assert [(row.doc_id, row.start, numbers(row)) for row in stored_rows] == expected
    for start, stop in [(0, 3), (len(stream) - 30_000, len(stream) + 5), (7, 7)]:
        chunks = sorted(read_token_range(spark, folder, start, stop).collect())
        assert [token_id for row in chunks for token_id in numbers(row)] == stream[
            start:stop
        ]


def test_writes_empty_corpus_and_does_not_overwrite_existing_output(
    spark, path, tmp_path
):
    write_token_files(documents(spark, []), str(tmp_path), path, end_id=2)

    assert read_documents(spark, str(tmp_path)).collect() == []
    assert read_token_range(spark, str(tmp_path), 0, 9).collect() == []
    with pytest.raises(AnalysisException):
        write_token_files(documents(spark, [(1, "a")]), str(tmp_path), path, end_id=2)

import random
from collections import defaultdict
from itertools import accumulate, chain

import numpy as np
import pytest
from tokenizers import Tokenizer

from cuadra.llm.packing import HarmonicClasses, assemble_sequences, pack_documents
from cuadra.llm.tokenization import tokenizer_path
from tests.llm.corpora import (
    get_texts_by_id,
    documents,
    generate_words,
    with_edge_case_rows,
)


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_path("byte_bpe_50k.json")


def group_contiguous_pieces(
    pieces: list, key_column: str, offset_column: str
) -> dict[int, list]:
    """Group pieces by key in offset order, asserting that each group is contiguous from offset 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_column]):
        groups[piece[key_column]].append(piece)
    for group in groups.values():
        assert [p[offset_column] for p in group] == [
            0,
            *accumulate(p.length for p in group[:-1]),
        ]
    return groups


def unpack_token_ids(pieces: list) -> list[int]:
    return np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()


def test_every_token_is_packed_once_with_little_padding(spark, path):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(path)
    rows = with_edge_case_rows(
        " ".join(generate_words(n, rng.randint(1, 500))) for n in range(300)
    )
    packed_df = pack_documents(documents(spark, rows, partitions=7), path, end_id=1)
    pieces = packed_df.collect()

    pieces_by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    assert set(pieces_by_doc) == set(get_texts_by_id(rows))
    for doc_id, text in get_texts_by_id(rows).items():
        expected = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert unpack_token_ids(pieces_by_doc[doc_id]) == expected
        assert {piece.doc_tokens for piece in pieces_by_doc[doc_id]} == {len(expected)}
    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset")
    multi_piece_lengths = [
        len(unpack_token_ids(group)) for group in sequences.values() if len(group) > 1
    ]
    assert max(multi_piece_lengths) <= 2048
    assert np.mean(multi_piece_lengths) > 0.95 * 2048
    for row in assemble_sequences(packed_df, pad_id=9).collect():
        assert unpack_token_ids([row]) == unpack_token_ids(
            sequences.pop(row.sequence_id)
        ) + [9] * (2048 - row.length)
    assert not sequences


def test_size_class_packs_fixed_number_of_documents_per_sequence(spark, path):
    # Including the end token, these have 25 and 17 tokens, so a 60-token sequence fits two and three respectively.
    rows = list(enumerate([" a" * 24] * 8 + [" a" * 16] * 9))
    size_classes = HarmonicClasses(capacity=60, classes=5, max_slack=1)
    pieces = pack_documents(
        documents(spark, rows), path, end_id=1, rule=size_classes
    ).collect()

    lengths = [
        [p.length for p in group]
        for group in group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    ]
    assert sorted(lengths) == [[17, 17, 17]] * 3 + [[25, 25]] * 4


def test_single_partition_matches_reference_harmonic_bin_packing(spark, path):
    lengths = random.Random(8).choices([*range(1, 61), *range(1, 16)], k=400)
    closed_bins, open_bins = [], defaultdict(list)
    for doc_id, length in enumerate(lengths):
        size_class = next((k for k in range(1, 5) if length > 60 / (k + 1)), "small")
        if (
            size_class == "small"
            and sum(lengths[n] for n in open_bins[size_class]) + length > 60
        ):
            closed_bins.append(open_bins.pop(size_class))
        open_bins[size_class].append(doc_id)
        if len(open_bins[size_class]) == size_class:
            closed_bins.append(open_bins.pop(size_class))

    docs_df = documents(
        spark, [(n, " a" * (length - 1)) for n, length in enumerate(lengths)], 1
    )
    size_classes = HarmonicClasses(capacity=60, classes=5, max_slack=1)
    packed_df = pack_documents(
        docs_df.sortWithinPartitions("doc_id"), path, end_id=1, rule=size_classes
    )
    sequences = group_contiguous_pieces(packed_df.collect(), "sequence_id", "offset")
    actual_bins = [
        [piece.doc_id for piece in sequences[sequence_id]]
        for sequence_id in sorted(sequences)
    ]
    assert actual_bins[: len(closed_bins)] == closed_bins
    assert sorted(chain(*actual_bins[len(closed_bins) :])) == sorted(
        chain(*open_bins.values())
    )
    assert len(actual_bins) <= len(closed_bins) + len(open_bins)


@pytest.mark.parametrize(
    ("tokens", "lengths"),
    [
        (2048, [2048]),
        (2049, [2048, 1]),
        (1900, [1900]),
        (1500, [1024, 476]),
        (100, [100]),
    ],
)
def test_document_is_split_only_to_avoid_overflow_or_excess_padding(tokens, lengths):
    assert [
        piece.length for piece in HarmonicClasses().cut(1, np.zeros(tokens))
    ] == lengths


def test_empty_corpus_has_no_pieces(spark, path):
    assert pack_documents(documents(spark, []), path, end_id=1).collect() == []

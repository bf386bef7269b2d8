import hashlib
from collections import Counter
from itertools import accumulate, product

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cuadra.llm.alignment import align_tokenizers, compute_alignment_metrics
from cuadra.llm.queries import tokenizer_agreement
from cuadra.llm.tokenization import tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    get_texts_by_id,
    documents,
    generate_words,
    with_edge_case_rows,
)

PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted({*range(256)} - {*PRINTABLE_BYTES}))
}


@pytest.fixture(scope="module")
def paths() -> list[str]:
    return [
        tokenizer_path(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    ]


def brute_force_alignment(
    texts: dict[int, str], paths: list[str]
) -> tuple[list[tuple], Counter]:
    """Return per-document metrics and serialized groups, and token pair document frequencies."""
    tokenizer_a = Tokenizer.from_file(paths[0])
    tokenizer_b = SentencePieceProcessor(model_file=paths[1])
    tokenizer_a.encode_special_tokens = True

    def piece_to_bytes(piece_id: int) -> bytes:
        piece = tokenizer_b.id_to_piece(piece_id)
        text_bytes = piece.replace("▁", " ").encode()
        return (
            bytes.fromhex(piece[3:5]) if tokenizer_b.is_byte(piece_id) else text_bytes
        )

    def align_tokens(text: str) -> list[tuple[list[int], list[int]]]:
        a = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
        b = tokenizer_b.encode(text)
        token_bytes = [
            bytes(map(CHAR_TO_BYTE.get, tokenizer_a.id_to_token(n))) for n in a
        ], [*map(piece_to_bytes, b)]
        if any(b"".join(side) != f" {text}".encode() for side in token_bytes):
            return []
        a_ends, b_ends = (
            {end: n for n, end in enumerate(accumulate(map(len, s)), 1)}
            for s in token_bytes
        )
        boundaries = [
            (0, 0),
            *((a_ends[end], b_ends[end]) for end in a_ends if end in b_ends),
        ]
        return [(a[i:k], b[j:m]) for (i, j), (k, m) in zip(boundaries, boundaries[1:])]

    groups_by_doc = {doc_id: align_tokens(text) for doc_id, text in texts.items()}
    links = {doc_id: Counter() for doc_id in texts}
    for doc_id, groups in groups_by_doc.items():
        for a, b in groups:
            for (a_id, a_count), (b_id, b_count) in product(
                Counter(a).items(), Counter(b).items()
            ):
                links[doc_id][a_id, b_id] += a_count * b_count
    pair_counts = Counter(pair for doc_links in links.values() for pair in doc_links)
    max_counts = Counter()
    for (a_id, _), count in pair_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    rows = [
        (
            doc_id,
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            links[doc_id].total(),
            sum(
                n
                for pair, n in links[doc_id].items()
                if pair_counts[pair] == max_counts[pair[0]]
            ),
            sum(n * pair_counts[pair] for pair, n in links[doc_id].items()),
            ";".join(
                "|".join(",".join(map(str, side)) for side in group) for group in groups
            ),
        )
        for doc_id, groups in groups_by_doc.items()
    ]
    return rows, pair_counts


def test_alignment_metrics_match_brute_force(spark, large_tables, paths):
    texts = [" ".join(generate_words(n % 9, n % 30)) for n in range(90)] + [
        "the same copy"
    ] * 200
    texts += [text.replace("▁", "") for text in EDGE_CASE_TEXTS if text] + [
        "=" * 40_001,
        " " * 999,
    ]
    rows = with_edge_case_rows(texts)
    alignment = align_tokenizers(documents(spark, rows), *paths)
    expected, pair_counts = brute_force_alignment(get_texts_by_id(rows), paths)

    assert alignment.texts.count() == len(set(get_texts_by_id(rows).values()))
    assert {
        (row.a_id, row.b_id): row["count"] for row in alignment.pairs.collect()
    } == pair_counts
    for common_pairs in (40, 1_000_000):
        metrics_df = compute_alignment_metrics(alignment, common_pairs=common_pairs)
        assert sorted(metrics_df.collect()) == expected


def test_missing_or_non_round_trip_texts_have_no_tokens(spark, tmp_path):
    docs_df = documents(spark, [(1, None), (2, ""), (3, "a▁b")])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = tokenizer_agreement(spark, str(tmp_path))
    assert sorted(result_df.collect()) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in (1, 2, 3)
    ]


def test_empty_input_returns_no_rows(spark, paths):
    assert (
        compute_alignment_metrics(
            align_tokenizers(documents(spark, []), *paths)
        ).collect()
        == []
    )


def test_sample_corpus_metrics_and_digests_match_brute_force(spark, data_root, paths):
    table = pq.read_table(data_root / "sf0.001" / "documents.parquet").sort_by("doc_id")
    texts = dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    expected = [
        (*metrics, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *metrics, groups in brute_force_alignment(texts, paths)[0]
    ]
    assert (
        sorted(tokenizer_agreement(spark, str(data_root / "sf0.001")).collect())
        == expected
    )

import random

import pytest
from sentencepiece import SentencePieceProcessor

from cuadra.llm.token_counts import count_tokens
from cuadra.llm.tokenization import tokenizer_path
from tests.llm.corpora import (
    get_texts_by_id,
    documents,
    generate_words,
    with_edge_case_rows,
)

TEXT_FRAGMENTS = [
    *"ae.;)▁ \n\r\t\x01<>漢😀",
    " ",
    " " * 17,
    "the",
    "ing",
    "<s>",
    "<0x0A>",
    "123",
    "ﬁ",
]


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_path("piece_bpe_32k.model")


@pytest.mark.parametrize("common", [0, 50, 400_000])
def test_counts_match_full_text_encoding(spark, large_tables, path, common):
    rng = random.Random(5)
    processor = SentencePieceProcessor(model_file=path)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 30))) for _ in range(1500)
    ]
    rows = with_edge_case_rows([*texts, *[" ".join(generate_words(1, 30))] * 500])
    counts_df = count_tokens(documents(spark, rows), path, common_pre_tokens=common)

    assert counts_df.columns == ["doc_id", "n_bytes", "n_tokens"]
    assert sorted(map(tuple, counts_df.collect())) == [
        (doc_id, len(text.encode()), len(processor.encode(text)))
        for doc_id, text in get_texts_by_id(rows).items()
    ]


def test_corpus_without_text_has_no_tokens(spark, path):
    assert count_tokens(documents(spark, []), path).collect() == []
    assert tuple(count_tokens(documents(spark, [(1, None)]), path).first()) == (1, 0, 0)

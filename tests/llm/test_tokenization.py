import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cuadra.llm.tokenization import Encoder, read_vocabulary, tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS

TEXT_FRAGMENTS = [
    *"aZéÿßΣ×.,'  \n\n\r\t<1漢\u00a0\u0085\u0301\u2003\u3000",
    "'s",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=8,
)


def assert_same_ids(encoder: Encoder, tokenizer: Tokenizer, texts: list[str]) -> None:
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    ((_, ids, offsets),) = encoder.encode([batch], end_id=7)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pre_token_encoding_matches_full_text_encoding(name):
    vocabulary = read_vocabulary(tokenizer_path(name))
    encoder = Encoder(vocabulary)
    tokenizer = Tokenizer.from_buffer(vocabulary)
    latin1_text = " ".join(f"{chr(code)}x{chr(code)}" for code in range(0x20, 0x100))
    assert_same_ids(encoder, tokenizer, ["", ""])
    assert_same_ids(encoder, tokenizer, [latin1_text, *EDGE_CASE_TEXTS[1:]])

    @given(TEXTS_STRATEGY)
    @settings(deadline=None, database=None, max_examples=400)
    def assert_matches_reference(texts):
        assert_same_ids(encoder, tokenizer, texts)

    assert_matches_reference()


def test_ids_are_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr("cuadra.llm.tokenization._REMEMBERED_IDS", 10)
    vocabulary = read_vocabulary(tokenizer_path("byte_bpe_50k.json"))
    encoder = Encoder(vocabulary)
    tokenizer = Tokenizer.from_buffer(vocabulary)
    for texts in (EDGE_CASE_TEXTS[1:], EDGE_CASE_TEXTS[:0:-1]):
        assert_same_ids(encoder, tokenizer, texts)
        assert 0 < len(encoder._ids) <= 10


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(read_vocabulary(tokenizer_path("byte_bpe_50k.json")))
    config["pre_tokenizer"]["add_prefix_space"] = True
    vocabulary = json.dumps(config).encode()
    assert_same_ids(
        Encoder(vocabulary), Tokenizer.from_buffer(vocabulary), EDGE_CASE_TEXTS[1:]
    )

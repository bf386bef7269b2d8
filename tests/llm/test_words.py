import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cuadra.llm.batches import slice_by_bytes
from cuadra.llm.words import NON_WHITESPACE, Words

TEXTS_STRATEGY = st.lists(st.none() | st.text("aAbé\x00 \n", max_size=40), max_size=6)


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_shingle_hashes_match_iff_shingles_match(texts):
    shingles = []
    for text in texts:
        words = re.findall(r"[^ \n]+", (text or "").replace("A", "a"))
        shingles.append(
            [tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))]
        )
    hashes, offsets = Words.of(
        pa.array(["skipped", *texts], pa.string())[1:], NON_WHITESPACE
    ).shingles(3)

    assert (offsets[1:] - offsets[:-1]).tolist() == [
        len(text_shingles) for text_shingles in shingles
    ]
    all_shingles = [shingle for text_shingles in shingles for shingle in text_shingles]
    assert (
        len(set(all_shingles))
        == len(set(hashes))
        == len(set(zip(all_shingles, hashes)))
    )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    words = ["a" * 40, *("a" * i + "b" + "a" * (39 - i) for i in range(40)), "a" * 41]
    assert len(set(Words.of(pa.array([" ".join(words)]), NON_WHITESPACE).hashes)) == 42


def test_slices_cover_all_rows_and_exceed_byte_limit_by_at_most_one_text():
    texts = pa.array(["aaaa", None, "aaaa", "a" * 30, "", "aa"])
    assert slice_by_bytes(texts, 10) == [slice(0, 4), slice(4, 6)]
    assert slice_by_bytes(texts[:0], 10) == []

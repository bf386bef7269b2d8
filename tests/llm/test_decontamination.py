import random
import re

import pyarrow as pa
import pytest

from cuadra.llm import decontamination
from cuadra.llm.decontamination import (
    compute_benchmark_overlap,
    winnow,
    remove_contaminated,
)
from cuadra.llm.words import ALPHANUMERIC, Words
from tests.llm.corpora import (
    get_texts_by_id,
    documents,
    generate_words,
    with_conflicting_columns,
    with_edge_case_rows,
)

ITEM_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(texts: dict[int, str], items: list[tuple]) -> list[tuple]:
    item_ids_by_window: dict[tuple, set] = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_window.setdefault(words[start : start + 10], set()).add(item_id)
    rows = []
    for doc_id, text in texts.items():
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in {len(window) for window in item_ids_by_window}:
            for start in range(len(words) - width + 1):
                if item_ids := item_ids_by_window.get(words[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids - {None}
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(hit_positions),
                sorted(matched_ids),
            )
        )
    return rows


@pytest.mark.parametrize("gram", [5, 2])
def test_benchmark_overlap_matches_brute_force(spark, large_tables, gram):
    rng = random.Random(4)
    item_words = generate_words(1, 40)
    # A two-word vocabulary produces many ties, repeats and partial matches.
    binary_texts = [
        " ".join(rng.choices("01", k=rng.randint(5, 60))) for _ in range(70)
    ]
    items = [
        (1, " ".join(item_words)),
        (10, " ".join(item_words[20:])),
        (2, "Two, words"),
        (3, "la " * 12),
    ]
    items += [
        items[0],
        (4, None),
        (5, "?!"),
        (None, "ONE"),
        (6, " ".join(generate_words(2, 7))),
    ]
    items += enumerate(binary_texts[:6], start=20)
    texts = [
        " ".join([*generate_words(9, n), *item_words[n : n + 9 + n % 2], "end"])
        for n in range(30)
    ]
    texts += [
        "-".join(item_words).replace("a", "A"),
        "la " * 9,
        "la " * 30,
        " ".join(generate_words(2, 8)),
        *binary_texts,
    ]
    rows = with_edge_case_rows(texts)
    benchmark_df = with_conflicting_columns(spark.createDataFrame(items, ITEM_SCHEMA))
    actual = sorted(
        compute_benchmark_overlap(
            documents(spark, rows), benchmark_df, gram=gram
        ).collect()
    )

    assert [
        (
            *row[:3],
            [position for span in row.spans for position in range(*span)],
            row.item_ids,
        )
        for row in actual
    ] == brute_force_contamination(get_texts_by_id(rows), items)
    assert all(
        a.end < b.start for row in actual for a, b in zip(row.spans, row.spans[1:])
    )
    assert [row.n_hit for row in actual if row.doc_id in (100, 101)] == [0, 10]


def test_shared_prompt_does_not_cause_join_explosion(spark, monkeypatch):
    def capture_occurrences(*args):
        joined_dfs.append(original_occurrences(*args))
        return joined_dfs[-1]

    prompt = generate_words(0, 14)
    joined_dfs = []
    original_occurrences = decontamination._occurrences
    monkeypatch.setattr(decontamination, "_occurrences", capture_occurrences)
    items = [(n, " ".join([*prompt, f"question{n}"])) for n in range(2000)]
    rows = [(n, " ".join([*prompt, f"question{n * n}"])) for n in range(2000)] + [
        (2000, "clean")
    ]
    docs_df = documents(spark, rows)
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
    actual = (
        compute_benchmark_overlap(docs_df, benchmark_df)
        .drop("spans")
        .toArrow()
        .sort_by("doc_id")
    )
    clean_df = remove_contaminated(docs_df, benchmark_df)

    expected = [
        (*row[:3], row[4])
        for row in brute_force_contamination(get_texts_by_id(rows), items)
    ]
    assert list(zip(*actual.to_pydict().values())) == expected
    assert clean_df.collect() == docs_df.filter("doc_id = 2000").collect()
    # The prompt has five windows, and 45 documents also match an item's final word.
    assert [df.count() for df in joined_dfs] == [5 * 2000 + 45] * 2
    assert not {"item_id", "class"} & set(joined_dfs[1].columns)


def test_winnowing_has_expected_density_and_covers_every_window():
    _, positions, _ = winnow(
        Words.of(pa.array([" ".join(generate_words(3, 20_000))]), ALPHANUMERIC), 10, 5
    )
    assert len(positions) == pytest.approx(20_000 * 2 / 7, rel=0.05)
    assert (positions[1:] - positions[:-1]).max() <= 6


def test_empty_inputs_have_no_overlap(spark):
    empty_benchmark_df = spark.createDataFrame([], ITEM_SCHEMA)
    (row,) = compute_benchmark_overlap(
        documents(spark, [(1, "a b")]), empty_benchmark_df
    ).collect()
    assert tuple(row) == (1, 2, 0, [], [])
    assert (
        compute_benchmark_overlap(documents(spark, []), empty_benchmark_df).collect()
        == []
    )

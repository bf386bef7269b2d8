"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "Two  words",
    "two\nWORDS ",
    "Écrit à l'ÉTÉ,  İstanbul\u00a0ΟΔΟΣ. ﬁn e\u0301 \u0301x 漢字 😀\r\n\r\nit's we'll 12.5",
    "a\n\n<|endoftext|> b  <|startoftext|>\n<s> </s> <unk> ▁x ▁▁ \x00 \x1f\u0085\u2003z",
    "x" * 3000,
]
# Column names that operators use internally.
CONFLICTING_COLUMNS = """count row id key size hash range shard slot cell component kept n_shingles p toxic
    spans start length offset pool ids word anchors n_hit n_tokens host path rule verdict rank"""


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random words that share no 5-gram with those from another seed."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu ña pé qui ro sü ta".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(num_words)
    ]


def with_edge_case_rows(texts: Iterable[str]) -> Rows:
    """Return edge-case rows followed by ``texts`` with ids starting at 100.

    The edge cases cover unusual texts, a very long text, and duplicate or null ids.
    """
    rows: Rows = list(
        enumerate([*EDGE_CASE_TEXTS, " ".join(generate_words(-7, 150_000))], start=-2)
    )
    rows += [
        (50, "twice the same"),
        (50, "twice the same"),
        (51, "a"),
        (51, "b"),
        (51, None),
    ]
    return [*rows, (None, "no id"), *enumerate(texts, start=100)]


def get_texts_by_id(rows: Rows) -> dict[int, str]:
    """Map each non-null id, in order, to its greatest text, treating null text as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS.split(), F.lit("other")))


def documents(spark: SparkSession, rows: Rows, partitions: int = 3) -> DataFrame:
    """Build a ``doc_id``/``text`` DataFrame, plus columns that collide with operator internals."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(partitions)
    )

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from cuadra.llm.queries import URL_RULES, url_verdicts
from cuadra.llm.url_filter import (
    entropy,
    fit_url_model,
    classify_urls,
    label_by_content,
    cross_validate_by_host,
)
from tests.llm.corpora import generate_words, with_conflicting_columns

LABELLED_URL_SCHEMA = "url string, blocked boolean"
# All URLs are synthetic.
MATCHED_URL_CASES = [
    ("https://a.net/x", "a.net", "/x", "net/", "block"),
    ("http://NET/", "net", "/", "net/", "block"),
    (
        "http://m.Example.NET/en/1?x=/de/#y",
        "m.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    (
        "http://example.com/de/a://b",
        "example.com",
        "/de/a://b",
        "example.com/de/",
        "block",
    ),
    ("x://É.org/fr/\n1", "É.org", "/fr/\n1", "org/fr/", "allow"),
]
UNMATCHED_URL_CASES = [
    ("http://a.net", "a.net", ""),
    ("http://a.net?/", "a.net", ""),
    ("http://a.net:80/", "a.net:80", "/"),
    ("http://planet/", "planet", "/"),
    ("http://example.com/de", "example.com", "/de"),
    ("http://a.org/" + "ab" * 50_000, "a.org", "/" + "ab" * 50_000),
    ("a.net/x", "", ""),
    ("", "", ""),
    (None, "", ""),
    (None, "", ""),
]


def pages(spark, urls):
    pages_df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return with_conflicting_columns(pages_df)


def example(seed: int) -> tuple[str, bool]:
    rng = random.Random(seed)
    host = generate_words(seed, 1)[0]
    path = "/".join(generate_words(-seed, rng.randint(1, 3)))
    match rng.randrange(8):
        case 0:
            return f"http://{rng.getrandbits(60):x}.com/{path}", True
        case 1:
            return f"http://{host}.com/{path}?a=1&b=2&c=3&d=4", True
        case 2:
            return f"http://{host}.zip/{path}", True
    suffix = rng.choice(["com", "org"])
    query = rng.choice(["", "?p=2"])
    return f"http://{host}.{suffix}/{path}{query}", False


@pytest.mark.parametrize(
    ("examples", "otherwise"), [([], "allow"), ([("u", True)], "block")]
)
def test_applies_longest_matching_rule_and_falls_back_to_model(
    spark, examples, otherwise
):
    model = fit_url_model(spark.createDataFrame(examples, LABELLED_URL_SCHEMA))
    expected = MATCHED_URL_CASES + [
        (*row, None, otherwise) for row in UNMATCHED_URL_CASES
    ]
    classified_df = classify_urls(
        pages(spark, [row[0] for row in expected]), URL_RULES, model
    )

    assert [row[1:5] for row in sorted(classified_df.collect())] == [
        row[1:] for row in expected
    ]
    assert classify_urls(pages(spark, []), URL_RULES, model).collect() == []


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [example(seed) for seed in range(1500)] + [
        (None, True),
        ("http://a.com/", None),
    ]
    return fit_url_model(
        spark.createDataFrame(training_rows, LABELLED_URL_SCHEMA),
        max_examples=1000,
        trees=8,
    )


def test_classifies_held_out_urls_without_python_udfs(spark, model):
    urls, labels = zip(*(example(seed) for seed in range(5000, 5500)))
    classified_df = classify_urls(pages(spark, urls), [], model)

    is_correct = [
        (row.verdict == "block") == labels[row.page_id]
        for row in classified_df.collect()
    ]
    assert sum(is_correct) >= 0.98 * len(urls)
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "UDF" not in plan and "Exchange hash" not in plan


def test_entropy_is_in_bits_per_character(spark):
    texts = ["", "aaaa", "abab", "a😀\nd"]
    entropies = spark.range(1).select(*(entropy(F.lit(text)) for text in texts)).first()
    assert list(entropies) == pytest.approx([0, 0, 1, 2])


def test_entropy_scans_text_once_per_character(spark):
    entropy_df = spark.range(1).select(
        entropy(F.col("id").cast("string")).alias("bits")
    )
    plan = entropy_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("replace(") == 1 and "regexp" not in plan


def test_entropy_handles_null_blank_and_invalid_utf8(spark):
    # The last two values are deliberately invalid UTF-8, constructed for this test.
    texts = [None, b"", b" ", b"\0\n", "éeñ😀".encode(), b"ab\xff", b"ab\xe2\x82"]
    texts_df = spark.createDataFrame([(text,) for text in texts], "text binary")
    entropies = [
        row[0]
        for row in texts_df.select(entropy(F.col("text").cast("string"))).collect()
    ]
    assert entropies == pytest.approx([0, 0, 0, 1, 2, 0, 0])


def test_sql_probabilities_match_fitted_trees(spark, model):
    pages_df = pages(
        spark,
        [example(n)[0] for n in range(1300, 1700)]
        + [row[0] for row in UNMATCHED_URL_CASES],
    )
    features_df = model.features(pages_df.select("page_id", "url"))
    assembler = VectorAssembler(inputCols=features_df.columns[4:], outputCol="features")
    mllib_predictions = (
        model.trees.transform(assembler.transform(features_df))
        .orderBy("page_id")
        .collect()
    )

    sql_predictions = sorted(classify_urls(pages_df, [], model).collect())
    expected = [row.probability[1] for row in mllib_predictions]
    assert [row.block_probability for row in sql_predictions] == pytest.approx(
        expected, abs=1e-12
    )


def test_lexical_url_features_match_python_reference(spark, model):
    def compute_entropy(text: str) -> float:
        return sum(
            n / len(text) * math.log2(len(text) / n) for n in Counter(text).values()
        )

    url, host = "http://M.x-1.example.org/a//b2.html?p=1&&q=22#r&s", "m.x-1.example.org"
    (row,) = model.features(pages(spark, [url]).select("url")).collect()
    expected = [
        len(url),
        len(host),
        4,
        2,
        5 / len(url),
        1 / len(host),
        compute_entropy(url),
        compute_entropy(host),
    ]
    assert list(row[-12:]) == pytest.approx([*expected, 2, len("p=1&&q=22"), 4, 3])


def test_word_and_multi_label_suffix_features_generalize_to_unseen_hosts(spark):
    rng, names, rows = random.Random(5), generate_words(3, 600), []
    for name in names:
        word = rng.choice(["casino", "museum", "garden", "school", "bakery"])
        suffix = rng.choice(["co.xy", "ac.xy", "or.xy", "go.xy", "co.yx"])
        is_blocked = word == "casino" or suffix == "co.xy"
        rows += [
            (f"http://{name}-{word}.{suffix}/{n}", is_blocked)
            for n in range(len(name) % 3)
        ]
    metrics = cross_validate_by_host(
        spark.createDataFrame(rows, LABELLED_URL_SCHEMA), folds=2, trees=4
    ).first()

    assert (metrics.urls, metrics.unwanted) == (
        len(rows),
        sum(label for _, label in rows),
    )
    assert metrics.precision >= 0.98 and metrics.recall >= 0.98


def test_host_is_labelled_by_majority_vote_of_page_content(spark):
    non_matching_html = (
        '<script>bets</script><a href="/bets">alphabets</a><!-- bets --><style>bets'
    )
    rows = [
        (f"http://a.org/{n}", html)
        for n, html in enumerate(["<p>BETS!", "bets", "no", None])
    ]
    rows += [("http://b.org/1", "bets"), ("http://b.org/2", "<" * 200_000)]
    rows += [("http://bets.org/", non_matching_html), ("http://c.org/", None)]
    labels_df = label_by_content(
        spark.createDataFrame(rows, "url string, html string"), ["bets"]
    )
    assert [row.blocked for row in sorted(labels_df.collect())] == [True] * 4 + [
        False
    ] * 3 + [None]


def test_model_learns_keywords_rather_than_hyphens_from_sample_pages(
    spark, data_root, tmp_path
):
    sample = pq.read_table(data_root / "sf0.1" / "pages.parquet")
    subdomains = ["public-library", "my-school", "www.a-b-c", "casino", "pills4you"]
    unlabelled_pages = [
        {"page_id": ~n, "url": f"http://{name}.example.com/"}
        for n, name in enumerate(subdomains)
    ]
    sample = pa.concat_tables(
        [sample, pa.Table.from_pylist(unlabelled_pages, sample.schema)]
    )
    pq.write_table(sample, tmp_path / "pages.parquet")

    def build_expected_row(page_id: int, url: str) -> tuple:
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        rules = [rule for rule in URL_RULES if f".{host}".endswith(f".{rule.host}")]
        rules = [rule for rule in rules if path.startswith(rule.path)]
        if rule := max(rules, key=lambda rule: len(str(rule)), default=None):
            return page_id, host, path, str(rule), rule.verdict
        keyword_match = re.search("ads|adult|bets|casino|pills|spam", host)
        return page_id, host, path, None, "block" if keyword_match else "allow"

    expected = sorted(
        map(
            build_expected_row, sample["page_id"].to_pylist(), sample["url"].to_pylist()
        )
    )
    assert (
        sorted(row[:5] for row in url_verdicts(spark, str(tmp_path)).collect())
        == expected
    )

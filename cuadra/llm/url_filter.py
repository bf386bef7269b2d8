"""URL classification by host and path rules, with gradient-boosted trees as the fallback.

The trees use a URL's lexical features and the block rates of its host's words and suffixes in the
labelled data. They are fitted with Spark ML on a bounded sample and compiled to CASE expressions,
so inference needs only built-in functions. Statistics are looked up once per host.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Literal

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.llm.corpus import bounded_sample
from cuadra.operators.skew import lookup
from cuadra.operators.totals import union_tables
from cuadra.runtime.scratch import materialize

# Pseudo-count used to smooth a block rate towards its prior.
_PRIOR_EXAMPLES = 3
_SUFFIX_LABELS = (1, 2, 3)
# An example's statistics exclude its own fold to prevent target leakage. One extra fold, which
# excludes nothing, is used for inference.
_FOLDS = 5
_INVISIBLE_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>"
)


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A fitted URL classifier whose ``margin`` is a SQL expression for the log-odds of blocking.

    ``statistics`` holds the total and blocked example counts per host word and suffix. ``trees``
    is None unless the training data contained both classes.
    """

    margin: str
    statistics: DataFrame
    block_rate: float
    trees: GBTClassificationModel | None = None

    def features(self, urls: DataFrame) -> DataFrame:
        """Add ``host``, ``path`` and then the features of each ``url``, in model input order."""
        urls = split_urls(urls).withColumn("fold", F.lit(_FOLDS))
        return _add_features(urls, self.statistics, self.block_rate).drop("fold")


def split_urls(df: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII-lowercased) and ``path``. Both are empty if the URL has no ``://``."""
    url, pattern = F.coalesce("url", F.lit("")), r"://([^/?#]*)([^?#]*)"
    uppercase = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    host = F.translate(F.regexp_extract(url, pattern, 1), uppercase, uppercase.lower())
    return df.withColumns({"host": host, "path": F.regexp_extract(url, pattern, 2)})


def label_by_content(
    pages: DataFrame, terms: Sequence[str], *, share: float = 0.5
) -> DataFrame:
    """Derive labels for an unlabelled crawl: each ``url`` and whether its host is ``blocked``.

    A host is blocked if more than ``share`` of its pages contain one of the terms as a whole word
    in their visible text. This avoids blocking a site for a single article on a topic, and keeps
    labels independent of the URL text. Pages with null ``html`` are not counted, and a host with
    only such pages gets a null label.
    """
    terms_pattern = "|".join(map(re.escape, terms)) or "(?!)"
    has_term = F.regexp_replace("html", _INVISIBLE_MARKUP_PATTERN, " ").rlike(
        rf"(?iU)\b(?:{terms_pattern})\b"
    )
    urls = split_urls(pages.select("url", "html"))
    host_labels = urls.groupBy("host").agg(
        (F.avg(has_term.cast("int")) > share).alias("blocked")
    )
    return lookup(urls.drop("html"), materialize(host_labels), "host").select(
        "url", "blocked"
    )


def fit_url_model(
    labelled: DataFrame, *, max_examples: int = 50_000, trees: int = 20, depth: int = 4
) -> UrlModel:
    """Fit a URL classifier on rows of ``url`` and boolean ``blocked``.

    Statistics are computed over all rows, and the trees are trained on at most ``max_examples``.
    Rows with nulls are dropped and the rest are deduplicated. Single-class input gives a constant
    model, and empty input gives a model that allows every URL.
    """
    examples = labelled.select(
        "url", F.col("blocked").cast("double").alias("label")
    ).dropna()
    fold = F.pmod(F.xxhash64("url"), F.lit(_FOLDS)).cast("int")
    examples = materialize(examples.distinct().withColumn("fold", fold))
    block_rate = examples.agg(F.avg("label")).first()[0] or 0.0
    statistics = materialize(_compute_out_of_fold_statistics(split_urls(examples)))
    if block_rate in (0, 1):
        return UrlModel("20D" if block_rate else "-20D", statistics, block_rate)
    sample = materialize(split_urls(bounded_sample(examples, max_examples)))
    train_df = _add_features(sample, statistics, block_rate).drop(
        "url", "host", "path", "fold"
    )
    train_df, feature_names = materialize(train_df), train_df.drop("label").columns
    vectors = VectorAssembler(inputCols=feature_names, outputCol="features").transform(
        train_df
    )
    classifier = GBTClassifier(
        maxIter=trees, maxDepth=depth, maxBins=64, stepSize=0.3, seed=1
    )
    gbt_model = classifier.setMinInfoGain(1e-9).fit(vectors)
    # GBTClassifier's raw scores are half the log-odds.
    margin = " + ".join(
        f"{2 * weight}D * {_tree_to_sql(tree._java_obj.rootNode(), feature_names)}"
        for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights)
    )
    return UrlModel(margin, statistics, block_rate, gbt_model)


def cross_validate_by_host(
    labelled: DataFrame, *, folds: int = 3, **fit_params: int
) -> DataFrame:
    """Evaluate :func:`fit_url_model` on unseen hosts with k-fold cross-validation grouped by host.

    Returns one row with the counts ``urls``, ``unwanted`` (actual positives), ``refused``
    (predicted positives) and ``caught`` (true positives), plus ``precision`` and ``recall``.
    """
    fold = F.pmod(F.xxhash64("host"), F.lit(folds))
    urls = split_urls(labelled.select("url", "blocked").dropna())
    predictions = []
    for fold_id in range(folds):
        model = fit_url_model(urls.filter(fold != fold_id), **fit_params)
        predictions.append(
            classify_urls(urls.filter(fold == fold_id), [], model, id_column="blocked")
        )
    counts = union_tables(predictions).selectExpr(
        "count(*) AS urls",
        "count_if(blocked) AS unwanted",
        "count_if(verdict = 'block') AS refused",
        "count_if(blocked AND verdict = 'block') AS caught",
    )
    return counts.selectExpr(
        "*",
        "try_divide(caught, refused) AS precision",
        "try_divide(caught, unwanted) AS recall",
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    *,
    id_column: str = "page_id",
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule applies, with ties going to the first listed. If none matches,
    ``rule`` is null and the URL is blocked if its probability exceeds ``threshold``. A null URL is
    treated as empty. Duplicate rows and null ids are preserved, URLs are not truncated, other
    columns are ignored, and empty input returns no rows.
    """
    matched_rule = F.lit(None).cast("string")
    rule_verdict = F.lit(None).cast("string")
    for rule in reversed(sorted(rules, key=lambda rule: -len(str(rule)))):
        in_domain = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        is_match = in_domain & F.col("path").startswith(rule.path)
        matched_rule = F.when(is_match, str(rule)).otherwise(matched_rule)
        rule_verdict = F.when(is_match, rule.verdict).otherwise(rule_verdict)
    model_verdict = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return (
        model.features(pages.select(F.col(id_column).alias("id"), "url"))
        .withColumn("block_probability", 1 / (1 + F.exp(-F.expr(model.margin))))
        .select(
            F.col("id").alias(id_column),
            "host",
            "path",
            matched_rule.alias("rule"),
            F.coalesce(rule_verdict, model_verdict).alias("verdict"),
            "block_probability",
        )
    )


def _explode_host_names() -> Column:
    """Explode a host into one row per suffix or word, with the token in ``name``.

    ``labels`` is the number of DNS labels requested for a suffix, or 0 for a word.
    """

    def make_token(num_labels: int, text: Column) -> Column:
        return F.struct(F.lit(num_labels).alias("labels"), text.alias("name"))

    words = F.array_distinct(F.regexp_extract_all("host", F.lit(r"\p{L}{3,}"), 0))
    suffixes = (
        make_token(n, F.substring_index("host", ".", -n)) for n in _SUFFIX_LABELS
    )
    return F.inline(
        F.concat(
            F.transform(words, lambda word: make_token(0, word)), F.array(*suffixes)
        )
    )


def _key() -> Column:
    return F.xxhash64("labels", "name", "fold").alias("key")


def _compute_out_of_fold_statistics(examples: DataFrame) -> DataFrame:
    """Count ``examples`` and ``blocked`` over the other folds for each token and fold ``key``."""
    other_folds = F.array_remove(F.sequence(F.lit(0), F.lit(_FOLDS)), F.col("fold"))
    return (
        examples.groupBy("host", "fold")
        .agg(F.count("*").alias("examples"), F.sum("label").alias("blocked"))
        .select("*", _explode_host_names())
        .withColumn("fold", F.explode(other_folds))
        .groupBy(_key())
        .agg(F.sum("examples").alias("examples"), F.sum("blocked").alias("blocked"))
    )


def _add_features(
    urls: DataFrame, statistics: DataFrame, block_rate: float
) -> DataFrame:
    """Add target-encoded host features and lexical features.

    The highest block rate among a host's words, floored at ``block_rate``, is the prior for the
    block rates of its suffixes.
    """

    def smoothed_rate(
        blocked: Column, examples: Column, prior: Column | float
    ) -> Column:
        return (blocked + _PRIOR_EXAMPLES * prior) / (examples + _PRIOR_EXAMPLES)

    def log_odds(rate: Column) -> Column:
        """Return the log-odds rounded to steps of 0.5, so the trees can try every split point."""
        return F.round(2 * F.log((rate + 1e-5) / (1 - rate + 1e-5))) / 2

    num_labels = F.col("labels")
    blocked = F.col("blocked")
    examples = F.col("examples")
    max_word_rate = F.max(
        F.when(num_labels == 0, smoothed_rate(blocked, examples, block_rate))
    )
    host_prior = F.greatest(max_word_rate, F.lit(block_rate))
    aggregations = [log_odds(host_prior).alias("word_odds")]
    for n in _SUFFIX_LABELS:
        suffix_counts = [
            F.max(F.when(num_labels == n, count)) for count in (blocked, examples)
        ]
        aggregations.append(
            log_odds(smoothed_rate(*suffix_counts, host_prior)).alias(
                f"suffix_{n}_odds"
            )
        )
    join_key = F.struct("host", "fold").alias("site")
    tokens = (
        urls.select("host", "fold")
        .distinct()
        .select("*", _explode_host_names())
        .withColumn("key", _key())
    )
    host_features = (
        lookup(tokens, statistics, "key", "left")
        .fillna(0)
        .groupBy(join_key)
        .agg(*aggregations)
    )
    enriched = lookup(urls.select("*", join_key), materialize(host_features), "site")
    return enriched.select(
        *urls.columns, *host_features.drop("site").columns, *_lexical_features()
    )


def _lexical_features() -> list[Column]:
    url = F.coalesce("url", F.lit(""))
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))

    features = {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, r"[^/]+"),
        "url_digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "url_entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": count_matches(query, r"[^&]+"),
        "query_length": F.length(query),
        "extension_length": F.length(F.regexp_extract(path, r"\.([^./]*)\z", 1)),
        "suffix_length": F.length(F.substring_index(host, ".", -1)),
    }
    return [feature.cast("double").alias(name) for name, feature in features.items()]


def entropy(text: Column) -> Column:
    """Return the Shannon entropy of a text's characters in bits, or 0 for an empty text."""

    def relative_frequency(character: Column) -> Column:
        return 1 - F.length(F.replace(text, character)) / F.length(text)

    characters = F.split(F.make_valid_utf8(F.nullif(text, F.lit(""))), "")
    # Precompute the frequencies, because Spark re-evaluates an expression at each use in a lambda.
    frequencies = F.transform(F.array_distinct(characters), relative_frequency)
    total = F.aggregate(frequencies, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))
    return F.coalesce(total, F.lit(0.0))


def _tree_to_sql(node: Any, feature_names: list[str]) -> str:
    """Compile the decision subtree rooted at ``node`` to a SQL expression."""
    if not node.numDescendants():
        return f"{node.prediction()}D"
    split = node.split()
    left_sql = _tree_to_sql(node.leftChild(), feature_names)
    right_sql = _tree_to_sql(node.rightChild(), feature_names)
    condition = f"{feature_names[split.featureIndex()]} <= {split.threshold()}D"
    return f"CASE WHEN {condition} THEN {left_sql} ELSE {right_sql} END"

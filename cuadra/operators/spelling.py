"""Fuzzy matching of strings within an edit distance of one, without pairwise comparison.

Each string is indexed under itself and under every variant with one character replaced by a
wildcard. Two strings share a join key if and only if they differ by at most one substitution,
deletion or insertion, so an equi-join finds every match and no verification step is needed.
A Bloom filter limits the shuffle to the candidate variants that might match a request.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.operators.bloom import apply_bloom_filter
from cuadra.operators.joins import AMBIGUOUS, FOUND, NOT_FOUND
from cuadra.operators.skew import lookup
from cuadra.runtime.scratch import materialize

_WILDCARD = "\n"


def join_fuzzy_match(
    requests: DataFrame,
    candidates: DataFrame,
    request_id: str,
    text_col: str,
    value_col: str,
) -> DataFrame:
    """Add each request's edit distance to its closest candidate as ``typos``: 0, 1 or null.

    ``status`` indicates whether the closest match is unique; if so, ``value_col`` holds that
    candidate's value. The strings must not contain line breaks.
    """
    exact = (0, _exact_variant())
    substitution = (1, _edit_variant(1, _WILDCARD))
    insertion = (1, _edit_variant(0, _WILDCARD))
    deletion = (1, _edit_variant(1))
    request_variants = materialize(
        _spellings(
            requests, [request_id], text_col, [exact, substitution, insertion, deletion]
        )
    )
    # Many candidates may share a variant; their min and max are enough to check for uniqueness.
    candidate_texts = candidates.groupBy(text_col).agg(
        F.min(value_col).alias("low"), F.max(value_col).alias("high")
    )
    candidate_variants = (
        apply_bloom_filter(
            _spellings(
                candidate_texts, ["low", "high"], text_col, [exact, substitution]
            ),
            request_variants,
            "spelling",
        )
        .groupBy("spelling")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )
    best_matches = (
        lookup(request_variants, candidate_variants, "spelling")
        .groupBy(request_id, "typos")
        .agg(F.when(F.min("low") == F.max("high"), F.min("low")).alias(value_col))
        .groupBy(request_id)
        .agg(
            F.min("typos").alias("typos"), F.min_by(value_col, "typos").alias(value_col)
        )
    )
    status = (
        F.when(F.isnull("typos"), NOT_FOUND)
        .when(F.isnull(value_col), AMBIGUOUS)
        .otherwise(FOUND)
    )
    return requests.join(best_matches, request_id, "left").withColumn("status", status)


def _spellings(
    df: DataFrame,
    passthrough_cols: list[str],
    text_col: str,
    edits: list[tuple[int, Column]],
) -> DataFrame:
    """Generate one ``spelling`` variant per edit and position, with its distance in ``typos``."""
    positions = F.explode(F.sequence(F.lit(0), F.length(text_col))).alias("_place")
    variants = (
        F.struct(F.lit(distance).alias("typos"), edit.alias("spelling"))
        for distance, edit in edits
    )
    return (
        df.select(*passthrough_cols, F.col(text_col).alias("_text"), positions)
        .select(*passthrough_cols, F.inline(F.array(*variants)))
        .filter(F.col("spelling").isNotNull())
    )


def _exact_variant() -> Column:
    return F.when(F.col("_place") == 0, F.col("_text"))


def _edit_variant(num_removed: int, replacement: str = "") -> Column:
    prefix = F.left("_text", F.col("_place"))
    suffix_offset = F.col("_place") + num_removed
    variant = F.concat(prefix, F.lit(replacement), F.substr("_text", suffix_offset + 1))
    return F.when(suffix_offset <= F.length("_text"), variant)

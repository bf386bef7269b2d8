"""Detect and mask secrets using a single automaton for all rules.

One pass over the bytes finds the start of every rule's matches, so the scan cost is independent of
the number of rules. Only the matches themselves are rescanned, to find their end offsets. No
shuffle is required.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.llm.automaton import (
    SEPARATOR,
    build_anchored_automaton,
    build_reverse_automaton,
)
from cuadra.llm.batches import lengths_to_offsets, flatten_texts, make_text_udf

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
_SPANS_SQL_TYPE = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class SecretRule:
    """Matches ``context`` followed by a ``secret`` of at least ``min_length`` bytes.

    A rule's matches are leftmost-longest and non-overlapping. A match whose secret is too short is
    not reported but still consumes its text.
    """

    kind: str
    secret: str
    min_length: int = 1
    context: str = ""


RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        min_length=12,
        context=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule(
        "service_token", r"(gh[pousr]_|xox[abprs]-|[rs]k_live_)[A-Za-z0-9-]+", 24
    ),
    SecretRule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_length=30),
    SecretRule("url_login", r"://[\w.%-]+:[\w.%!$&*+=~-]+@"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
)


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` for each input row, including duplicates and null ids.

    A span covers the whole match and has ``kind``, ``start`` and ``end`` (exclusive; both in code
    points). Spans are ordered by start offset, then by rule. Null or empty text has no spans. Text
    is never truncated, other columns are ignored, and empty input returns no rows.
    """
    spans_udf = make_text_udf(_get_scanner(tuple(rules)).spans, _SPANS_SQL_TYPE)
    return documents.select("doc_id", spans_udf("text").alias("spans"))


def mask_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    *,
    mask: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace secrets in ``text`` with ``mask``, keeping all rows and columns.

    Overlapping spans merge into one mask. Null text and text without secrets are unchanged. If
    given, ``length_column`` is updated to the new character count of each modified text.
    """
    scanner = _get_scanner(tuple(rules))
    masked = make_text_udf(lambda texts: scanner.masked(texts, mask), "string")("text")
    updates = {"text": masked} | (
        {length_column: F.length(masked)} if length_column else {}
    )
    return documents.withColumns(
        {name: F.coalesce(value, name) for name, value in updates.items()}
    )


class SecretScanner:
    """Compiles a set of rules into automata and scans one batch of texts at a time."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self._rules = rules
        patterns = [f"(?:{rule.context})(?:{rule.secret})" for rule in rules]
        contexts = [rule.context or rf"\x{SEPARATOR:X}" for rule in rules]
        self._starts = build_reverse_automaton(patterns)
        self._ends = build_anchored_automaton(patterns + contexts)

    def spans(self, texts: pa.Array) -> pa.Array:
        """Return the secret spans of each text."""
        return pa.array(self._scan(texts), _SPANS_ARROW_TYPE)

    def masked(self, texts: pa.Array, mask: str) -> pa.Array:
        """Return each text with its spans masked, or null if it has no spans."""
        results: list[str | None] = [None] * len(texts)
        for row, spans in enumerate(self._scan(texts)):
            if spans:
                text, parts, cursor = texts[row].as_py(), [], 0
                for _, start, end in spans:
                    if start >= cursor:
                        parts += text[cursor:start], mask
                    cursor = max(cursor, end)
                results[row] = "".join([*parts, text[cursor:]])
        return pa.array(results, pa.string())

    def _scan(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        raw_bytes, offsets = flatten_texts(texts)
        joined = np.insert(raw_bytes, offsets[1:], SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        spans: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
        for kind, start, end in self._matches(joined.tobytes()):
            row = offsets.searchsorted(start, "right") - 1
            if not spans[row]:
                byte_to_char = lengths_to_offsets(
                    joined[offsets[row] : offsets[row + 1]] & 0xC0 != 0x80
                )
            spans[row].append(
                (
                    kind,
                    byte_to_char[start - offsets[row]],
                    byte_to_char[end - offsets[row]],
                )
            )
        return spans

    def _matches(self, data: bytes) -> list[tuple[str, int, int]]:
        positions, rule_masks = self._starts.accepting_positions(data[::-1])
        matches, match_ends = [], [0] * len(self._rules)
        for start, rule_mask in zip(
            (len(data) - 1 - positions[::-1]).tolist(), rule_masks[::-1]
        ):
            for rule_index, rule in enumerate(self._rules):
                if rule_mask >> rule_index & 1 and start >= match_ends[rule_index]:
                    secret_start, match_ends[rule_index] = self._extent(
                        data, start, rule_index
                    )
                    if match_ends[rule_index] - secret_start >= rule.min_length:
                        matches.append((rule.kind, start, match_ends[rule_index]))
        return matches

    def _extent(self, data: bytes, start: int, rule_index: int) -> tuple[int, int]:
        """Return the secret's start and end offsets in the rule's longest match at ``start``."""
        context_end, secret_span = start, (start, start)
        for end, pattern_mask in self._ends.matches_from(data, start):
            if pattern_mask >> rule_index & 1:
                secret_span = context_end, end
            if pattern_mask >> (len(self._rules) + rule_index) & 1:
                context_end = end
        return secret_span


@lru_cache(maxsize=4)
def _get_scanner(rules: tuple[SecretRule, ...]) -> SecretScanner:
    return SecretScanner(rules)

"""Finding and masking personal data, with built-in functions only and without a shuffle.

A regular expression proposes spans, a validator such as a checksum confirms them, and words near a
span raise or lower its score. Splitting a text at the proposals gives both their offsets and their
surroundings, so no proposal is searched for in the text again.

Patterns repeat possessively and begin only where a run begins. They then take linear time and no
stack, even on a megabyte of digits.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.functions.arrays import evaluate_once, prefix_sums

# How many characters before and after a span are read for context, and what a word there is worth.
_BEFORE, _AFTER = 40, 20
_SUPPORT, _DOUBT = 0.3, 0.2


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data. Proposals are the leftmost matches of a Java ``pattern``.

    Those that ``confirm`` accepts start from ``score``. It rises if one of the ``support`` words is
    near, and falls if one of the ``doubt`` words is. Both are patterns, matched in any case.

    ``needs`` is a simple pattern that occurs in every match, such as the ``@`` of an address. It is
    sought once for all recognizers that share it, and a text without it has no proposals.
    """

    kind: str
    pattern: str
    score: float
    support: str
    doubt: str | None = None
    confirm: Callable[[Column], Column] = lambda found: F.lit(True)
    needs: str = ""


def passes_luhn(found: Column) -> Column:
    """Whether the digits add up to a multiple of 10 once every second from the right is doubled."""
    doubled = F.transform(
        F.reverse(_extract_digits(found)), lambda digit, place: digit * (1 + place % 2)
    )
    return (
        _array_sum(F.transform(doubled, lambda n: F.when(n > 9, n - 9).otherwise(n)))
        % 10
        == 0
    )


def passes_mod_97(found: Column) -> Column:
    """The check of an IBAN: 1 remains, with the first four characters last and A to Z from 10."""

    def shift_in(rest: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (rest * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.concat(F.substr(found, F.lit(5)), F.left(found, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0), F.lit(0), shift_in
        )
        == 1
    )


def passes_mod_11(found: Column) -> Column:
    """The check of a Chilean national id: weights 2 to 7 from the right, and K for 10."""
    number = F.reverse(_extract_digits(F.substring_index(found, "-", 1)))
    weighted = _array_sum(
        F.transform(number, lambda digit, place: digit * (2 + place % 6))
    )
    expected = F.substr(
        F.lit("0123456789K"), F.pmod(-weighted, F.lit(11)) + 1, F.lit(1)
    )
    return F.upper(F.right(found, F.lit(1))) == expected


def _digit_count_between(least: int, most: int) -> Callable[[Column], Column]:
    return lambda found: F.length(F.regexp_replace(found, "[^0-9]+", "")).between(
        least, most
    )


def _has_valid_octets(found: Column) -> Column:
    return F.forall(F.split(found, r"\."), lambda part: part.try_cast("int") <= 255)


_PHONE_WORDS = (
    "phone|telephone|tel|mobile|cell|call|fax|teléfono|celular|telefon|téléphone"
)
_REFERENCE_WORDS = "order|invoice|serial|tracking|isbn|sku|part|folio|factura"
_HEX_GROUP = "[0-9A-Fa-f]{1,4}+"
_DIGIT = "[0-9]"

# The first four score so high that no doubt takes them below the usual threshold. The last three
# have no checksum and reach it only with support.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "e-?mail|contact|correo|courriel",
        "git|ssh|scp",
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.7,
        "ip|address|host|client|login",
        "version|release|section|chapter",
        _has_valid_octets,
        needs=_DIGIT,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        0.8,
        "card|visa|mastercard|amex|credit|debit|tarjeta|karte|carte",
        _REFERENCE_WORDS,
        lambda found: F.when(_digit_count_between(13, 19)(found), passes_luhn(found)),
        needs=_DIGIT,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _PHONE_WORDS,
        _REFERENCE_WORDS,
        _digit_count_between(9, 15),
        needs=_DIGIT,
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)(?!\w)",
        0.9,
        "iban|account|bank|cuenta|konto|compte",
        confirm=passes_mod_97,
        needs=_DIGIT,
    ),
    Recognizer(
        "national_id",
        r"[0-9](?<![\w.-].)[0-9]?(?:(?:\.[0-9]{3}){2}|[0-9]{6})-[0-9Kk](?![\w-])",
        0.6,
        "rut|run|cédula|carnet",
        _REFERENCE_WORDS,
        passes_mod_11,
        needs=_DIGIT,
    ),
    Recognizer(
        "ipv6",
        rf"(?<![\w:]){_HEX_GROUP}(?::{_HEX_GROUP}){{7}}(?![\w:])",
        0.6,
        "ip|ipv6|address|host|client|login",
        "fingerprint|checksum",
        needs=":[0-9A-Fa-f]",
    ),
    Recognizer(
        "social_security",
        r"[0-8](?<![\w-].)[0-9]{2}(?<!000|666)-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])",
        0.4,
        "ssn|social security",
        _REFERENCE_WORDS,
        needs=_DIGIT,
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+(.-].)(?<![0-9)] .)[0-9]{1,4}+\)?(?:[ .-][0-9]{2,8}+){1,4}+(?!\w)",
        0.3,
        _PHONE_WORDS,
        _REFERENCE_WORDS,
        _digit_count_between(9, 11),
        needs=_DIGIT,
    ),
    Recognizer(
        "birth_date",
        r"[0-9](?<![\w./-].)(?:[0-9]{3}-[01][0-9]-[0-3][0-9]|[0-9]?[./][0-3]?[0-9][./][12][0-9]{3})"
        r"(?!\w)",
        0.2,
        "born|birth|birthday|dob|nacimiento|nació|geboren|naissance",
        needs=_DIGIT,
    ),
)


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Per input row, ``doc_id`` and the ``spans`` that score ``threshold`` or more.

    A span has ``kind``, ``start``, ``end`` (excluded; both in code points) and ``score``. Spans are
    in the order of the recognizers, then of their starts, and those of different kinds may overlap.
    A proposal that is not confirmed is dropped, and no part of it is tried again.

    A null or empty text has no spans. Repeated rows and null ids are scanned like any others. Texts
    of any length are read whole, other columns are ignored, and an empty table gives no rows.
    """
    return documents.select(
        "doc_id", _detect_spans(recognizers, threshold).alias("spans")
    )


def mask_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """All rows and columns, with each span of :func:`find_personal_data` replaced by ``[KIND]``.

    Spans that overlap become one mark, of the kind that starts first. A null text stays null.
    """
    # Four bytes to a character let a part be cut out without counting from the start of the text.
    found = F.struct(
        _detect_spans(recognizers, threshold).alias("spans"),
        F.encode("text", "UTF-32").alias("wide"),
    )
    masked = evaluate_once(found, lambda own: _mask_spans(own.wide, own.spans))
    return documents.withColumn("text", F.when(F.col("text").isNotNull(), masked))


def _detect_spans(recognizers: Sequence[Recognizer], threshold: float) -> Column:
    text = F.coalesce("text", F.lit(""))
    needs = sorted({recognizer.needs for recognizer in recognizers})

    def if_possible(recognizer: Recognizer, is_met: Column) -> Column:
        possible = is_met[needs.index(recognizer.needs)]
        return F.when(possible, _confirmed(text, recognizer)).otherwise(F.array())

    confirmed = evaluate_once(
        F.array(*map(text.rlike, needs)),
        lambda is_met: F.concat(
            *(if_possible(recognizer, is_met) for recognizer in recognizers)
        ),
    )
    return F.filter(confirmed, lambda span: span.score >= threshold)


def _confirmed(text: Column, recognizer: Recognizer) -> Column:
    """The proposals of one recognizer as spans; the score is null unless they are confirmed."""

    def located(proposals: Column, gaps: Column) -> Column:
        def span(end: Column, place: Column) -> Column:
            found = proposals[place]
            score = _score_with_context(recognizer, gaps[place], gaps[place + 1])
            return F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(found)).alias("start"),
                end.alias("end"),
                F.when(recognizer.confirm(found), score).alias("score"),
            )

        steps = F.transform(
            proposals, lambda found, place: F.length(gaps[place]) + F.length(found)
        )
        return F.transform(prefix_sums(steps), span)

    def if_any(proposals: Column) -> Column:
        spans = evaluate_once(
            F.split(text, recognizer.pattern), lambda gaps: located(proposals, gaps)
        )
        return F.when(F.size(proposals) > 0, spans).otherwise(F.array())

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), if_any
    )


def _score_with_context(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    """The score between two gaps. Context so ends at the next proposal of the same kind."""
    # An underscore joins a word that the cut went through, which then matches nothing.
    cut_before = F.when(F.length(before) > _BEFORE, "_")
    cut_after = F.when(F.length(after) > _AFTER, "_")
    near = F.right(before, F.lit(_BEFORE)), F.lit(" "), F.left(after, F.lit(_AFTER))
    context = F.concat_ws("", cut_before, *near, cut_after)

    def worth(words: str | None, amount: float) -> Column:
        mentioned = context.rlike(rf"(?iU)\b(?:{words})\b") if words else F.lit(False)
        return F.when(mentioned, amount).otherwise(0.0)

    score = (
        recognizer.score
        + worth(recognizer.support, _SUPPORT)
        - worth(recognizer.doubt, _DOUBT)
    )
    return F.round(F.least(score, F.lit(1.0)), 6)


def _mask_spans(wide: Column, spans: Column) -> Column:
    """With starts and ends sorted apart, text is unmasked only from one end to the next start."""

    def part(start: Column, end: Column) -> Column:
        # The decoder drops one byte-order mark, and that must not be the text's own.
        characters = F.substr(
            wide, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
        )
        return F.decode(F.concat(F.lit(b"\0\0\xfe\xff"), characters), "UTF-32")

    def up_to_mark(end: Column, opening: Column) -> Column:
        mark = F.concat(
            part(end, opening.start), F.lit("["), F.upper(opening.kind), F.lit("]")
        )
        rest = part(end, F.octet_length(wide) / 4)
        return F.when(opening.isNull(), rest).when(end <= opening.start, mark)

    openings = F.transform(
        spans, lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"))
    )
    ends = F.array_prepend(F.sort_array(F.transform(spans, lambda span: span.end)), 0)
    return F.array_join(F.zip_with(ends, F.sort_array(openings), up_to_mark), "")


def _extract_digits(found: Column) -> Column:
    return F.regexp_extract_all(found, F.lit("[0-9]"), 0).cast("array<int>")


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, number: total + number)

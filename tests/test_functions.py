"""Tests for column functions, focusing on where they differ from Spark's built-ins."""

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cuadra.functions import columns, dates, money, text
from tests.building import table


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression on ``x`` maps inputs to expected outputs."""

    def assert_expression(expression, data_type, expected):
        df = table(spark, f"x {data_type}", [(value,) for value in expected])
        results = [row[0] for row in df.select(expression).collect()]
        assert dict(zip(expected, results, strict=True)) == expected

    return assert_expression


def test_full_name_keeps_separators_for_missing_parts(check):
    name = text.full_name(F.lit("Ana"), "x", F.lit("Paz"))
    check(name, "string", {None: "Ana  Paz", "": "Ana  Paz", "Luz": "Ana Luz Paz"})


def test_title_case_capitalizes_after_any_separator(check):
    expected = {
        "o'higgins": "O'Higgins",
        "JEFE-CAJERO": "Jefe-Cajero",
        "  ñandú - ÁREA  3b ": "  Ñandú - Área  3b ",
        "a\tb\nc_d🙂e": "A\tB\nC_D🙂E",
        "": "",
        None: None,
    }
    check(text.title_case("x"), "string", expected)


def test_substring_is_null_when_start_is_out_of_bounds(check):
    check(
        text.substring_or_null("x", -3, 2),
        "string",
        {"Rojas": "ja", "Paz": "Pa", "Yu": None, "": None},
    )
    check(text.substring_or_null("x", 3, 1), "bigint", {12345: "3", 12: None})


def test_grouped_id_pads_without_truncating(check):
    check(
        text.grouped_id("x"), "bigint", {7654321: "7,654,321", 999: "999", None: None}
    )
    padded = {7654321: "07,654,321", 5: "00,000,005", 1234567890: "1,234,567,890"}
    check(text.grouped_id("x", min_digits=8), "bigint", padded)


def test_email_validation_requires_full_match(check):
    expected = {
        "a.b@c.example": True,
        "a@b.example\n": False,
        " a@b.example": False,
        "a@b": False,
    }
    check(text.is_email("x"), "string", expected)
    check(text.email_domain("x"), "string", {"a@b@c": "b@c", "a@": "", "ab": None})


def test_round_to_integer_rounds_half_away_from_zero(check):
    check(
        money.round_to_integer("x"),
        money.MONEY,
        {"0.5": 1, "2.5": 3, "-2.5": -3, "2.49": 2, None: None},
    )


def test_pesos_places_sign_before_currency_symbol(check):
    expected = {
        "1234567": "$1,234,567",
        "-1199.5": "-$1,200",
        "-0.49": "$0",
        "2.5": "$3",
    }
    check(money.pesos("x"), money.MONEY, {**expected, None: None})
    check(
        money.pesos("x"),
        money.MONEY,
        {"9999999999999999.99": "$10,000,000,000,000,000"},
    )


def test_amount_text_supports_custom_separators(check):
    formatted = money.amount_text("x", 2, separators=".,")
    check(formatted, money.MONEY, {"1234.5": "1.234,50", "-0.25": "-0,25"})


def test_format_percent_strips_only_trailing_fractional_zeros(check):
    expected = {
        "5.50": "5.5%",
        "0.25": "0.25%",
        "10": "10%",
        "0": "0%",
        "100.05": "100.05%",
    }
    check(money.format_percent("x"), "decimal(5,2)", expected)
    check(money.format_percent("x"), "bigint", {100: "100%"})


def test_rounded_quotient_is_exact_without_double_rounding(spark):
    rng = random.Random(5)
    pairs = [(rng.randint(-(10**9), 10**9), rng.randint(-999, 999)) for _ in range(300)]
    just_below_half_a_cent = (10**14, 2 * 10**14 + 1)
    pairs += [(1, 2), (-1, 2), (1, -2), (7, 0), just_below_half_a_cent]
    df = table(
        spark, "a decimal(28,2), b bigint", [(Decimal(a) / 100, b) for a, b in pairs]
    )

    def compute_expected_quotient(cents, divisor):
        quotient = Fraction(cents, divisor)
        return Decimal(int(quotient + Fraction(1 if quotient > 0 else -1, 2))) / 100

    results = df.select(money.rounded_quotient(F.col("a"), F.col("b"), 2)).collect()
    assert [row[0] for row in results] == [
        compute_expected_quotient(a, b) if b else None for a, b in pairs
    ]


def test_add_months_preserves_month_end(check):
    expected = {
        "2023-02-28": date(2023, 3, 31),
        "2024-02-28": date(2024, 3, 28),
        "2024-01-30": date(2024, 2, 29),
        None: None,
    }
    check(dates.add_months_keep_month_end("x", 1), "date", expected)


def test_completed_years_increments_on_anniversary(check):
    expected = {"1960-12-15": 65, "1960-12-16": 64, "2026-06-01": 0, "2026-12-15": -1}
    check(dates.completed_years("x", date(2025, 12, 15)), "date", expected)


def test_in_year_includes_last_microsecond_in_non_utc_time_zone(check, configure):
    configure({"spark.sql.session.timeZone": "America/Santiago"})
    expected = {
        "2024-01-01 00:00": True,
        "2024-12-31 23:59:59.999999": True,
        "2025-01-01": False,
    }
    check(dates.in_year("x", 2024), "timestamp_ntz", expected)


def test_format_time_preserves_time_in_dst_gap(check, configure):
    configure({"spark.sql.session.timeZone": "America/Santiago"})
    check(
        dates.format_time("x"),
        "timestamp_ntz",
        {"2024-09-08 00:30:00.25": "00:30:00", None: None},
    )


def test_bands_and_decode_use_default_for_null_or_unmatched_values(check):
    check(
        columns.band_by_upper_bound("x", {20: "b", 10: "a"}, "c"),
        "int",
        {10: "a", 11: "b", None: "c"},
    )
    check(
        columns.band_by_lower_bound("x", {10: "a", 20: "b"}, "-"),
        "int",
        {9: "-", 19: "a", 20: "b"},
    )
    check(
        columns.decode("x", {1: "one"}, "other"),
        "int",
        {1: "one", 2: "other", None: "other"},
    )


def test_contains_any_is_false_for_empty_keyword_list(check):
    check(text.contains_any("x", []), "string", {"Leche": False})

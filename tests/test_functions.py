"""Tests for column expressions, checked against Python's arithmetic and string handling."""

import random
import sys
from collections import Counter
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction
from math import floor

import pytest
from pyspark.sql.functions import col

from claimlake.functions import dates, money, numbers, text
from claimlake.functions.draws import KeyedRandom
from tests.builders import NAN, table
from tests.comparison import assert_same_rows


def evaluate(spark, column_fn, data_type: str, values: list) -> list:
    df = table(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(col("x"))).collect()]


def test_whitespace_constant_matches_unicode_whitespace():
    separators = set("\x1c\x1d\x1e\x1f")
    python_whitespace = {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    }
    assert set(text.WHITESPACE) == python_whitespace - separators


def test_normalise_trims_and_lowercases_but_keeps_inner_whitespace(spark):
    values = ["paid", " PAID\t", "\xa0Day Care\r\n", "", None]
    actual = evaluate(spark, lambda x: text.normalise(x, ["paid"]), "string", values)
    assert actual == ["paid", "paid", "day care", "", None]


def test_is_blank_matches_only_empty_or_whitespace_strings(spark):
    values = [
        "",
        " \t",
        "\N{IDEOGRAPHIC SPACE}",
        " x",
        "~~",
        "\N{ZERO WIDTH SPACE}",
        None,
    ]
    assert evaluate(spark, text.is_blank, "string", values) == [True] * 3 + [
        False
    ] * 3 + [None]


def test_display_formats(spark):
    assert evaluate(spark, text.currency, "double", [1234567.5, None]) == [
        "$1,234,567.50",
        None,
    ]
    assert evaluate(spark, text.percentage, "double", [0.2564]) == ["25.6%"]
    assert evaluate(spark, text.title, "string", ["unknown_patient_id"]) == [
        "Unknown Patient Id"
    ]


def test_to_money_rounds_decimal_representation_half_away_from_zero(spark):
    values = [1.005, 2.675, -0.125, 0.004, 9e15, 1e16, NAN, float("inf")]
    expected = [Decimal(x) for x in ("1.01", "2.68", "-0.13", "0", "9e15")]
    assert evaluate(spark, money.to_money, "double", values) == [
        *expected,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("half_even", [False, True])
def test_rounded_ratio_is_exact(spark, half_even):
    randint = random.Random(3).randint
    pairs = [(randint(-999, 999), randint(-8, 8) * 25) for _ in range(300)]
    near_tie_pairs = [(10**20 + offset, 2 * 10**22) for offset in (-1, 0, 1)]
    pairs += [*near_tie_pairs, (10**25, 1)]

    def compute_expected(numerator: int, denominator: int) -> float | None:
        if denominator == 0:
            return None
        exact = Fraction(100 * numerator, denominator)
        half_up = floor(abs(exact) + Fraction(1, 2)) * (1 if exact > 0 else -1)
        return (round(exact) if half_even else half_up) / 100

    amounts = [
        (Decimal(numerator) / 100, Decimal(denominator) / 100)
        for numerator, denominator in pairs
    ]
    df = table(spark, "a decimal(28,2), b decimal(28,2)", amounts)
    actual = df.select(
        numbers.rounded_ratio("a", "b", 2, half_even=half_even)
    ).collect()
    assert [row[0] for row in actual] == [compute_expected(*pair) for pair in pairs]


def test_utc_date_ignores_session_time_zone(spark):
    expected_dates = [date(2025, 1, 1), date(1969, 12, 31)]
    timestamps = [
        datetime(d.year, d.month, d.day, 23, 59, 59, 999999, UTC)
        for d in expected_dates
    ]
    assert evaluate(spark, dates.utc_date, "timestamp", timestamps) == expected_dates


def test_age_methods_differ_just_before_a_birthday(spark):
    birth_dates = [date(1956, 1, 10), date(1956, 1, 1), date(2026, 1, 2), None]
    as_of = date(2026, 1, 1)
    by_days = evaluate(
        spark, lambda x: dates.age_by_days(x, as_of), "date", birth_dates
    )
    by_birthdays = evaluate(
        spark, lambda x: dates.age_by_birthdays(x, as_of), "date", birth_dates
    )
    assert (by_days, by_birthdays) == ([70, 70, -1, None], [69, 70, -1, None])


def test_keyed_random_samples_follow_weights_and_are_independent(spark):
    rng = KeyedRandom(7, col("id"))
    samples_df = spark.range(20_000).select(
        rng.weighted_choice("size", {"small": 3, "large": 1}), rng.integer("side", 1, 2)
    )
    expected = {
        ("small", 1): 7500,
        ("small", 2): 7500,
        ("large", 1): 2500,
        ("large", 2): 2500,
    }
    assert dict(Counter(map(tuple, samples_df.collect()))) == pytest.approx(
        expected, abs=250
    )


@pytest.mark.parametrize(
    "other", [[("a", 1.0)], [("a", 1.0), ("b", 2.001)], [("a", None)] * 2]
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows([("a", 1.0), ("b", 2.0)], other)

"""Test the money, date and comparison column expressions."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql.functions import size

from marginloom.functions import dates, money
from marginloom.functions.columns import max_by_score, map_lookup, exceeds
from marginloom.settings import Period
from tests.tables import day, create_df


def values(df, expression):
    return [row[0] for row in df.select(expression).collect()]


def test_cents_conversion_round_trips(spark):
    amounts = [Decimal(text) for text in ("0.00", "0.29", "-1.15", "9999999999.99")]
    df = create_df(
        spark, "amount decimal(12,2)", *[(amount,) for amount in amounts], (None,)
    )
    assert values(df, money.from_cents(money.to_cents("amount"))) == [*amounts, None]


def test_equal_share_rounds_half_away_from_zero(spark):
    cases = list(
        product(
            ("0.01", "0.05", "-0.05", "10.00", "9999999999.99"),
            (1, 2, 3, 10, 2 * 10**12 + 1),
        )
    )
    df = create_df(spark, "amount decimal(22,2), parts long", *cases)
    expected = [
        (Decimal(amount) / parts).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount, parts in cases
    ]
    assert values(df, money.equal_share("amount", "parts")) == expected


def test_safe_divide_returns_same_ratio_for_equivalent_fractions(spark):
    df = create_df(
        spark,
        "a decimal(12,2), b long",
        ("0.10", 1),
        ("0.30", 3),
        ("0.70", 7),
        (1, 0),
        (None, 1),
    )
    assert values(df, money.safe_divide("a", "b")) == [0.1, 0.1, 0.1, None, None]


def test_exceeds_is_strict_and_false_on_nulls(spark):
    pairs = [(0.45, 0.3), (0.4501, 0.3), (-1.0, -1.0), (None, 1.0), (0.0, 0.0)]
    df = create_df(spark, "a double, b double", *pairs)
    assert values(df, exceeds("a", "b", 1.5)) == [False, True, True, False, False]


def test_map_lookup_returns_default_for_missing_and_null_keys(spark):
    df = create_df(spark, "key string", ("a",), ("A",), (None,))
    assert values(df, map_lookup("key", {"a": 1}, 0)) == [1, 0, 0]


def test_max_by_score_orders_nulls_last_and_breaks_ties_by_lowest_key(spark):
    df = create_df(
        spark,
        "key string, score double",
        ("a", None),
        ("c", -1.0),
        ("b", -1.0),
        ("d", -2.0),
    )
    assert values(df, max_by_score("key", "score", "key")) == ["b"]
    assert values(df.where("score is null"), max_by_score("key", "score", "key")) == [
        "a"
    ]


def test_date_helpers_use_calendar_months_and_monday_week_start(spark):
    df = create_df(
        spark,
        "a date, b date",
        ("2024-01-31", "2024-02-01"),
        ("2025-01-05", "2024-12-31"),
    )
    assert values(df, dates.calendar_months_between("a", "b")) == [1, -1]
    assert values(df, dates.week_start("a")) == [day("2024-01-29"), day("2024-12-30")]
    assert values(df, size(dates.span("a", "b")).eqNullSafe(2)) == [True, False]


def test_period_start_rejects_unknown_grain():
    with pytest.raises(ValueError, match="fortnight"):
        dates.period_start("a", "fortnight")


def test_period_last_months_crosses_year_boundary():
    period = Period(day("2024-01-01"), day("2025-02-10"))
    assert [period.last_months(count).isoformat() for count in (1, 2, 3)] == [
        "2025-02-01",
        "2025-01-01",
        "2024-12-01",
    ]


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        Period(day("2024-01-02"), day("2024-01-01"))


def test_to_cents_is_exact_across_magnitudes(spark):
    expected_cents = [
        sign * (10**exponent + offset)
        for sign in (1, -1)
        for exponent in range(19)
        for offset in range(-99, 99)
    ]
    df = create_df(
        spark,
        "amount decimal(22,2)",
        *[(Decimal(cents).scaleb(-2),) for cents in expected_cents],
    )
    assert values(df, money.to_cents("amount")) == expected_cents

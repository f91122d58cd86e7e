"""Tests exact arithmetic against Python's ``fractions`` module."""

from decimal import Decimal
from fractions import Fraction
from math import floor

import pytest
from pyspark.sql import functions as F

from tillmark.functions.exact import (
    Ratio,
    margin,
    round_discount_down,
    round_discount_up,
)

FRACTION_PAIRS = [
    (numerator, denominator)
    for numerator in range(-7, 8)
    for denominator in (1, 2, 3, 6)
] + [
    (10**17 + 1, 3),
    (10**17, 3),
    (999_999_999_998, 999_999_999_999),
    (999_999_999_997, 999_999_999_998),
]


@pytest.fixture
def fractions(spark):
    return spark.createDataFrame(FRACTION_PAIRS, "top long, bottom long")


def make_ratio():
    return Ratio(F.col("top"), F.col("bottom"))


def test_sort_key_orders_fractions_beyond_double_precision(fractions):
    ordered = fractions.orderBy(make_ratio().sort_key(), F.desc("top")).collect()
    assert ordered == sorted(
        FRACTION_PAIRS, key=lambda pair: (Fraction(*pair), -pair[0])
    )


def test_rounding_and_comparison(fractions):
    results = fractions.select(
        "*", make_ratio().rounded(), make_ratio().at_most(0.5), make_ratio().below(0.5)
    )
    for numerator, denominator, rounded, at_most, below in results.collect():
        value = Fraction(numerator, denominator)
        assert rounded == floor(abs(value) + Fraction(1, 2)) * (
            -1 if numerator < 0 else 1
        )
        assert (at_most, below) == (value <= Fraction(1, 2), value < Fraction(1, 2))


def test_zero_denominator_returns_null(spark):
    undefined = Ratio(F.col("id") + 1, F.col("id"))
    row = (
        spark.range(1)
        .select(undefined.value(), undefined.rounded(), undefined.above(1))
        .first()
    )
    assert tuple(row) == (None, None, None)


@pytest.mark.parametrize(
    ("discount", "down", "up"),
    [
        ("0.15", 15, 15),
        ("0.14999999999999999999", 10, 15),
        ("0.15000000000000000001", 15, 20),
        ("0.004", 0, 5),
        ("-0.07", -10, -5),
    ],
)
def test_discount_rounds_to_five_percent_steps(spark, discount, down, up):
    value = F.lit(discount).cast("decimal(38,20)")
    assert tuple(
        spark.range(1)
        .select(round_discount_down(value), round_discount_up(value))
        .first()
    ) == (down, up)


def test_margin_preserves_twelve_decimal_places(spark):
    paid = F.lit("1").cast("decimal(38,6)")
    cost = F.lit("1e-12").cast("decimal(38,12)")
    assert spark.range(1).select(margin(paid, cost)).first()[0] == Decimal(
        "0.999999999999"
    )

"""Exact arithmetic for comparing, ranking and rounding boundary values.

In floating point ``0.15 / 0.05`` is just under 3, which would round a 15% discount down to 10%.
Metrics are therefore kept as integer fractions until output.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

Number = int | float | Decimal | Fraction

MONEY_TOTAL_TYPE = "decimal(28,6)"
COST_TOTAL_TYPE = "decimal(30,12)"
LIMIT_TYPE = "decimal(18,6)"
DISCOUNT_STEP = 5


def to_fraction(number: Number) -> Fraction:
    """Convert a number via its string form, so ``1.15`` is 23/20, not the nearest double."""
    return Fraction(str(number))


def to_wide_integer(value: Column | int) -> Column:
    """Cast to ``decimal(38,0)`` to avoid overflow in multiplication."""
    return F.lit(value).cast("decimal(38,0)")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate toward zero, returning null if the divisor is zero."""
    return F.call_function("div", dividend, F.nullifzero(F.lit(divisor)))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a truncated integer percentage of ``total``; null if ``total`` is zero."""
    return integer_divide(part * 100, total).cast("int")


def margin(paid: Column, cost: Column) -> Column:
    """Return ``paid - cost``, reducing precision first so Spark does not round to six places."""
    return (paid.cast("decimal(37,12)") - cost.cast("decimal(37,12)")).cast(
        COST_TOTAL_TYPE
    )


def round_discount_down(discount: Column) -> Column:
    """Convert a discount rate to a percentage, rounded down to a multiple of five."""
    discount_pct = F.floor(discount, 2) * 100
    return discount_pct - F.pmod(discount_pct, DISCOUNT_STEP)


def round_discount_up(discount: Column) -> Column:
    """Convert a discount rate to a percentage, rounded up to a multiple of five."""
    discount_pct = F.ceil(discount, 2) * 100
    return discount_pct + F.pmod(-discount_pct, DISCOUNT_STEP)


@dataclass(frozen=True, eq=False)
class Ratio:
    """An exact fraction represented by two integer columns.

    The denominator is never negative. Where it is zero, every derived column is null.
    """

    numerator: Column
    denominator: Column

    @classmethod
    def of(cls, value: Ratio | Column | Number) -> Ratio:
        """Convert a Python number or an integer column to a ratio."""
        if isinstance(value, Ratio):
            return value
        if isinstance(value, Column):
            return cls(value, F.lit(1))
        fraction = to_fraction(value)
        return cls(F.lit(fraction.numerator), F.lit(fraction.denominator))

    @classmethod
    def mean(cls, total: Column, count: Column, places: int = 6) -> Ratio:
        """Return ``total / count`` as a ratio, where ``places`` is the scale of ``total``."""
        return cls(
            to_wide_integer(total * 10**places), to_wide_integer(count) * 10**places
        )

    @classmethod
    def of_amounts(cls, dividend: Column, divisor: Column) -> Ratio:
        """Return the ratio of two monetary amounts, either of which may be negative."""
        scale_factor = F.when(divisor < 0, -(10**6)).otherwise(10**6)
        return cls(
            to_wide_integer(dividend * scale_factor),
            to_wide_integer(divisor * scale_factor),
        )

    def times(self, factor: Ratio | Column | Number) -> Ratio:
        other = Ratio.of(factor)
        return Ratio(
            to_wide_integer(self.numerator) * other.numerator,
            to_wide_integer(self.denominator) * other.denominator,
        )

    def over(self, divisor: Ratio) -> Ratio:
        """Divide this ratio by a non-negative ratio."""
        return self.times(Ratio(divisor.denominator, divisor.numerator))

    def value(self) -> Column:
        """Convert the ratio to a double for output."""
        return F.try_divide(
            self.numerator.cast("double"), self.denominator.cast("double")
        )

    def rounded(self) -> Column:
        """Round to the nearest integer, with ties rounded away from zero."""
        denominator = to_wide_integer(self.denominator)
        rounding_offset = F.when(self.numerator < 0, -denominator).otherwise(
            denominator
        )
        return integer_divide(
            to_wide_integer(self.numerator) * 2 + rounding_offset, denominator * 2
        )

    def rounded_down(self) -> Column:
        """Round a non-negative ratio down to six decimal places.

        The result is below a ``LIMIT_TYPE`` value if and only if the exact ratio is.
        """
        return integer_divide(
            to_wide_integer(self.numerator) * 10**6, self.denominator
        ) * Decimal("0.000001")

    def rounded_up(self) -> Column:
        """Round a non-negative ratio up to six decimal places.

        The result is at most a ``LIMIT_TYPE`` value if and only if the exact ratio is.
        """
        scaled = to_wide_integer(self.numerator) * 10**6 + self.denominator - 1
        return integer_divide(scaled, self.denominator) * Decimal("0.000001")

    def at_most(self, limit: Column | Number) -> Column:
        return self._excess(limit) <= 0

    def below(self, limit: Column | Number) -> Column:
        return self._excess(limit) < 0

    def at_least(self, limit: Column | Number) -> Column:
        return self._excess(limit) >= 0

    def above(self, limit: Column | Number) -> Column:
        return self._excess(limit) > 0

    def sort_key(self) -> Column:
        """Return a struct that sorts ratios exactly, with equal keys for equal ratios.

        It contains the integer part and the fractional part to 25 decimal places, enough to
        distinguish any two fractions with denominators of up to twelve digits.
        """
        remainder = F.try_mod(self.numerator, self.denominator).cast("decimal(13,0)")
        return F.struct(
            integer_divide(self.numerator, self.denominator).alias("whole"),
            F.try_divide(remainder, self.denominator.cast("decimal(24,0)")).alias(
                "rest"
            ),
        )

    def _excess(self, limit: Column | Number) -> Column:
        other = Ratio.of(limit)
        return (
            to_wide_integer(self.numerator) * other.denominator
            - F.nullifzero(to_wide_integer(self.denominator)) * other.numerator
        )

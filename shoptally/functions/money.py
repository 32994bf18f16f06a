"""Exact monetary arithmetic and ratios.

Sums use decimals. Ratios are reported as doubles, but threshold comparisons use the exact amounts,
so rounding cannot push a share of exactly 80 percent to the wrong side of its threshold.
"""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, signum, try_divide, when, zeroifnull

from shoptally.model.tables import MONEY


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_money(amount: Column | str) -> Column:
    return _to_column(amount).cast(MONEY.simpleString())


def money_sum(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, returning 0 for empty or all-null input."""
    return to_money(zeroifnull(F.sum(amount)))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def compare_ratio(
    numerator: Column | str, denominator: Column | str, threshold: float
) -> Column:
    """Return the sign of `numerator / denominator - threshold`, or null if `denominator` is 0.

    Uses cross-multiplication to avoid division.
    """
    fraction = Fraction(str(threshold))
    numerator = _to_column(numerator)
    denominator = _to_column(denominator)
    difference = numerator * fraction.denominator - denominator * fraction.numerator
    return when(denominator != 0, signum(difference) * signum(denominator))

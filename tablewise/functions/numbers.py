"""Exact arithmetic on money.

Means are taken on exact decimal sums and divided once, so that ties between
groups are decided exactly and do not depend on the order in which partitions
were added up (a floating-point sum would). Only the final value is given as a
double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Sum of decimal(12,2) money: Spark's own result type for sum over decimal(12,2).
MONEY_SUM = DecimalType(22, 2)
# Sum of money times a whole quantity (price * stock), with room for 24 integer digits.
VALUE_SUM = DecimalType(26, 2)
_COUNT = DecimalType(20, 0)


def exact_mean(total: Column, count: Column, total_type: DecimalType = MONEY_SUM) -> Column:
    """``total / count`` as a decimal; NULL when ``count`` is 0.

    With a ``decimal(22,2)`` total the quotient is ``decimal(38,18)``: equal
    fractions give equal decimals, so ``=``, ``max`` and ``>=`` on the result are
    exact tie tests.
    """
    return F.try_divide(total.cast(total_type), count.cast(_COUNT))


def as_double(c: Column) -> Column:
    return c.cast("double")


def format_money(x: Column) -> Column:
    """Text with comma thousands separators and exactly two decimals: ``10,000.00``.

    Rounds half away from zero first, as SQL ``FORMAT(x, 2)`` does;
    ``format_number`` alone would round half to even.
    """
    return F.format_number(F.round(x, 2), 2)


def exact_factor(factor) -> Column:
    """A decimal literal for ``factor``: ``0.8`` stays exactly 0.8, never a binary double."""
    return F.lit(Decimal(str(factor)))


def scale_money(price: Column, factor) -> Column:
    """``price * factor`` rounded half away from zero to cents, kept as money."""
    return F.round(price * exact_factor(factor), 2).cast(DecimalType(12, 2))

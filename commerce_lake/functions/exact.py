"""Exact decimal arithmetic with half-up rounding.

Money and shares are summed as decimals, so the result does not depend on
the order in which partitions are combined, and every ratio is rounded with
integer arithmetic: ``floor((2 * |n| + d) / (2 * d))`` cents.  Dividing two
decimals in Spark rounds the quotient to a fixed scale first, which would
round twice; the integer form rounds exactly once, for any group size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Six decimal places hold every stored amount exactly; 32 integer digits
# leave room for sums over any realistic number of rows.
MONEY = DecimalType(38, 6)
_UNITS = DecimalType(38, 0)
_SCALE = 10**6


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: Column | str) -> Column:
    """A number as an exact decimal (doubles convert through their shortest text).

    NaN is NULL. Infinity and amounts of more than 32 integer digits raise an error.
    """
    value = _col(c)
    infinite = F.abs(value) == F.lit(float("inf"))
    return F.when(infinite, F.raise_error(F.lit("an amount is infinite"))).when(~F.isnan(value), value.cast(MONEY))


def exact_sum(c: Column | str) -> Column:
    """Aggregate: exact decimal sum of the non-NULL values."""
    return F.sum(exact(c))


def round_half_up(c: Column | str) -> Column:
    """An exact decimal rounded half away from zero to 2 places, as a double."""
    return F.round(exact(c), 2).cast("double")


def line_total(price: Column | str, freight: Column | str) -> Column:
    """Price plus freight, summed exactly and rounded half-up to 2 places."""
    return F.round(exact(price) + exact(freight), 2).cast("double")


def _units(c: Column) -> Column:
    # An exact decimal or an integer as a whole number of millionths.
    return (c.cast(MONEY) * F.lit(_SCALE)).cast(_UNITS)


def _floor_div(a: Column, b: Column) -> Column:
    # Exact floor of a / b for non-negative whole decimals, b > 0.
    return ((a - a % b) / b).cast(_UNITS)


def half_up_ratio(num: Column | str, den: Column | str, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to 2 places, as a double.

    ``num`` and ``den`` are exact numbers (decimals or integers).  NULL when
    either is NULL or ``den`` is 0.
    """
    n, d = _units(_col(num)), _units(_col(den))
    a = F.abs(n) * F.lit(factor * 100)
    b = F.abs(d)
    cents = _floor_div(a * 2 + b, b * 2)
    sign = F.signum(n) * F.signum(d)
    value = (cents / F.lit(100)).cast("double")
    return F.when(d != 0, F.when(sign < 0, -value).otherwise(value))


def mean_half_up(c: Column | str) -> Column:
    """Aggregate: exact mean of the values that are neither NULL nor NaN, rounded half-up to 2 places."""
    return half_up_ratio(exact_sum(c), F.count(exact(c)))


def pct_half_up(part: Column | str, total: Column | str) -> Column:
    """``100 * part / total`` rounded half-up to 2 places; NULL when total is 0."""
    return half_up_ratio(part, total, 100)

"""Numeric expressions: NaN handling, truncation and exact means.

Bars mark an empty minute with ``NaN`` in every measure, and a few rows carry
nulls. Spark orders ``NaN`` above every number and treats ``NaN > x`` as
true, so every comparison or ranking goes through :func:`nan_to_null` or
:func:`is_number` first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal type for sums of prices: 20 integer digits, 18 fractional.
SUM_DECIMAL = "decimal(38,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """The value, with ``NaN`` replaced by null."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_number(c: Column | str) -> Column:
    """True when the value is neither null nor ``NaN``."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def trunc4(c: Column | str) -> Column:
    """Cut a double to four decimals toward zero.

    The product ``x * 1e4`` is taken in double arithmetic and cut to a 64-bit
    integer, so 0.57 becomes 0.5699 (its double is just below 0.57) and
    300000.0 stays 300000.0.
    """
    return (_col(c) * F.lit(1e4)).cast("long") / F.lit(1e4)


def exact_sums(c: Column | str) -> tuple[Column, Column]:
    """Aggregates: the sum of the values as two whole numbers, without rounding.

    A value is the first number times 2**-20 plus the second times 2**-80.
    Both steps only move the binary point, so they are exact for values below
    2**43 whose last binary digit is at 2**-80 or above.
    """
    scaled = _col(c) * F.lit(2.0**20)
    whole = F.floor(scaled)
    rest = F.floor((scaled - whole.cast("double")) * F.lit(2.0**60))
    return F.sum(whole.cast("decimal(20,0)")), F.sum(rest.cast("decimal(20,0)"))


def mean_of_sums(whole: Column, rest: Column, n: Column) -> Column:
    """The double nearest the mean of ``n`` values with these :func:`exact_sums`."""
    n = n.cast("decimal(18,0)")
    quotient = (whole - whole % n) / n
    remainder = ((whole % n) * F.lit(2**60).cast("decimal(19,0)")).cast("decimal(38,0)") + rest.cast("decimal(37,0)")
    fraction = (remainder.cast("decimal(34,0)") / n).cast("decimal(27,4)")
    total = (quotient.cast("decimal(19,0)") * F.lit(2**60).cast("decimal(19,0)")).cast("decimal(34,0)") + fraction
    return total.cast("double") * F.lit(2.0**-80)


def exact_mean(c: Column | str) -> Column:
    """Aggregate: the double nearest the exact mean of the non-null values.

    Summing doubles in whatever order the shuffle delivers them changes the
    last bits of the mean, and truncation to four decimals turns those bits
    into visible differences. So the sum is exact (see :func:`exact_sums`) and
    divided once.
    """
    return mean_of_sums(*exact_sums(c), F.count(_col(c)))


def try_ratio(num: Column, den: Column) -> Column:
    """``num / den``, null when ``den`` is zero or null."""
    return F.when(den != 0, num / den)

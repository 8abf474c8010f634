"""Expressions for raw bar lines: trimming, splitting and number tests.

A bar line is ``epoch,open,high,low,close,volume,turnover,price`` with no
quoting. Feeds deliver it with stray spaces, carriage returns, words in place
of numbers and full-width digits, so each field is tested against an ASCII
pattern before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every white-space character (as ``str.isspace`` defines it: ASCII blanks and
# control separators, carriage return included, and the Unicode spaces).
WHITESPACE = "".join(chr(i) for i in range(0x3001) if chr(i).isspace())

# The epoch field: ASCII digits only.
EPOCH_DIGITS = r"^[0-9]+$"

# A decimal number in ASCII: optional sign, digits with an optional point,
# and an optional exponent. Words such as nan or inf do not match.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """The text without leading and trailing white space."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def split_fields(c: Column | str) -> Column:
    """Comma-separated fields, each stripped; empty trailing fields are kept."""
    return F.transform(F.split(_col(c), ",", -1), strip_space)


def is_decimal_number(c: Column | str) -> Column:
    """True for a finite ASCII decimal number (already stripped)."""
    c = _col(c)
    parsed = c.try_cast("double")
    return (
        c.rlike(DECIMAL_NUMBER)
        & parsed.isNotNull()
        & ~F.isnan(parsed)
        & (F.abs(parsed) != F.lit(float("inf")))
    )

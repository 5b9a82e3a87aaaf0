"""Strict text-to-number conversion for report fields.

``try_cast`` alone accepts ``NaN``, ``Infinity``, surrounding blanks and a trailing ``d``.
Report fields must be plain decimals with a decimal point, so the cast is guarded: the
text may hold nothing but digits, signs, the decimal point and an exponent mark.  The
guard is a character translation rather than a regular expression because Catalyst
copies these expressions into every filter that reads the field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _only(text: Column, allowed: str) -> Column:
    return F.length(F.translate(text, allowed, "")) == 0


def parse_double(text: Column) -> Column:
    """Text as a finite double, otherwise NULL."""
    value = text.try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(_only(text, "0123456789.+-eE") & finite, value)


def parse_long(text: Column) -> Column:
    """Text as a 64-bit integer, otherwise NULL (also on overflow)."""
    return F.when(_only(text, "0123456789+-"), text.try_cast("bigint"))

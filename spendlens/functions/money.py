"""Exact money arithmetic and report formatting.

Costs arrive as doubles with six decimals. Summing doubles depends on the
order rows meet in a shuffle, which can flip a floor test at an exact
boundary, so sums are taken over whole micro-units in a ``long`` (exact,
associative and as cheap as a double sum) and turned back into a double
once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def to_micros(amount: Column) -> Column:
    """Amount in whole millionths, rounded to the nearest."""
    return F.rint(amount * F.lit(float(MICROS))).cast("long")


def from_micros(micros: Column) -> Column:
    """Micro-units back to a double amount."""
    return micros / F.lit(float(MICROS))


def sum_micros(amount: Column) -> Column:
    """Exact sum of an amount column, in micro-units (NULL for no values)."""
    return F.sum(to_micros(amount))


def micros_to_cents_half_up(micros: Column) -> Column:
    """Round micro-units to whole cents, halves away from zero (exact)."""
    magnitude = F.abs(micros) + F.lit(5000)
    whole = ((magnitude - F.pmod(magnitude, F.lit(10000))) / F.lit(10000)).cast("long")
    return F.when(micros < 0, -whole).otherwise(whole)


def format_pattern(amount: Column, pattern: str) -> Column:
    """``format_number`` with a decimal-format pattern (no grouping commas)."""
    return F.call_function("format_number", amount, F.lit(pattern))


def plain_amount(amount: Column) -> Column:
    """Plain decimal text with one to six decimals: 110.01, 100.0."""
    return format_pattern(amount, "0.0#####")


def digest_amount(amount: Column) -> Column:
    """Digest amount text: below 0.01 prints ``<0.01``, above 100 no decimals,
    otherwise two. Rounding is on the double's exact binary value with ties
    to even, as Python's format does; NULL stays NULL."""
    return (
        F.when(amount.isNull(), F.lit(None).cast("string"))
        .when(amount < 0.01, F.lit("<0.01"))
        .when(amount > 100, format_pattern(amount, "0"))
        .otherwise(format_pattern(amount, "0.00"))
    )

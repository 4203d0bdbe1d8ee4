"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NaN means missing: turn it into SQL NULL so aggregates skip it."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def round_half_even(c: Column | str, places: int) -> Column:
    """Round a double half to even at ``places`` decimals, as NumPy's ``round`` does.

    Scales, rounds to the nearest integer with ties to even, and scales back;
    Spark's ``bround`` works on the decimal expansion and disagrees with that
    on many half-way doubles.
    """
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10**places)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale)


def cents_half_up(c: Column | str) -> Column:
    """Round a decimal to cents, ties away from zero, as money is entered."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, 2)

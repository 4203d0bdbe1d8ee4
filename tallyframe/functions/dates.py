"""Date helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.text import ascii_digits, strip_edges

_YMD = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a date."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trunc(c, "month")


def parse_ymd(c: Column | str) -> Column:
    """Year-month-day text with hyphens and optional padding to a DATE; null unless a real day.

    Edges are stripped and Unicode digits read as ASCII. Year 0 is rejected.
    """
    c = F.col(c) if isinstance(c, str) else c
    t = ascii_digits(strip_edges(c))
    return F.when(
        t.rlike(_YMD) & (F.substring(t, 1, 4) != F.lit("0000")),
        F.try_to_date(t, "yyyy-M-d"),
    )

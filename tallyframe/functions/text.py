"""Text cleanup and parsing of typed-in numbers."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip sees it: Unicode White_Space plus the
# four information separators U+001C..U+001F.
_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"

# Every Unicode decimal digit (category Nd) and its ASCII value, built from
# the Unicode database so that '３' or '٣' read as 3.
_ND = [chr(cp) for cp in range(0x110000) if unicodedata.category(chr(cp)) == "Nd"]
_ND_FROM = "".join(ch for ch in _ND if not ("0" <= ch <= "9"))
_ND_TO = "".join(str(unicodedata.digit(ch)) for ch in _ND if not ("0" <= ch <= "9"))

_WHOLE = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_LONG_MIN = -(2**63)
_LONG_MAX = 2**63 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces and tabs included."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def ascii_digits(c: Column | str) -> Column:
    """Replace every Unicode decimal digit by its ASCII digit."""
    return F.translate(_col(c), _ND_FROM, _ND_TO)


def normalized_number_text(c: Column | str) -> Column:
    """Typed number text with edges stripped and digits in ASCII; null reads as empty."""
    return ascii_digits(strip_edges(F.coalesce(_col(c), F.lit(""))))


def is_whole_number(t: Column) -> Column:
    """True if normalized text is an optionally signed run of decimal digits."""
    return F.coalesce(t.rlike(_WHOLE), F.lit(False))


def whole_number_decimal(t: Column) -> Column:
    """Exact value of whole-number text as DECIMAL(38,0); null beyond 38 digits or if not a number."""
    sign = F.when(t.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.regexp_replace(t, r"^[+-]", ""), r"^0+(?=[0-9])", "")
    return F.when(
        is_whole_number(t) & (F.length(digits) <= 38),
        F.concat(sign, digits).try_cast("decimal(38,0)"),
    )


def whole_number_status(t: Column) -> Column:
    """'ok', 'out_of_range' (beyond 64 bits) or 'not_a_number' for normalized text."""
    value = whole_number_decimal(t)
    return (
        F.when(~is_whole_number(t), F.lit("not_a_number"))
        .when(value.isNull() | ~value.between(_LONG_MIN, _LONG_MAX), F.lit("out_of_range"))
        .otherwise(F.lit("ok"))
    )


def whole_number_long(t: Column) -> Column:
    """Whole-number text as BIGINT, null when it is not one or does not fit."""
    value = whole_number_decimal(t)
    return F.when(value.between(_LONG_MIN, _LONG_MAX), value.cast("bigint"))


def parse_amount(c: Column | str) -> Column:
    """Money text to DECIMAL(18,2): a finite decimal number, exponent allowed, rounded half up to cents.

    Null for anything else: comma decimals, currency signs, words, nan and inf,
    or values too large for the ledger's type.
    """
    t = normalized_number_text(c)
    # The cast parses the exact text and rounds half up to the target scale.
    cents = F.when(t.rlike(_DECIMAL), t.try_cast("decimal(38,2)"))
    return cents.try_cast("decimal(18,2)")


def money_text(c: Column | str) -> Column:
    """Display form of an amount: '$' and two decimals, no separators, '$-5.00' when negative."""
    c = _col(c)
    return F.concat(F.lit("$"), c.cast("decimal(18,2)").cast("string"))

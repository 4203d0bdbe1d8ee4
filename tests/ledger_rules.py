"""Plain-Python statement of the entry and request rules, row by row, for brute-force comparison."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

CATEGORIES = ["Food", "Transport", "Books", "Entertainment", "Clothing", "Health", "Utilities", "Other"]
DECIMAL_TEXT = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
WHOLE_TEXT = re.compile(r"[+-]?[0-9]+")


def ascii_digits(s: str) -> str:
    return "".join(str(unicodedata.digit(c)) if unicodedata.category(c) == "Nd" else c for c in s)


def norm(s) -> str:
    return ascii_digits((s or "").strip())


def whole(s):
    t = norm(s)
    return int(t) if WHOLE_TEXT.fullmatch(t) else None


def amount(s):
    t = norm(s)
    if not DECIMAL_TEXT.fullmatch(t):
        return None
    try:
        d = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** 16 else None


def ymd(s, submitted_at):
    t = (s or "").strip()
    if t == "":
        return submitted_at.date()
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", ascii_digits(t))
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def category(s):
    n = whole(s)
    return CATEGORIES[n - 1] if n is not None and 1 <= n <= len(CATEGORIES) else None


def check_entry(row):
    """(reason, category, description, amount, date) for one submitted entry."""
    cat = category(row["category_no"])
    amt = amount(row["amount"])
    day = ymd(row["date"], row["submitted_at"])
    if cat is None:
        return ("category", None, None, None, None)
    if amt is None or amt <= 0:
        return ("amount", None, None, None, None)
    if day is None:
        return ("date", None, None, None, None)
    desc = (row["description"] or "").strip() or "N/A"
    return (None, cat, desc, amt, day)


def request_id(s):
    """The ledger id a delete request names, or None."""
    n = whole(s)
    return n if n is not None and -(2**63) <= n < 2**63 else None

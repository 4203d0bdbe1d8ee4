"""Column expressions shared by the operators: rounding, text cleanup, parsing and dates."""

from tallyframe.functions.numeric import nan_to_null, round_half_even, cents_half_up
from tallyframe.functions.text import (
    strip_edges,
    ascii_digits,
    is_whole_number,
    whole_number_decimal,
    parse_amount,
    money_text,
)
from tallyframe.functions.dates import month_start, parse_ymd

__all__ = [
    "nan_to_null",
    "round_half_even",
    "cents_half_up",
    "strip_edges",
    "ascii_digits",
    "is_whole_number",
    "whole_number_decimal",
    "parse_amount",
    "money_text",
    "month_start",
    "parse_ymd",
]

"""Column-level helpers shared by all operators: rounding, money sums, text and time parsing."""

from orderlens.functions.numeric import (
    exact_mean,
    exact_sum,
    round_half_away,
    round_half_even,
)
from orderlens.functions.text import MISSING_TOKENS, WHITESPACE, null_missing_tokens, strip_whitespace
from orderlens.functions.timeparse import parse_timestamp

__all__ = [
    "MISSING_TOKENS",
    "WHITESPACE",
    "exact_mean",
    "exact_sum",
    "null_missing_tokens",
    "parse_timestamp",
    "round_half_away",
    "round_half_even",
    "strip_whitespace",
]

"""Column expressions used across operators."""

from tablelens.functions.dates import parse_datetime
from tablelens.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    PLAIN_AMOUNT_PATTERN,
    as_double,
    nan_to_null,
    parse_plain_number,
    round_half_up,
    safe_pct,
)
from tablelens.functions.text import null_tokens, standardize, trim_unicode

__all__ = [
    "DECIMAL_PATTERN", "INTEGER_PATTERN", "PLAIN_AMOUNT_PATTERN", "as_double", "nan_to_null",
    "null_tokens", "parse_datetime", "parse_plain_number", "round_half_up", "safe_pct",
    "standardize", "trim_unicode",
]

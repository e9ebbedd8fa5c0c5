"""Text clean-up expressions: Unicode trimming and missing-value tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelens.config import MISSING_TOKENS

# Characters that count as white space when trimming text: the set that
# Python's str.isspace accepts (ASCII controls, space, NEL, no-break space,
# the Unicode space separators, line and paragraph separators).
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# The same characters as a set for Spark's trim, which strips them from both
# ends without a regular expression.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _starts_visibly(text: Column) -> Column:
    """Whether text starts with a visible ASCII character; comparing bytes costs less than a pattern."""
    return (text >= "!") & (text < "\x7f")


def trim_unicode(col: Column | str) -> Column:
    """Strip leading and trailing Unicode white space, keeping inner blanks. Text with visible ASCII
    characters at both ends has none and is left alone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(_starts_visibly(c) & _starts_visibly(F.substring(c, -1, 1)), c).otherwise(F.trim(c, F.lit(WHITESPACE_CHARS)))


def null_tokens(col: Column | str, tokens=MISSING_TOKENS) -> Column:
    """Null out values equal to a missing-value token (exact, case-sensitive)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def standardize(col: Column | str) -> Column:
    """Trim, then turn missing tokens into null. Case is kept."""
    return null_tokens(trim_unicode(col))

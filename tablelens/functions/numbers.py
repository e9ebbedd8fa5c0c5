"""Numeric expressions: rounding, NaN handling and plain-number recognition."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType, NumericType

# A plain decimal number: optional sign, digits with an optional fraction (or
# a bare fraction), and an optional exponent. No separators, currency or words.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# The same without an exponent, for amounts written by hand.
PLAIN_AMOUNT_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
# An optionally signed whole number.
INTEGER_PATTERN = r"^[+-]?\d+$"


def round_half_up(col: Column, digits: int) -> Column:
    """Round half away from zero to a number of decimal places."""
    return F.round(col, digits)


def is_fractional_type(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def nan_to_null(col: Column | str, dtype: DataType | None = None) -> Column:
    """Treat NaN as missing in a floating column; other types pass through."""
    c = F.col(col) if isinstance(col, str) else col
    if dtype is not None and not is_fractional_type(dtype):
        return c
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def as_double(col: Column | str, dtype: DataType) -> Column:
    """A numeric column as double with NaN made null."""
    c = F.col(col) if isinstance(col, str) else col
    if is_fractional_type(dtype):
        return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("double"))
    if isinstance(dtype, DecimalType):
        return c.cast("double")
    return c.cast("double")


def parse_plain_number(col: Column | str, pattern: str = DECIMAL_PATTERN) -> Column:
    """A text value as double when it is a plain decimal number, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(pattern), c.try_cast("double"))


def safe_pct(part: Column, whole: Column, digits: int = 2) -> Column:
    """100 * part / whole rounded, or 0 when the whole is 0."""
    return F.when(whole == 0, F.lit(0.0)).otherwise(
        round_half_up(F.lit(100.0) * part / whole, digits))


def float_text(col: Column | str) -> Column:
    """A double as the shortest decimal text that reads back to the same
    value, written in positional form between 1e-4 and 1e16 (``4.0``,
    ``10000000.0``) and as ``1e+16`` / ``1.5e-05`` outside that range."""
    c = F.col(col) if isinstance(col, str) else col
    s = c.cast("string")
    mag = F.abs(c)
    # Positional digits from the exact decimal of the shortest text.
    plain = F.regexp_replace(F.regexp_replace(c.cast("decimal(38,20)").cast("string"), "0+$", ""), r"\.$", ".0")
    mantissa = F.regexp_replace(F.regexp_extract(s, r"^(-?[0-9.]+)E", 1), r"\.0$", "")
    exponent = F.regexp_extract(s, r"E(-?[0-9]+)$", 1).cast("int")
    scientific = F.format_string("%se%s%02d", mantissa, F.when(exponent < 0, "-").otherwise("+"), F.abs(exponent))
    return (F.when(c.isNull() | F.isnan(c) | ~s.contains("E"), s)
            .when((mag >= 1e-4) & (mag < 1e16), plain)
            .otherwise(scientific))

"""DuckDB expressions for the reference SQL that states what some jobs
return. The SQL constants live beside each job; these helpers spell out
the shared rules (trimming, missing tokens, plain numbers) once."""

from __future__ import annotations

from tablelens.config import MISSING_TOKENS
from tablelens.functions.text import WHITESPACE_CLASS

TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def std(col: str) -> str:
    """Trimmed text with missing tokens as NULL."""
    trimmed = f"regexp_replace({col}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"
    return f"(CASE WHEN {trimmed} IN ({TOKENS_SQL}) THEN NULL ELSE {trimmed} END)"


def num(col: str, floating: bool) -> str:
    """A numeric column as DOUBLE with NaN as NULL."""
    if floating:
        return f"(CASE WHEN isnan({col}) THEN NULL ELSE CAST({col} AS DOUBLE) END)"
    return f"CAST({col} AS DOUBLE)"


def missing_expr(c: str, t: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if t == "d" else f"({c} IS NULL)"

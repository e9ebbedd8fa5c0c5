"""Missing-value audit, cleaning report and temporal profile on a small
made-up frame that exercises every action."""

from __future__ import annotations

import pytest

from helpers import frame
from tablelens.operators import clean as C
from tablelens.operators import profile as P

# made-up rows: a numeric text column with a gap, a date text column with
# junk, a category column with a token, a complete id and an empty column
ROWS = [
    ("1", "2024-01-01", "x", "A1", None),
    ("2", "2024-01-02", "y", "A2", None),
    ("", "TBD", "x", "A3", None),
    ("4", "2024-01-04", "NA", "A4", None),
    ("5", "2024-01-05", "x", "A5", None),
    ("6", "2024-01-06", "y", "A6", None),
]
SCHEMA = "amount string, order_date string, kind string, ref string, empty string"


@pytest.fixture(scope="module")
def result(spark):
    return C.clean_table(frame(spark, ROWS, SCHEMA))


def test_missing_audit_actions(result):
    got = {r.column_name: (r.missing_count, r.missing_pct, r.action, r.fill_value, r.warning)
           for r in C.missing_audit(result).collect()}
    assert got == {
        "amount": (1, 16.67, "median", "4.0", False),
        "order_date": (1, 16.67, "preserved", None, False),
        "kind": (1, 16.67, "mode", "x", False),
        "ref": (0, 0.0, "none", None, False),
        "empty": (6, 100.0, "mode", "Unknown", True),
    }


def test_cleaning_report(result):
    r = C.cleaning_report(result).first()
    assert (r.rows_before, r.rows_after, r.duplicates_removed) == (6, 6, 0)
    assert r.numeric_converted == ["amount"] and r.datetime_converted == ["order_date"]
    assert r.missing_handled == 9 and r.warnings == ["empty"]


def test_temporal_profile_of_date_text(spark):
    df = frame(spark, [(" 2024-01-01 ",), ("1/2/2024",), ("31/02/2024",), (None,), ("NA",)], "order_date string")
    r = P.temporal_profile(df).first()
    assert (r.kind, r.non_null, r.parsed, r.parse_pct, r.is_temporal) == ("text", 4, 2, 50.0, False)

"""Building small frames with a row position, and comparing rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession


def frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A frame of ``rows`` with ``_row`` set to each row's index."""
    return spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], f"{schema}, _row bigint")


# A small made-up sales extract with the usual dirt: a repeated row, padded
# text, missing tokens, one extreme amount and a lower-case region.
SALES_SAMPLE = [
    ("TX1001", "2024-01-01", "North", "Electronics", " 1500.50 ", "10", "4.5"),
    ("TX1002", "2024-01-02", "South", "Apparel", "250.00", "5", "4.0"),
    ("TX1003", "2024-01-03", " East ", "Electronics", "3200.00", "20", "4.8"),
    ("TX1004", "2024-01-04", "West", "Home & Kitchen", "NA", "3", "3.5"),
    ("TX1005", "2024-01-05", "North", "Apparel", "450.75", "8", "4.2"),
    ("TX1002", "2024-01-02", "South", "Apparel", "250.00", "5", "4.0"),
    ("TX1006", "2024-01-06", "South", "Electronics", "120000.00", "1", "5.0"),
    ("TX1007", "2024-01-07", "East", "Home & Kitchen", "180.20", "2", "N/A"),
    ("TX1008", "2024-01-08", "West", "Electronics", "890.00", "6", "4.1"),
    ("TX1009", "2024-01-09", " north ", "Apparel", "310.00", "4", "3.9"),
    ("TX1010", "2024-01-10", "South", "Electronics", "2100.00", "12", "4.6"),
    ("TX1011", "2024-01-11", "East", "Apparel", "150.00", "3", "4.0"),
    ("TX1012", "2024-01-12", "West", "Home & Kitchen", "540.00", "7", "4.3"),
]
SALES_SCHEMA = ("TransactionID string, Date string, Region string, Category string, SalesAmount string, "
                "UnitsSold string, CustomerRating string")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_match(spark_rows, duck_rows) -> tuple[bool, str]:
    """Order-insensitive comparison with a small tolerance for doubles."""
    left = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=repr)
    right = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=repr)
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for a, b in zip(left, right):
        if not _close(a, b):
            return False, f"first difference:\n spark {a}\n sql   {b}"
    return True, ""

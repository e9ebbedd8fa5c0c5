"""Profiles on small built frames with nulls, NaN and repeated rows."""

from __future__ import annotations

import datetime as dt
import math

from helpers import frame
from tablelens.operators import profile as P


def test_missing_profile_counts_nan_and_null(spark):
    df = frame(spark, [(1.0, "a"), (math.nan, None), (None, "NA")], "x double, s string")
    got = {r.column_name: (r.missing_count, r.missing_pct) for r in P.missing_profile(df).collect()}
    assert got == {"x": (2, 66.67), "s": (1, 33.33)}


def test_missing_profile_of_empty_table_is_zero_percent(spark):
    df = frame(spark, [], "x double")
    assert [(r.missing_count, r.missing_pct) for r in P.missing_profile(df).collect()] == [(0, 0.0)]


def test_distinct_counts_exclude_nan_and_keep_text_exact(spark):
    df = frame(spark, [(0.0, "A"), (-0.0, "a"), (math.nan, "a "), (None, None), (2.0, "A")],
               "x double, s string")
    got = {r.column_name: r.distinct_count for r in P.distinct_counts(df).collect()}
    assert got == {"x": 2, "s": 3}


def test_duplicate_count_treats_nulls_and_nan_as_equal(spark):
    rows = [(1, None, math.nan), (1, None, math.nan), (2, "x", 1.0), (2, "x", 1.0), (2, "x", 1.0), (3, "y", 0.0)]
    df = frame(spark, rows, "a bigint, b string, c double")
    r = P.duplicate_count(df).first()
    assert (r.rows, r.duplicate_rows) == (6, 3)


def test_classify_columns_rules(spark):
    rows = [(i, i % 2, float(i % 2), "2024-01-0%d" % (i % 9 + 1), f"cat{i % 3}", None, f"u{i}")
            for i in range(20)]
    df = frame(spark, rows, "order_id bigint, flag bigint, ratio double, sale_date string, kind string, "
                            "empty string, label string")
    got = {r.column_name: r.inferred_class for r in P.classify_columns(df, "Sales & Retail").collect()}
    assert got == {"order_id": "identifier", "flag": "boolean", "ratio": "numerical", "sale_date": "datetime",
                   "kind": "categorical", "empty": "boolean", "label": "categorical"}


def test_identifier_needs_near_unique_values(spark):
    rows = [(i % 5,) for i in range(20)]
    df = frame(spark, rows, "customer_id bigint")
    assert P.classify_columns(df).first().inferred_class == "numerical"


def test_sample_values_first_five_non_null_in_row_order(spark):
    rows = [(None, 1.5, dt.datetime(2024, 1, 1, 0, 0)), (" b ", 4.0, None), ("c", None, None),
            ("b", 2.0, dt.datetime(2024, 1, 2, 3, 4, 5, 600000))]
    df = frame(spark, rows, "s string, x double, t timestamp_ntz")
    got = {r.column_name: r.samples for r in P.sample_values(df).collect()}
    assert got == {"s": [" b ", "c", "b"], "x": ["1.5", "4.0", "2.0"],
                   "t": ["2024-01-01 00:00:00", "2024-01-02 03:04:05.6"]}


def test_column_roles_force_grouping_by_keyword(spark):
    rows = [(f"dept{i}", i) for i in range(60)]
    df = frame(spark, rows, "department string, score bigint")
    got = {r.column_name: (r.role, r.can_group) for r in P.column_roles(df, "Healthcare").collect()}
    assert got["department"] == ("grouping", True)
    assert got["score"] == ("measurement", False)


def test_preview_rows_keeps_table_order(spark):
    df = frame(spark, [(i,) for i in range(40)], "v bigint")
    got = [r.source_row for r in P.preview_rows(df, 25).collect()]
    assert got == list(range(25))


def test_quick_cardinality_is_close_and_exact_when_small(spark, sf001):
    from tablelens.sources import read_table

    df = read_table(spark, sf001, "ledger_entries")
    approx = {r.column_name: r.distinct_estimate for r in P.approx_cardinality_profile(df).collect()}
    exact = {r.column_name: r.distinct_count for r in P.distinct_counts(df).collect()}
    for c, e in exact.items():
        if e <= 100:
            assert approx[c] == e, c
        assert abs(approx[c] - e) <= 0.05 * e, c


def test_quick_quartiles_are_within_one_percent_of_rank(spark, sf001):
    from pyspark.sql import functions as F

    from tablelens.operators.stats import approx_quantile_profile
    from tablelens.sources import read_table

    cols = ["units_sold", "unit_price", "discount_pct", "customer_rating"]
    df = read_table(spark, sf001, "sales_txn")
    for r in approx_quantile_profile(df, cols).collect():
        v = F.when(F.isnan(F.col(r.column_name).cast("double")), None).otherwise(F.col(r.column_name).cast("double"))
        vals = sorted(x[0] for x in df.select(v.alias("v")).where("v is not null").collect())
        n = len(vals)
        assert r["count"] == n
        for p, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            positions = [i + 1 for i, x in enumerate(vals) if x == got]
            assert positions, (r.column_name, p)
            slack = max(1, 0.01 * n)
            assert any(abs(pos - p * n) <= slack for pos in positions), (r.column_name, p, got)


def test_identifier_rules_at_their_boundaries(spark):
    # 12 rows: a small table needs u >= n - 2; 'sku' is an id name for sales
    rows = [(f"k{i % 10}", f"s{i}", "yes" if i % 2 else "No", f"t{i % 10}") for i in range(12)]
    df = frame(spark, rows, "record_key string, sku string, active string, label string")
    sales = {r.column_name: r.inferred_class for r in P.classify_columns(df, "Sales & Retail").collect()}
    assert sales == {"record_key": "identifier", "sku": "identifier", "active": "boolean",
                     "label": "categorical"}
    plain = {r.column_name: r.inferred_class for r in P.classify_columns(df).collect()}
    assert plain["sku"] == "categorical"
    fewer = frame(spark, [(f"k{i % 8}",) for i in range(12)], "record_key string")
    assert P.classify_columns(fewer).first().inferred_class == "categorical"

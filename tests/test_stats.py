"""Statistics and findings on the worked sales example and small frames."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import SALES_SAMPLE, SALES_SCHEMA, frame
from tablelens.operators import anomalies as N
from tablelens.operators import clean as C
from tablelens.operators import findings as FND
from tablelens.operators import stats as A


@pytest.fixture(scope="module")
def cleaned(spark):
    return C.clean_table(frame(spark, SALES_SAMPLE, SALES_SCHEMA)).cleaned


def test_group_extremes(cleaned):
    r = A.group_extremes(cleaned, "Region", "SalesAmount").first()
    assert (r.top_group, r.top_mean, r.bottom_group, r.bottom_mean) == ("South", 40783.33, "north", 310.0)


def test_correlation_of_amount_and_rating(cleaned):
    m = {(r.col_a, r.col_b): r.r for r in
         A.correlation_matrix(cleaned, ["SalesAmount", "UnitsSold", "CustomerRating"]).collect()}
    assert m[("SalesAmount", "CustomerRating")] == 0.5807 == m[("CustomerRating", "SalesAmount")]
    assert m[("UnitsSold", "UnitsSold")] == 1.0


def test_trend_and_steps(cleaned):
    t = A.trend_summary(cleaned, "Date", "SalesAmount").first()
    assert (t.change_pct, t.direction) == (-64.01, "Decreasing")
    s = A.step_changes(cleaned, "Date", "SalesAmount").first()
    assert (s.rise_pct, s.fall_pct) == (26522.3, -99.85)


def test_outlier_scores(cleaned):
    iqr = {(r.column_name, r.value): r.score for r in N.iqr_outliers(cleaned, ["SalesAmount", "UnitsSold"]).collect()}
    assert iqr == {("SalesAmount", 120000.0): 88.14, ("UnitsSold", 20.0): 2.64}
    z = [(r.column_name, r.score) for r in N.zscore_outliers(cleaned, ["SalesAmount"]).collect()]
    assert z == [("SalesAmount", 3.17)]


def test_constant_column_has_null_correlation_and_an_issue(spark):
    df = frame(spark, [(100, 1), (100, 2), (100, 3), (100, 5)], "ConstantCol bigint, Varying bigint")
    m = {(r.col_a, r.col_b): r.r for r in A.correlation_matrix(df, ["ConstantCol", "Varying"]).collect()}
    assert m[("ConstantCol", "Varying")] is None
    issues = N.constant_column_issues(df, ["ConstantCol", "Varying"]).collect()
    assert [(r.column_name, r.value) for r in issues] == [("ConstantCol", 100.0)]


def test_category_frequencies_count_null_and_break_ties_by_value(spark):
    rows = [("b",), ("a",), (None,), ("b",), ("a",), (None,), ("c",)]
    df = frame(spark, rows, "s string")
    got = [(r["rank"], r.value, r["count"], r.pct) for r in A.category_frequencies(df, ["s"]).orderBy("rank").collect()]
    assert got == [(1, "a", 2, 28.57), (2, "b", 2, 28.57), (3, None, 2, 28.57), (4, "c", 1, 14.29)]


def test_rare_categories_need_more_than_two_values(spark):
    rows = [("x",)] * 30 + [("y",)] * 1
    df = frame(spark, rows, "s string")
    assert A.rare_categories(df, ["s"]).count() == 0
    df3 = frame(spark, rows + [("z",)], "s string")
    assert [(r.value, r["count"]) for r in A.rare_categories(df3, ["s"]).orderBy("rank").collect()] == \
        [("y", 1), ("z", 1)]


def test_findings_rank_and_ids(cleaned):
    trend = A.trend_summary(cleaned, "Date", "SalesAmount")
    ext = A.group_extremes(cleaned, "Region", "SalesAmount")
    ranked = FND.rank_findings([FND.trend_findings(trend, "Date", "SalesAmount"),
                                FND.outperformer_findings(ext, "Region", "SalesAmount"),
                                FND.disparity_findings(ext, "Region", "SalesAmount")], "Sales & Retail").collect()
    ids = {r.finding_id: r.priority for r in ranked}
    assert ids == {"FND_TRN_001": 180, "FND_CMP_002": 220, "FND_DSP_003": 220}
    assert [r.finding_id for r in ranked] == ["FND_CMP_002", "FND_DSP_003", "FND_TRN_001"]
    assert ranked[2].description.count("-64.01") == 1


def test_anomaly_summary_caps_and_totals(spark):
    rows = [(float(v),) for v in [1, 2, 2, 3, 3, 3, 4, 4, 5] * 5 + [100, 200, -100]]
    df = frame(spark, rows, "x double")
    got = {(r.method, r.column_name): (r.capped_count, r.total_count)
           for r in N.anomaly_summary(df, ["x"], limit=2).collect()}
    assert got[("iqr", "x")] == (2, 3)
    assert got[(None, None)][1] == got[("iqr", None)][1] + got[("zscore", None)][1]


def test_one_pass_items_equal_the_per_method_items(spark, sf001):
    from tablelens.operators.profile import numeric_statistics
    from tablelens.sources import read_table

    cols = ["units_sold", "unit_price", "discount_pct", "customer_rating"]
    df = read_table(spark, sf001, "sales_txn")
    stats = numeric_statistics(df, cols)
    fields = ["method", "column_name", "source_row", "value", "score", "anomaly_type", "hit_order", "severity"]
    two = sorted(tuple(r) for r in N.anomaly_items(df, cols).select(*fields).collect())
    one = sorted(tuple(r) for r in N.anomaly_items(df, cols, stats=stats).select(*fields).collect())
    assert one == two and len(one) > 0

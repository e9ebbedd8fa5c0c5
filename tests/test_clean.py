"""Cleaning steps on small built frames, and the worked sales example."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from helpers import SALES_SAMPLE, SALES_SCHEMA, frame
from tablelens.operators import clean as C


def test_standardize_text_is_idempotent(spark):
    df = frame(spark, [(" a ", 1), ("NA", 2), ("\tB", 3), (None, 4)], "s string, n bigint")
    once = C.standardize_text(df)
    twice = C.standardize_text(once)
    assert once.collect() == twice.collect()
    assert [r.s for r in once.orderBy("_row").collect()] == ["a", None, "B", None]


def test_conversion_needs_strictly_more_than_eighty_percent(spark):
    # five values, four numbers: exactly 80% does not convert
    rows = [("1",), ("2",), ("3",), ("4",), ("x",)]
    df = frame(spark, rows, "s string")
    assert C.plan_conversions(df).targets == {}
    df2 = frame(spark, rows + [("5",)], "s string")
    assert C.plan_conversions(df2).targets == {"s": "bigint"}


def test_conversion_picks_double_and_timestamp(spark):
    rows = [("1.5", "2024-01-01"), ("2", "1/2/2024"), ("3", "2024-01-03"), ("4.25", "TBD"), ("5", "2024/1/5"),
            ("6", "5 Jan 2024")]
    df = frame(spark, rows, "amount string, day string")
    assert C.plan_conversions(df).targets == {"amount": "double", "day": "timestamp"}


def test_rates_of_raw_text_equal_those_of_trimmed_text(spark):
    rows = [(" 1", "\t2024-01-01 "), ("2.5\xa0", "NA"), (" - ", "5 Jan 2024\n"), (None, "x"), ("7", " ")]
    df = frame(spark, rows, "amount string, day string")
    rates = C.conversion_rates(df, standardize=True).collect()
    assert rates == C.conversion_rates(C.standardize_text(df)).collect()
    assert [(r.non_null, r.numeric_count, r.integer_count, r.parsed) for r in rates] == [(3, 3, 2, 0), (3, 0, 0, 2)]


def test_drop_duplicates_keeps_first_and_is_idempotent(spark):
    rows = [("a", 1.0), ("b", math.nan), ("a", 1.0), ("b", math.nan), (None, None), (None, None)]
    df = frame(spark, rows, "s string, x double")
    kept = C.drop_duplicates(df)
    assert sorted(r._row for r in kept.collect()) == [0, 1, 4]
    again = C.drop_duplicates(kept)
    assert again.count() == kept.count()


def test_median_fill_is_double_and_mode_ties_go_to_smallest(spark):
    rows = [(1, "b"), (2, "a"), (3, None), (4, "b"), (None, "a"), (None, None)]
    df = frame(spark, rows, "n bigint, s string")
    plan = C.plan_fills(df)
    assert plan.medians == {"n": 2.5}
    assert plan.modes == {"s": "a"}
    filled = C.apply_fills(df, plan)
    assert dict(filled.dtypes)["n"] == "double"
    assert sorted(r.n for r in filled.collect()) == [1.0, 2.0, 2.5, 2.5, 3.0, 4.0]


def test_all_null_text_fills_unknown_and_numbers_stay_null(spark):
    df = frame(spark, [(None, None), (None, None)], "s string, x double")
    plan = C.plan_fills(df)
    assert plan.modes == {"s": "Unknown"}
    assert plan.medians == {"x": None}
    assert [(r.s, r.x) for r in C.apply_fills(df, plan).collect()] == [("Unknown", None)] * 2


def test_flag_outlier_rows_skips_identifier_suffixes_and_flat_columns(spark):
    rows = [(i, 10.0 + (i % 3), 5.0, 1000 + i) for i in range(20)] + [(20, 500.0, 5.0, 10 ** 9)]
    df = frame(spark, rows, "n bigint, amount double, flat double, account_number bigint")
    flagged = C.flag_outlier_rows(df).where("is_outlier").collect()
    assert [(r.n, r.outlier_columns) for r in flagged] == [(20, ["amount"])]


@pytest.fixture(scope="module")
def sales(spark):
    return C.clean_table(frame(spark, SALES_SAMPLE, SALES_SCHEMA))


def test_worked_example_cleaning(sales):
    assert (sales.rows_before, sales.rows_after, sales.duplicates_removed) == (13, 12, 1)
    assert sales.conversions.targets == {"Date": "timestamp", "SalesAmount": "double", "UnitsSold": "bigint",
                                         "CustomerRating": "double"}
    assert sales.fills.medians["SalesAmount"] == 540.0
    assert sales.fills.medians["CustomerRating"] == 4.2
    assert sales.missing_handled == 2
    regions = sorted(r.Region for r in sales.cleaned.select("Region").distinct().collect())
    assert regions == ["East", "North", "South", "West", "north"]


def test_worked_example_outlier_rows(sales):
    flagged = C.flag_outlier_rows(sales.cleaned).where("is_outlier")
    assert sorted(r.TransactionID for r in flagged.collect()) == ["TX1003", "TX1006"]


def test_worked_example_quartiles(sales):
    from tablelens.operators.profile import numeric_statistics

    s = numeric_statistics(sales.cleaned, ["SalesAmount"]).first()
    assert (s.q25, s.median, s.q75) == (295.0, 540.0, 1650.375)
    assert round(s.mean, 4) == 10842.6208 and round(s.std, 4) == 34388.0852
    assert sales.cleaned.where(F.col("SalesAmount").isNull()).count() == 0

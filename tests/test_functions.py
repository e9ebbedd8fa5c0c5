"""Column expressions: trimming, tokens, plain numbers and dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tablelens.functions import DECIMAL_PATTERN, PLAIN_AMOUNT_PATTERN, parse_datetime, standardize, trim_unicode


def test_trim_unicode_strips_tabs_and_no_break_spaces(spark):
    df = spark.createDataFrame([("\t a b ",), ("　x",), (None,)], "s string")
    got = [r[0] for r in df.select(trim_unicode("s")).collect()]
    assert got == ["a b", "x", None]


def test_trim_unicode_equals_pythons_strip(spark):
    edges = ["", "a", "é", "~", " ", "\n", "\x1c", "\x85", "\xa0", "\u2003", "\x7f", "\x00", "\U0001f600"]
    values = [f"{a}{inner}{b}" for a in edges for b in edges for inner in ("", "x", "a \n b")]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    assert [r[1] for r in df.select("i", trim_unicode("s")).orderBy("i").collect()] == [v.strip() for v in values]


def test_standardize_nulls_tokens_and_keeps_case(spark):
    values = ["NA", " N/A ", "n/a", "null", "None", "NaN", "-", "--", "?", "missing", "Missing", " ", "",
              "Cardiology", " cardiology ", "NAN", "nA"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(standardize("s")).collect()]
    assert got[:13] == [None] * 13
    assert got[13:] == ["Cardiology", "cardiology", "NAN", "nA"]


def test_plain_number_patterns(spark):
    values = ["-12.50", "1e3", ".5", "5.", "+7", "1,234.56", "$12.00", "oops", "1O5.00", "#VALUE!", " 3 "]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    dec = [r[0] for r in df.select(F.col("s").rlike(DECIMAL_PATTERN)).collect()]
    plain = [r[0] for r in df.select(F.col("s").rlike(PLAIN_AMOUNT_PATTERN)).collect()]
    assert dec == [True, True, True, True, True, False, False, False, False, False, False]
    assert plain == [True, False, True, True, True, False, False, False, False, False, False]


def test_parse_datetime_formats_and_impossible_dates(spark):
    values = ["2024-03-05", "3/5/2024", "2024-03-05 10:20:30", "5 Mar 2024", "2024/03/05", "Mar 5, 2024",
              "2024-03-05T10:20:30", "31/02/2024", "00/00/0000", "TBD", "2024", None, "25/12/2023"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_datetime("s")).collect()]
    d = dt.datetime
    assert got == [d(2024, 3, 5), d(2024, 3, 5), d(2024, 3, 5, 10, 20, 30), d(2024, 3, 5), d(2024, 3, 5),
                   d(2024, 3, 5), d(2024, 3, 5, 10, 20, 30), None, None, None, None, None, d(2023, 12, 25)]


def test_float_text_matches_shortest_round_trip_text(spark):
    from tablelens.functions.numbers import float_text

    values = [4.0, 0.1, 5017.705, 1e7, 12345678.25, 1e16, 1.5e-5, 0.00025, -2.5e20, 123.456, 0.0, -0.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(float_text("x")).collect()]
    assert got == [repr(v) for v in values]


def test_dates_with_a_month_name_are_told_from_other_text(spark):
    values = ["Mar 5, 2024", "TX0000000001", "May", "New York", "MAR-5, 2024", "", "ß", "Dec 31, 2023 10:20"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = [r[0] for r in df.orderBy("i").select(parse_datetime("s")).collect()]
    assert got == [dt.datetime(2024, 3, 5), *[None] * 6, dt.datetime(2023, 12, 31, 10, 20)]

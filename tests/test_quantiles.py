"""Exact quantiles: equal to Spark's percentile, whatever the values and keys look like."""

from __future__ import annotations

import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablelens.operators.anomalies import anomaly_items
from tablelens.operators.profile import numeric_statistics
from tablelens.operators.quantiles import SHARES, _slice_of, exact_quantiles

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


def _reference(df):
    arr = F.array(*[F.lit(p) for p in PROBS])
    return {r.k: r.p for r in df.where("v is not null").groupBy("k").agg(F.percentile("v", arr).alias("p")).collect()}


def _ours(df):
    out = exact_quantiles(df, ["k"], "v", PROBS).collect()
    return {r.k: [r[f"q{i}"] for i in range(len(PROBS))] for r in out}


def _same(got, expected):
    assert set(got) == set(expected)
    for k in expected:
        assert all(abs(a - b) <= 1e-9 * max(1, abs(b)) for a, b in zip(got[k], expected[k])), k


def test_groups_match_percentile(spark):
    rnd = random.Random(7)
    rows = [("a" if i % 3 else "b", float(rnd.randint(-50, 500)) if i % 5 else 42.0) for i in range(6000)]
    rows += [("common", 3.5 if i % 50 else rnd.random()) for i in range(5000)]
    rows += [("narrow", 1e9 + i) for i in range(2000)] + [("wide", rnd.choice([-1, 1]) * 10.0 ** rnd.randint(-9, 9))
                                                          for _ in range(500)]
    rows += [("single", 3.0), ("nulls", None), ("nulls", 1.0), ("nulls", 2.0), ("only nulls", None), (None, 5.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    _same(_ours(df), _reference(df))


def test_infinite_values_and_nan(spark):
    rows = [("a", v) for v in [float("-inf"), -1.0, 0.0, 2.0, float("inf")]] + [("b", v) for v in [1.0, 5.0, float("nan")]]
    got = _ours(spark.createDataFrame(rows, "k string, v double"))
    assert got["a"][0] == float("-inf") and got["a"][3] == 0.0 and got["a"][6] == float("inf")
    assert got["b"][0] == 1.0 and got["b"][3] == 5.0 and got["b"][6] != got["b"][6]


def test_slices_fit_values_far_from_zero(spark):
    seconds = spark.range(100_000).select((F.col("id") + 1_700_000_000).cast("double").alias("v"))
    cuts = seconds.agg(F.percentile_approx("v", [i / SHARES for i in range(SHARES + 1)], 1000).alias("cuts"))
    largest = (seconds.crossJoin(cuts).groupBy(_slice_of(F.col("v"), F.col("cuts")).alias("s")).count()
               .agg(F.max("count")).first()[0])
    assert largest <= 20


def test_constant_key_and_empty_table(spark):
    df = spark.range(20_000).select(F.lit(1).alias("k"), (F.col("id") % 5).cast("double").alias("v"))
    _same(_ours(df), _reference(df))
    assert _ours(df.limit(0)) == {}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(min_value=-1000, max_value=1000), min_size=1, max_size=60),
       st.integers(min_value=1, max_value=7))
def test_partitioning_does_not_change_quantiles(spark, values, parts):
    df = spark.createDataFrame([("x", float(v)) for v in values], "k string, v double")
    a = _ours(df)
    assert a == _ours(df.repartition(parts))
    _same(a, _reference(df))


@pytest.fixture
def moving_cuts(spark, monkeypatch):
    """A sketch taken again can cut elsewhere: here its cuts move with the clock, and no result is read twice."""
    take = F.percentile_approx
    moved = F.udf(lambda cuts: [cut + shift for shift in [time.time_ns() // 1000 % 50] for cut in cuts], "array<double>")
    monkeypatch.setattr("tablelens.operators.quantiles.F.percentile_approx", lambda *args: moved(take(*args)))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    yield
    spark.conf.unset("spark.sql.exchange.reuse")


def test_cuts_may_differ_between_readings(spark, moving_cuts):
    df = spark.range(3_000).select((F.col("id") % 3).alias("k"), (F.col("id") * 7 % 2_999).cast("double").alias("v"))
    _same(_ours(df), _reference(df))


def test_every_outlier_has_a_score(spark, moving_cuts):
    df = spark.range(3_000).select(F.col("id").alias("_row"), F.when(F.col("id") % 500 == 0, 1e6).otherwise(F.col("id")).alias("v"))
    items = anomaly_items(df, ["v"], stats=numeric_statistics(df, ["v"])).collect()
    assert {i.method for i in items} == {"iqr", "zscore"} and all(i.score is not None for i in items)

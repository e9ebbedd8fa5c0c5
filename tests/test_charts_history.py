"""Chart tables, run history and the JSON export on small frames."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from helpers import frame
from tablelens.operators import charts as V
from tablelens.operators import history as H


def test_sample_is_exact_and_independent_of_partitioning(spark):
    df = frame(spark, [(i,) for i in range(300)], "v bigint")
    a = sorted(r._row for r in V.sample_rows(df, 40).collect())
    b = sorted(r._row for r in V.sample_rows(df.repartition(7), 40).collect())
    assert a == b and len(set(a)) == 40
    assert V.sample_rows(df, 1000).count() == 300


def test_histogram_puts_the_maximum_in_the_last_bin(spark):
    df = frame(spark, [(float(v),) for v in [0, 1, 2, 3, 10]] + [(None,)], "x double")
    rows = V.histogram(df, "x", 5).collect()
    assert [r["count"] for r in rows] == [2, 2, 0, 0, 1]
    const = V.histogram(frame(spark, [(4.0,), (4.0,)], "x double"), "x").collect()
    assert [(r.bin, r.lower, r.upper, r["count"]) for r in const] == [(1, 4.0, 4.0, 2)]


def test_bar_means_needs_two_groups(spark):
    with pytest.raises(V.ChartError):
        V.bar_means(frame(spark, [("a", 1.0)], "x string, y double"), "x", "y").collect()


def test_box_stats_whiskers(spark):
    vals = [1, 2, 3, 4, 5, 6, 7, 8, 100]
    df = frame(spark, [("g", float(v)) for v in vals], "x string, y double")
    r = V.box_stats(df, "y", "x").first()
    assert (r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker, r.outlier_count) == \
        (3.0, 5.0, 7.0, 1.0, 8.0, 1)


def test_pie_shares_cover_the_kept_slices(spark):
    rows = [(c,) for c, n in [("a", 5), ("b", 3), ("c", 2)] for _ in range(n)] + [(None,)]
    got = [(r.slice, r.share_pct) for r in V.pie_shares(frame(spark, rows, "t string"), "t", k=2).collect()]
    assert got == [("a", 62.5), ("b", 37.5)]


@pytest.fixture()
def history(spark):
    # made-up runs, findings and summaries for the test
    t = dt.datetime(2024, 1, 1)
    runs = spark.createDataFrame(
        [("r1", "AAAAAA", "u1", "f.csv", "csv", None, "Sales & Retail", 10, 3, 90.0, "COMPLETED",
          '{"k": [1, 2]}', t),
         ("r2", "BBBBBB", None, "g.csv", "csv", None, "Healthcare", 5, 2, 70.0, "FAILED", '{"cut', t)],
        H.RUN_SCHEMA)
    findings = spark.createDataFrame(
        [("f2", "r1", 2, "FND_DQL_002", "DATA_QUALITY", "t2", "Low", 1.0, "Quality", "d2", "e", ["a"], None, t),
         ("f1", "r1", 1, "FND_TRN_001", "TREND", "t1", "High", 0.95, "Temporal", "d1", "e", ["b"], "{}", t),
         ("f9", "orphan", 1, "FND_X_001", "TREND", "t", "High", 0.9, "Temporal", "d", "e", [], None, t)],
        H.FINDING_SCHEMA)
    summaries = spark.createDataFrame(
        [("s1", "r1", "DETERMINISTIC", "old", None, t), ("s2", "r1", "DETERMINISTIC", "new", None,
                                                           t + dt.timedelta(hours=1))], H.SUMMARY_SCHEMA)
    return runs, findings, summaries


def test_get_run_by_code_orders_findings_and_rejects_unknown(spark, history):
    runs, findings, _ = history
    got = H.get_run(runs, findings, "AAAAAA").collect()
    assert [r.finding_id for r in got] == ["FND_TRN_001", "FND_DQL_002"]
    empty = H.get_run(runs, findings, "r2").collect()
    assert len(empty) == 1 and empty[0].finding_id is None
    with pytest.raises(LookupError, match="zzz"):
        H.get_run(runs, findings, "zzz")


def test_run_documents_parse_and_skip_bad_metadata(spark, history):
    docs = {r.run_id: json.loads(r.document) for r in H.run_documents(*history).collect()}
    assert docs["r1"]["metadata"] == {"k": [1, 2]}
    assert [f["finding_id"] for f in docs["r1"]["findings"]] == ["FND_TRN_001", "FND_DQL_002"]
    assert [s["content"] for s in docs["r1"]["summaries"]] == ["old", "new"]
    assert docs["r2"]["metadata"] is None and docs["r2"]["findings"] == []


def test_recent_runs_take_latest_summary(spark, history):
    got = {r.run_id: (r.finding_count, r.summary) for r in H.list_recent_runs(*history).collect()}
    assert got == {"r1": (2, "new"), "r2": (0, None)}


def test_record_run_writes_children_then_run(spark, tmp_path):
    root = str(tmp_path / "hist")
    findings = spark.createDataFrame(
        [(1, "FND_TRN_001", "TREND", "t", "High", 0.95, "Temporal", "d", "e", ["x"], "{}")],
        "rank int, finding_id string, finding_type string, title string, severity string, confidence double, "
        "category string, description string, evidence string, source_columns array<string>, "
        "supporting_values string")
    run = H.RunRecord("id1", "ABCDEF", "me", "t", "parquet", None, "General", 3, 2, 88.0, "COMPLETED", None,
                      dt.datetime(2024, 5, 1))
    H.record_run(spark, root, run, findings, "summary text")
    r, f, s = H.read_history(spark, root)
    got = H.landed_per_run(r, f, s).collect()
    assert [(x.run_id, x.finding_count, x.summary_count, x.complete) for x in got] == [("id1", 1, 1, True)]


def test_custom_chart_validates_then_draws(spark):
    rows = [("a", 1.0, "x"), ("b", 3.0, "y"), ("a", 5.0, "x")]
    df = frame(spark, rows, "cat string, amount double, tag string")
    with pytest.raises(V.ChartError, match="numeric"):
        V.custom_chart(df, "scatter", "cat", "amount")
    with pytest.raises(V.ChartError, match="unknown chart type"):
        V.custom_chart(df, "radar", "cat", "amount")
    with pytest.raises(V.ChartError, match="not in the table"):
        V.custom_chart(df, "bar", "nope", "amount")
    assert [tuple(r) for r in V.custom_chart(df, "Bar", "cat", "amount").collect()] == [("a", 6.0), ("b", 3.0)]
    assert [tuple(r) for r in V.custom_chart(df, "Bar Chart", "cat", "amount", "tag").collect()] == [("a", "x", 6.0), ("b", "y", 3.0)]
    assert [tuple(r) for r in V.custom_chart(df, "histogram", "cat", group="tag").collect()] == [("x", "a", 2), ("y", "b", 1)]
    assert [r["count"] for r in V.custom_chart(df, "histogram", "tag").collect()] == [2, 1]

"""Constant columns in correlations, names with signs, strict metadata, folder tables and grouped charts."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from helpers import frame

from tablelens.operators import anomalies as N
from tablelens.operators import charts as V
from tablelens.operators import findings as FND
from tablelens.operators import history as H
from tablelens.operators import stats as A
from tablelens.plans.history import append_finished_audit
from tablelens.streaming.sales_monitor import sales_load_quality


def test_correlation_is_null_for_a_column_constant_over_shared_rows(spark):
    rows = [(12.37, float(i), 12.37 if i < 9 else 99.0, None if i >= 9 else float(i * i)) for i in range(12)]
    got = {(r.col_a, r.col_b): r.r for r in A.correlation_matrix(
        spark.createDataFrame(rows, "a double, b double, c double, d double"), ["a", "b", "c", "d"]).collect()}
    assert got["a", "b"] is None and got["c", "d"] is None and got["a", "a"] is None
    assert got["b", "d"] > 0.9 and got["b", "b"] == 1.0


def test_findings_take_any_column_name(spark):
    df = frame(spark, [(dt.datetime(2024, 1, i + 1), float(10 * i + 1)) for i in range(5)], "`at %d` timestamp_ntz, `margin %` double")
    found = FND.trend_findings(A.trend_summary(df, "at %d", "margin %"), "at %d", "margin %").first()
    assert found.title.startswith("margin % is increasing") and "by at %d" in found.description


def test_anomaly_totals_without_outliers(spark):
    rows = N.anomaly_summary(frame(spark, [(1.0,), (2.0,), (3.0,)], "x double"), ["x"]).collect()
    assert [tuple(r) for r in rows] == [
        ("iqr", "x", 0, 0), ("iqr", None, 0, 0), ("zscore", "x", 0, 0), ("zscore", None, 0, 0), (None, None, 0, 0)]


def test_every_document_parses_whatever_the_metadata_holds(spark):
    # Made-up metadata, most of it broken.
    stored = ['{"a": 1}', "{'a': 1}", '{"a": 1} tail', '{"a": 1}, {"b": 2}', "[1]", '{"a":', None, ""]
    at = dt.datetime(2024, 1, 1)
    runs = spark.createDataFrame([(str(i), "C", None, "f", "csv", None, "d", 1, 1, 50.0, "COMPLETED", m, at)
                                  for i, m in enumerate(stored)], H.RUN_SCHEMA)
    docs = H.run_documents(runs, spark.createDataFrame([], H.FINDING_SCHEMA), spark.createDataFrame([], H.SUMMARY_SCHEMA))
    parsed = {r.run_id: json.loads(r.document)["metadata"] for r in docs.collect()}
    assert parsed == {str(i): {"a": 1} if i == 0 else None for i in range(len(stored))}


def test_finished_audit_is_appended_once(spark, sf001, tmp_path):
    landed = append_finished_audit(spark, sf001, str(tmp_path / "history")).collect()
    assert len(landed) == 1 and landed[0].status == "COMPLETED"
    children = spark.read.parquet(f"{sf001}/run_findings.parquet").where(f"run_id = '{landed[0].run_id}'").count()
    assert landed[0].finding_count == children


def test_sales_monitor_reads_folder_tables_only_of_that_name(spark, tmp_path):
    at = dt.datetime(2024, 1, 1, 8, 0, 0, 1)
    # Made-up sales rows; two differ by a microsecond only.
    rows = [("T1", "1.5", "North", at), ("T1", "1.5", "North", at.replace(microsecond=2)), ("T1", "1.5", "North", at)]
    df = spark.createDataFrame(rows, "txn_id string, sales_amount string, region string, loaded_at timestamp_ntz")
    df.repartition(3).write.parquet(f"{tmp_path}/in/sales_txn.parquet")
    df.write.parquet(f"{tmp_path}/in/sales_txn_old.parquet")
    for _ in range(2):
        day = sales_load_quality(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
        assert [(r.rows, r.repeats) for r in day] == [(3, 1)]


def test_grouped_charts(spark):
    df = frame(spark, [("a", g, float(v)) for g in ("x", None) for v in (1, 2, 3, 4, 100)], "c string, g string, v double")
    boxes = V.custom_chart(df, " Box plot", "c", "v", "g").collect()
    assert [(r.grp, r["count"], r.median, r.upper_whisker, r.outlier_count) for r in boxes] == [
        (None, 5, 3.0, 4.0, 1), ("x", 5, 3.0, 4.0, 1)]
    bins = V.custom_chart(df, "Histogram", "v", None, "g").collect()
    assert len(bins) == 60 and sum(r["count"] for r in bins) == 10
    with pytest.raises(V.ChartError, match="c"):
        V.custom_chart(df, "Box Plot", "g", "c")

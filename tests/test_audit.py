"""The whole audit of a small table, and the audit of uploads across stops."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from helpers import SALES_SAMPLE, SALES_SCHEMA, frame
from tablelens.operators.cell_findings import cell_anomalies, table_findings
from tablelens.plans import uploads
from tablelens.plans.audit import audit_table, scorecard_row
from tablelens.sources.uploads import upload_cells


def test_audit_writes_table_history_and_document(spark, tmp_path):
    table = frame(spark, SALES_SAMPLE, SALES_SCHEMA.replace("UnitsSold", "`Units %`"))
    audit = audit_table(table, "sample", "Sales & Retail", history_root=f"{tmp_path}/history",
                        output_root=f"{tmp_path}/out")
    assert audit.summary_row()[2:7] == (13, 1, 12, 7, 0)
    assert spark.read.parquet(f"{tmp_path}/out/cleaned/sample/{audit.run_code}").count() == 12
    run = spark.read.parquet(f"{tmp_path}/history/runs").first()
    assert (run.run_id, run.row_count) == (audit.run_id, 12)
    assert json.loads(run.metadata_json)["raw_profile"]["duplicate_rows"] == 1
    assert spark.read.parquet(f"{tmp_path}/history/findings").count() == len(audit.findings) > 0
    document = spark.read.text(f"{tmp_path}/out/exports/runs/{audit.run_code}").first().value
    assert audit.run_id in json.dumps(json.loads(document))
    sections = [section for section, _, _ in audit.digest]
    assert list(dict.fromkeys(sections)) == ["columns", "cleaning", "findings", "outliers"]
    assert any("SalesAmount = 120000.0" in text for _, _, text in audit.digest)
    assert "SalesAmount over Date" in scorecard_row(audit)[-1]


def test_upload_audit_resumes_after_a_stop_without_repeats(spark, tmp_path, monkeypatch):
    # made-up uploads: two tables with a gap each and a file of no known type
    spark.createDataFrame(
        [(i, name, None, bytearray(content), "ann", "Sales & Retail") for i, (name, content) in enumerate(
            [("a.csv", b"k,v\nx,\ny,2\n"), ("b.csv", b"k,v\n,1\ny,2\ny,2\n"), ("c.txt", b"hello")])],
        "file_id bigint, file_name string, sheet_name string, content binary, username string, domain string"
    ).write.parquet(f"{tmp_path}/upload_files.parquet")
    history, append = f"{tmp_path}/history", uploads.append_new

    def stop_after_runs(rows, path, *keys):
        append(rows, path, *keys)
        if path.endswith("/runs"):
            raise InterruptedError

    monkeypatch.setattr(uploads, "append_new", stop_after_runs)
    with pytest.raises(InterruptedError):
        uploads.audit_uploads(spark, str(tmp_path), history)
    monkeypatch.setattr(uploads, "append_new", append)
    for _ in range(2):
        done = uploads.audit_uploads(spark, str(tmp_path), history).collect()
        assert [(r.file_id, r.status, r.duplicate_rows) for r in done] == [(0, "ok", 0), (1, "ok", 1), (2, "unsupported", None)]
        runs = spark.read.parquet(f"{history}/runs").select("run_id", "run_code").collect()
        assert len(runs) == 2 and {r.run_code for r in runs} == {r.run_code for r in done if r.run_code}
        for table, rows in (("summaries", 2), ("cleaned_cells", 10)):
            assert spark.read.parquet(f"{history}/{table}").count() == rows


def test_uploads_get_the_findings_of_a_table_audit(spark):
    # made-up sales and staff tables: a trend with jumps, a leading region, rare and constant values, a gap
    sales = [("Region", "SalesAmount", "Units", "Date", "Note")] + [
        ("North" if i % 3 else "South" if i % 2 else "East", 100 + 7 * i + (300 if i == 17 else 0), 5 + 2 * i,
         f"2024-01-{i + 1:02d}", "" if i == 4 else f"n{i}") for i in range(28)] + [("West", 90, 61, "2024-02-01", "n28")]
    staff = [("Team", "Salary", "Level")] + [("abc"[i % 3], 10 * (i % 3) + 5, 3) for i in range(12 * 3)]
    tables = {1: (sales, "Sales & Retail"), 2: (staff, None)}
    cells = uploads.cleaned_cells(upload_cells(spark.createDataFrame(
        [(k, f"{k}.csv", None, bytearray("\n".join(",".join(map(str, r)) for r in rows).encode()))
         for k, (rows, _) in tables.items()], "file_id bigint, file_name string, sheet_name string, content binary")))
    domain = F.when(F.col("file_id") == 1, "Sales & Retail").otherwise("")
    filled = uploads.filled_cells(cells).withColumn("domain", domain)
    missing = cells.groupBy("file_id", domain.alias("domain"), "position", F.col("column_key").alias("column_name")).agg(
        F.lit(0).alias("missing"), F.count("*").alias("rows"))
    found = table_findings(filled, cell_anomalies(filled), missing).collect()
    for k, (rows, name) in tables.items():
        table = spark.createDataFrame([(i, *map(str, r)) for i, r in enumerate(rows[1:], 1)],
                                      "_row bigint, " + ", ".join(f"{c} string" for c in rows[0]))
        wanted = audit_table(table, "t", name, record=False).findings
        facts = lambda r: (r.finding_type, r.title, r.description, r.severity, r.source_columns, r.priority)
        assert [facts(r) for r in found if r.file_id == k] == [facts(r) for r in wanted]
    assert {r.finding_type for r in found} >= {"SIGNIFICANT_CHANGE", "COMPARISON", "DISTRIBUTION", "CORRELATION",
                                               "ANOMALY", "DATA_QUALITY", "DOMINANT_CATEGORY"}

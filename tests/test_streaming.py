"""Streams: results equal a batch computation, and a rerun adds nothing."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil


from tablelens.streaming.sales_monitor import sales_load_quality


def _write_sales(spark, folder, rows, name):
    schema = ("txn_id string, sales_amount string, region string, loaded_at timestamp_ntz")
    stage = f"{folder}-stage-{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(stage)
    os.makedirs(folder, exist_ok=True)
    part = glob.glob(f"{stage}/part-*.parquet")[0]
    shutil.copy(part, f"{folder}/{name}.parquet")


def test_sales_monitor_counts_repeats_across_batches_once(spark, tmp_path):
    d = dt.datetime(2024, 1, 1, 8)
    folder = str(tmp_path / "feed")
    # made-up sales rows for the test
    first = [("T1", "1.50", "North", d), ("T1", "1.50", "North", d), ("T2", "1,234.00", " ", d),
             ("T3", None, "NA", d + dt.timedelta(days=1))]
    _write_sales(spark, folder, first, "sales_txn")
    out = str(tmp_path / "monitor")
    r1 = {r.load_day: (r.rows, r.bad_amount, r.missing_region, r.repeats)
          for r in sales_load_quality(spark, folder, out).collect()}
    assert r1 == {dt.date(2024, 1, 1): (3, 1, 1, 1), dt.date(2024, 1, 2): (1, 1, 1, 0)}
    # a second file arrives with a copy of an earlier row; a rerun resumes
    _write_sales(spark, folder, [("T1", "1.50", "North", d), ("T4", "2", "West", d)], "sales_txn-2")
    r2 = {r.load_day: (r.rows, r.repeats) for r in sales_load_quality(spark, folder, out).collect()}
    assert r2 == {dt.date(2024, 1, 1): (5, 2), dt.date(2024, 1, 2): (1, 0)}
    r3 = {r.load_day: (r.rows, r.repeats) for r in sales_load_quality(spark, folder, out).collect()}
    assert r3 == r2


def test_history_landing_runs_exactly_once(spark, sf001, tmp_path):
    from tablelens.streaming.history_landing import land_history

    out = str(tmp_path / "history")
    first = {r.run_id: (r.finding_count, r.summary_count) for r in land_history(spark, sf001, out).collect()}
    again = {r.run_id: (r.finding_count, r.summary_count) for r in land_history(spark, sf001, out).collect()}
    runs = spark.read.parquet(f"{sf001}/audit_runs.parquet").count()
    assert first == again and len(first) == runs


def test_small_files_share_a_batch(spark, tmp_path):
    folder, out = str(tmp_path / "feed"), str(tmp_path / "monitor")
    row = ("T1", "1.50", "North", dt.datetime(2024, 1, 1, 8))  # made-up sales row for the test
    for name in ("sales_txn", "sales_txn-2", "sales_txn-3"):
        _write_sales(spark, folder, [row], name)
    assert [(r.rows, r.repeats) for r in sales_load_quality(spark, folder, out).collect()] == [(3, 2)]
    assert len(glob.glob(f"{out}/daily_counts/batch_id=*")) == 1

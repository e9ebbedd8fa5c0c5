"""The profile of a growing table equals one computed from all rows, however they arrive."""

from __future__ import annotations

import datetime as dt
import glob
import math
import random
import shutil
import statistics

from pyspark.sql import functions as F

from tablelens.streaming.growing_profile import growing_profile, month_parts, profile_by_month

SCHEMA = "label string, amount double, loaded_at timestamp_ntz"


def _arrive(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/stage-{name}")
    shutil.copy(glob.glob(f"{folder}/stage-{name}/part-*.parquet")[0], f"{folder}/{name}.parquet")


def _check(got, rows):
    assert {(r.load_month, r.column_name) for r in got} == {
        (month, c) for month in {r[2].date().replace(day=1) for r in rows} for c in ("label", "amount", "loaded_at")}
    for r in got:
        seen = [row for row in rows if row[2].date().replace(day=1) <= r.load_month]
        cells = [row[("label", "amount", "loaded_at").index(r.column_name)] for row in seen]
        values = [v for v in cells if v is not None and v == v]
        assert (r.rows, r.missing, r.distinct_estimate) == (len(seen), len(cells) - len(values), len(set(values)))
        if r.column_name != "amount" or not values:
            assert (r.min, r.max, r.mean, r.std, r.q25, r.q50, r.q75) == (None,) * 7
            continue
        values.sort()
        assert (r.min, r.max) == (values[0], values[-1])
        assert math.isclose(r.mean, statistics.fmean(values), rel_tol=1e-12)
        assert math.isclose(r.std, statistics.stdev(values) if len(values) > 1 else 0, rel_tol=1e-6)
        for share, value in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            at = [i for i, v in enumerate(values, 1) if v == value]
            assert at and min(abs(i - share * len(values)) for i in at) <= max(1, 0.01 * len(values))


def test_profile_follows_arrivals_and_counts_nothing_twice(spark, tmp_path):
    draw = random.Random(5)
    folder, out = str(tmp_path / "feed"), str(tmp_path / "profile")
    # made-up rows: gaps, NaN, both zeros, empty text, and amounts far from zero that plain sums of squares would spoil
    amounts = [None, math.nan, 0.0, -0.0, *(1e8 + draw.random() for _ in range(300))]

    def rows(months, n):
        return [(draw.choice([None, "", "a", "A", "a "]), draw.choice(amounts), dt.datetime(2024, draw.choice(months), 9, 12)) for _ in range(n)]

    first, second = [(None, None, dt.datetime(2023, 12, 31, 23, 59)), *rows([1, 2], 900)], rows([2, 4], 700)
    _arrive(spark, folder, "sales", first)
    run = lambda: growing_profile(spark, folder, "sales", "loaded_at", ["amount"], out).collect()
    _check(run(), first)
    _arrive(spark, folder, "sales-2", second)
    _check(run(), first + second)
    _check(run(), first + second)


def test_estimates_stay_within_bounds_when_many_parts_merge(spark):
    rows = spark.range(200_000).select(
        F.col("id").cast("double").alias("amount"), F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz").alias("loaded_at"), (F.col("id") % 7).alias("part"))
    parts = [month_parts(rows.where(F.col("part") == i).drop("part"), "loaded_at", ["amount"]) for i in range(7)]
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.union(part)
    got = profile_by_month(merged).where("column_name = 'amount'").first()
    assert abs(got.distinct_estimate - 200_000) < 0.05 * 200_000
    assert all(abs(v - p * 200_000) <= 2_000 for v, p in ((got.q25, 0.25), (got.q50, 0.5), (got.q75, 0.75)))


def test_table_without_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert profile_by_month(month_parts(empty, "loaded_at", ["amount"])).collect() == []


def test_small_files_share_a_batch(spark, tmp_path):
    for i, name in enumerate(("feed", "feed-2", "feed-3")):
        _arrive(spark, tmp_path, name, [("a", float(i), dt.datetime(2024, 1, 1 + i))])
    got = growing_profile(spark, str(tmp_path), "feed", "loaded_at", ["amount"], f"{tmp_path}/out").collect()
    assert {r.rows for r in got} == {3}
    assert len(glob.glob(f"{tmp_path}/out/parts/batch_id=*")) == 1

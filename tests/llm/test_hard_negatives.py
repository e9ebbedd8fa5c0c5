"""Hard negatives against brute force, and the bounds of the index."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens.llm import hard_negatives as mining


def _plain(rows: list[tuple], every: int) -> list[tuple]:
    usable = {(i, l, tuple(math.floor(256 * x) for x in v)) for i, v, l in rows
              if l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, label, v in usable:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, l) for i, l, w in usable if i != a and len(w) == len(v))
        for s, p, _ in [x for x in scored if x[2] == label][:5]:
            near = [x for x in scored if x[2] != label and 80 * -s <= 100 * -x[0] <= 100 * -s][:5]
            out += [(a, p, i + 1, n, -s, -t) for i, (t, n, _) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("block", [16_384, 100])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(mining, "ROW_BLOCK", block)
    monkeypatch.setattr(mining, "ANCHOR_BLOCK", 20)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + 0.5 * draw.normal(size=8)).tolist(), int(draw.integers(4))) for i in range(600)]
    rows += [(1000 + i, rows[0][1], i % 3) for i in range(40)]
    rows += [(2000, None, 1), (2001, [1.0, None] * 4, 1), (2002, [float("nan")] * 8, 1), (2003, [1.0] * 8, None),
             (2004, [0.0] * 8, 1), (2005, [1.0, 2.0], 1), (2010, [1.0, 2.0], 1), (2007, [1.0, 1.9], 2), rows[0]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("id", F.lit("x"))
    got = mining.hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == _plain(rows, 10)
    assert mining.hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_cells_come_once_and_in_order_of_their_bounds():
    draw = np.random.default_rng(2)
    vectors, anchor = draw.normal(size=(500, 10)), draw.normal(size=10)
    last, seen = np.inf, []
    for bound, rows in mining.MultiIndex(vectors).visit(anchor):
        assert bound <= last and (vectors[rows] @ anchor).max() <= bound
        last = bound
        seen += rows.tolist()
    assert sorted(seen) == list(range(500))

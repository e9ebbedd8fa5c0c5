"""Correlations between series: equal to a plain computation for any number of blocks."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tablelens.operators.series import series_correlations


@pytest.mark.parametrize("block", [512, 3])
def test_all_pairs_match_numpy(spark, block):
    rnd = random.Random(5)
    day = lambda i: datetime.date(2024, 1, 1) + datetime.timedelta(i)
    rows = [(f"S{rnd.randint(1, 9)}", day(rnd.randint(0, 30)), rnd.randint(-5, 50)) for _ in range(400)]
    rows += [("once", day(45), 7), ("zero", day(3), 0), ("é", day(3), 4), ("é", day(3), -4), ("", day(1), 2)]
    rows += [("level", day(i), 6) for i in [*range(31), 45]] + rows[:20]
    rows += [(None, day(60), 1), ("S1", None, 1), ("S1", day(61), None)]
    sums, days = defaultdict(lambda: defaultdict(int)), set()
    for s, d, v in rows:
        if None not in (s, d, v):
            sums[s][d] += v
            days.add(d)
    expected = {}
    for a, b in combinations(sorted(sums), 2):
        x, y = ([sums[s][d] for d in sorted(days)] for s in (a, b))
        expected[a, b] = None if len(set(x)) == 1 or len(set(y)) == 1 else np.corrcoef(x, y)[0, 1]
    frame = spark.createDataFrame(rows, "store string, day date, units bigint")
    got = series_correlations(frame, "store", "day", "units", block).collect()
    assert len(got) == len(expected) and {(r.name_a, r.name_b) for r in got} == set(expected)
    for r in got:
        want = expected[r.name_a, r.name_b]
        assert r.r is None if want is None else abs(r.r - want) <= 0.500001e-4
    assert ("level", "zero") in expected and expected["level", "zero"] is None


def test_no_rows_and_one_series(spark):
    one = spark.createDataFrame([("a", datetime.date(2024, 1, 1), 1)], "store string, day date, units bigint")
    assert series_correlations(one, "store", "day", "units").collect() == []
    assert series_correlations(one.limit(0), "store", "day", "units").collect() == []

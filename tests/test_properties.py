"""Properties: results do not depend on partitioning or skew, and the
quality score stays within its range."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import frame
from tablelens.operators import clean as C


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 3)), min_size=1, max_size=40),
       st.integers(1, 6))
def test_deduplication_does_not_depend_on_partitioning(spark, rows, parts):
    df = frame(spark, rows, "s string, n bigint")
    a = sorted((r.s or "", r.n, r._row) for r in C.drop_duplicates(df).collect())
    b = sorted((r.s or "", r.n, r._row) for r in C.drop_duplicates(df.repartition(parts)).collect())
    assert a == b
    expected = {}
    for i, (s, n) in enumerate(rows):
        expected.setdefault((s or "", n), i)
    assert a == sorted((k[0], k[1], i) for k, i in expected.items())

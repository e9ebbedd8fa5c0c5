"""Exact search and packing against brute force."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablelens.llm.packing import fullest, pack_documents, packing_plan
from tablelens.llm.vector_search import segment_statistics, top_products
from tablelens.llm.word_bpe import WordBpe


def test_top_products_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = {i: draw.normal(size=12).round(1).tolist() for i in range(300)}
    vectors |= {300: None, 301: [float("nan")] * 12, 302: [None] * 12, 303: [float("inf")] * 12, 20: vectors[40]}
    df = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], "vec_id long, embedding array<float>, score string")
    got = top_products(df, F.col("vec_id") % 20 == 0, 7).orderBy("query_id", "rank").collect()
    whole = {i: np.floor(64 * np.float32(v).astype(float)).astype(int) for i, v in vectors.items() if i < 300}
    expected = []
    for q in sorted(i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert [tuple(r) for r in got] == expected
    few = top_products(df.filter("vec_id < 3"), F.lit(True), 7)
    assert few.count() == 6
    assert top_products(df.limit(0), F.lit(True), 7).count() == 0


def test_segment_bounds_are_never_too_low():
    vectors = np.random.default_rng(3).normal(size=(80, 30))
    for segments in (1, 4, 16, 50):
        found = segment_statistics(vectors, segments)
        assert (found @ found.T - vectors @ vectors.T).min() > -1e-9


@settings(deadline=None, max_examples=60)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 4), max_size=6), st.integers(0, 60))
def test_fullest_combination(counts, room):
    found = dict(fullest(counts, room))
    assert all(copies <= counts[length] for length, copies in found.items())
    sums = {0}
    for length, copies in counts.items():
        sums = {s + length * c for s in sums for c in range(copies + 1)}
    assert sum(n * c for n, c in found.items()) == max(s for s in sums if s <= room)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(1, 64), max_size=80))
def test_plan_places_every_piece_without_gaps(lengths):
    plan, bins, placed = packing_plan(dict(Counter(lengths)), 64), {}, Counter()
    for r in plan.itertuples():
        placed[r.length] += r.repeat * r.copies
        for n in range(r.repeat):
            bins.setdefault(r.first_sequence + n, []).extend((r.place + c * r.length, r.length) for c in range(r.copies))
    assert placed == Counter(lengths)
    for pieces in bins.values():
        end = 0
        for start, length in sorted(pieces):
            assert start == end
            end += length
        assert end <= 64


def test_packed_documents(spark, word_file):
    texts = ["word " * n for n in (1, 5, 30, 31, 64, 200, 12)] + [None, "", "word " * 5]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, offset int")
    rows = pack_documents(df, word_file, capacity=32).orderBy("doc_id", "piece").collect()
    ids = [[*x.tolist(), 1] for x in WordBpe(word_file).encode(pa.array(texts)).split()]
    assert [(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows] == [
        (i, p, 32 * p, len(x[32 * p:32 * p + 32]), zlib.crc32(np.array(x[32 * p:32 * p + 32], dtype="<u4").tobytes()))
        for i, x in enumerate(ids) for p in range(-(-len(x) // 32))]
    used = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used[r.sequence_id]
        used[r.sequence_id] += r.length
    assert len(used) == -(-sum(map(len, ids)) // 32)
    assert pack_documents(df.limit(0), word_file).count() == 0

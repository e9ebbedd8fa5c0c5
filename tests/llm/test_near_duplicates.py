"""Near-duplicate classes, fingerprints and components against brute force."""

from __future__ import annotations

import itertools
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablelens.llm.components import connected_components
from tablelens.llm.fingerprints import fingerprint, likeness
from tablelens.llm.near_duplicates import near_duplicate_classes, without_near_duplicates
from tablelens.llm.shingles import shingles, similarities


def _texts() -> list[str | None]:
    """Made-up texts: random words, copies with a few words changed, a passage that many share, and odd rows."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(pick.choices(words, k=pick.randint(5, 200))) for _ in range(60)]
    passage = " ".join(pick.choices(words, k=60))
    texts += [passage + " " + " ".join(pick.choices(words, k=90)) for _ in range(30)]
    for text in texts[:25]:
        copy = text.split()
        for _ in range(max(1, len(copy) // 50)):
            copy[pick.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    return texts + texts[:10] + [texts[0].upper() + "!"] + [None, None, "", " ", "!!", "!!", "one", "one two three four"]


def _brute_force(texts: list[str | None]) -> list[int]:
    found = shingles(pa.array(texts, pa.string())).split()
    sets, classes = [set(x.tolist()) for x in found], list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        blank = not (texts[i] or "").strip() or not (texts[j] or "").strip()
        if not blank and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            low, high = sorted((classes[i], classes[j]))
            classes = [low if c == high else c for c in classes]
    return classes


def test_classes_equal_brute_force(spark):
    texts = _texts()
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string")
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(df).collect()}
    assert [got[i] for i in range(len(texts))] == _brute_force(texts)
    kept = without_near_duplicates(df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == set(_brute_force(texts))
    assert near_duplicate_classes(df.limit(0)).count() == 0


def test_near_duplicates_among_many_texts_with_their_passage(spark):
    """Made-up texts: a passage with a few words added, beside thousands of longer texts that contain it."""
    pick = random.Random(11)
    added = lambda n: " " + " ".join(f"v{pick.randrange(10**9)}" for _ in range(n))
    passage = " ".join(f"w{i}" for i in range(104))
    texts = [passage + added(10) for _ in range(10)] + [passage + added(pick.randint(30, 60)) for _ in range(4000)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(df).collect()}
    assert got == {i: 0 if i < 10 else i for i in range(len(texts))}


def test_repeated_lines_hide_no_near_duplicate(spark):
    """Made-up texts in pairs; the second of each pair adds one line fifty times."""
    pick = random.Random(3)
    texts = []
    for pair in range(20):
        text = " ".join(f"w{pick.randrange(10**9)}" for _ in range(204))
        texts += [text, text + 50 * (" " + " ".join(f"line{pair}x{i}" for i in range(10)))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(df).collect()}
    assert got == {i: i - i % 2 for i in range(len(texts))}


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 70), (70, 50), (80, 80), (90, None)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {i: 1 for i in range(1, 41)} | {50: 50, 60: 50, 70: 50, 80: 80}


def test_fingerprints_estimate_similarity(spark):
    pick = random.Random(2)
    pairs = [("", None), ("a b", "a b"), ("!!", "??"), ("short text", "another one")]
    for share in (0.0, 0.3, 0.7, 0.95):
        for _ in range(10):
            words = [f"w{pick.randrange(10**6)}" for _ in range(600)]
            cut = int(600 * share)
            pairs.append((" ".join(words), " ".join(words[:cut] + [f"v{pick.randrange(10**6)}" for _ in range(600 - cut)])))
    df = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", fingerprint(F.col("a")).alias("fa"), fingerprint(F.col("b")).alias("fb"))
    rows = df.withColumn("near", likeness(F.col("fa"), F.col("fb"))).collect()
    exact = similarities(pa.array([r.a for r in rows]), pa.array([r.b for r in rows]))
    assert all(len(r.fa) == 256 for r in rows)
    assert [r.near for r in rows[:2]] == [1.0, 1.0]
    assert [r.near for r in rows] == pytest.approx(exact.tolist(), abs=0.15)

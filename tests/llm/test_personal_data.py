"""Personal data: plain patterns against their definition, and what the tagger adds on held-out texts.

All names, numbers and addresses here are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens.llm.personal_data import learn_tagger, personal_data, plain_spans, stretches, written
from tablelens.llm.tagger import Tagger

WORDS = "the note was sent before noon and nobody could find it later near our house".split()


def _defined(text: str) -> str:
    """The four kinds by their plain definitions."""
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
             ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")]
    found = []
    for place, (kind, rule) in enumerate(rules):
        for m in re.finditer(rule, text):
            digits = [int(c) for c in m[0] if c.isascii() and c.isdigit()]
            doubled = [d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(digits[::-1])]
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((m.start(), place, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(x[2] for x in sorted(found))


def test_patterns_equal_their_definition():
    pick = random.Random(8)
    pieces = ["a", "B.c", "@", "@x.org", ".", "-", " ", "+", "1", "25", "255", "256", ".0", "(", ")", "4111 1111 1111 1111", "+1 (700) 555-0100",
              "10.0.0.1", "_%", "é", "٣", "\n", "5500-0000-0000-0004", "me@mail.example.com"]
    texts = ["".join(pick.choices(pieces, k=pick.randint(0, 14))) for _ in range(20_000)]
    assert [written(plain_spans(t)) for t in texts] == [_defined(t) for t in texts]


def test_gradients():
    draw = np.random.default_rng(0)
    tagger = Tagger(6, np.array([[1, 1, 0], [1, 1, 1], [1, 1, 1]], dtype=bool), hidden=3)
    rows, tags = draw.integers(0, 6, (4, 7)), draw.integers(0, 2, (4, 7))
    _, found = tagger.gradients(rows, tags)
    for name, weights in tagger.weights.items():
        place = tuple(draw.integers(0, n) for n in weights.shape)
        kept, losses = weights[place], []
        for step in (1e-5, -1e-5):
            weights[place] = kept + step
            losses.append(tagger.gradients(rows, tags)[0])
        weights[place] = kept
        assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(found[name][place], abs=1e-6)


def test_tagger_finds_other_ways_of_writing(spark):
    pick = random.Random(1)
    some = lambda n: " ".join(pick.choices(WORDS, k=n))
    number = lambda: (pick.randint(200, 999), pick.randint(200, 999), pick.randint(1000, 9999))
    name = lambda: f"{pick.choice(WORDS)}.{pick.randint(1, 99)}"
    known = [f"{some(9)} {x} {some(9)}" for _ in range(250)
             for x in ("+1 ({}) {}-{}".format(*number()), f"{name()}@mail{pick.randint(1, 9)}.example.com", f"version {pick.randint(1, 99)}", str(pick.randint(10**7, 10**8)))]
    hidden = [(some(9) + " ", x, " " + some(9)) for _ in range(40)
              for x in ("({}) {}-{}".format(*number()), f"{name()} (at) mail{pick.randint(1, 9)} (dot) example (dot) com")]
    clean = [f"{some(20)} {pick.randint(1, 10**6)} {some(5)}" for _ in range(100)]
    odd = [None, "", " ", "@", "7" * 5000, known[0], known[0]]
    tagger = learn_tagger(spark.createDataFrame([(t,) for t in known + odd], "text string"))
    df = spark.createDataFrame(list(enumerate([a + b + c for a, b, c in hidden] + clean + odd + known)), "doc_id long, text string")
    rows = [r.p for r in df.select("doc_id", personal_data(F.col("text"), tagger).alias("p")).orderBy("doc_id").collect()]
    right = sum(f":{len(a)}:{len(a + b)}" in r.spans for r, (a, b, _) in zip(rows, hidden))
    assert right >= 0.8 * len(hidden)
    assert sum(r.spans != "" for r in rows[len(hidden):len(hidden) + len(clean)]) <= 2
    for r, text in zip(rows[-len(known) - len(odd):], odd + known):
        base = _defined(text or "")
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert set(filter(None, base.split(","))) <= set(r.spans.split(","))
        assert r.n_email + r.n_ip + r.n_card + r.n_phone == len(list(filter(None, base.split(","))))


def test_addresses_in_words_are_read_whole():
    address = "jane.doe at example dot com"
    for text in (address, f"{'x ' * 99}{address}{' x' * 99}", f"{'x ' * 99}7 {address} 7"):
        start = text.index(address)
        assert any(a <= start and start + len(address) <= b for a, b in stretches(text))


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([("no data",), (None,)], "text string")
    assert learn_tagger(df) is None and learn_tagger(df.limit(0)) is None
    assert [r.p.spans for r in df.select(personal_data(F.col("text"), None).alias("p")).collect()] == ["", ""]

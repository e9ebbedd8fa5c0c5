"""Source divergence against a plain Python version on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tablelens.llm import divergence
from tablelens.llm.divergence import source_divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _plain(rows: list[tuple], least: int, top: int) -> list[tuple]:
    rows = [tuple(x or "" for x in row) for row in rows]
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(LOWER))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang in docs:
        kept = {t for t, n in docs[lang].items() if n >= least}
        groups = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(c):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}

        everywhere, own = shares(sum(groups.values(), Counter())), {s: shares(c) for s, c in groups.items()}
        for s in groups:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode(), o) for o in groups if o != s]
            terms = [(everywhere[t] - own[s][t], t.encode(), t) for t in kept if groups[s][t] and own[s][t] > everywhere[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -value, i + 1) for i, (value, _, item) in enumerate(found)]
    return sorted(out)


def _texts() -> list[tuple]:
    pick = random.Random(4)
    words = [f"{a}{b}" for a in ("wo", "Ra", "né", "ÉT", "字", "x") for b in ("da", "BE", "ci", "ß", "")]
    ends = ["", ".", ",", "-", "!\n", "\t", "-wo"]
    rows = []
    for i in range(300):
        text = " ".join(pick.choice(words[:3 + i % 27]) + pick.choice(ends) for _ in range(pick.randint(0, 25)))
        rows.append((text, pick.choice(["en", "fr", None]), pick.choice(["a", "a", "a", "b", "ç", None])))
    return rows + [(None, "en", "only null"), ("", "zz", "x"), ("1 2", "zz", "y"), ("a b a", "one", "s"), rows[0], rows[0]]


@pytest.mark.parametrize("held", [500_000, 0])
def test_equals_plain_version(spark, monkeypatch, held):
    monkeypatch.setattr(divergence, "BLOCK_CELLS", 30)
    monkeypatch.setattr(divergence, "HELD_COUNTS", held)
    rows = _texts()
    df = spark.createDataFrame(rows, "text string, lang string, source string").repartition(5)
    got = source_divergence(df, least_documents=12, top_terms=5)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == _plain(rows, 12, 5)


def test_texts_that_differ_in_case_and_signs_share_chunks(spark):
    df = spark.createDataFrame([("Word, word! wo-Wo WORD. 12 34", "en", "a"), ("word;", "en", "a")], "text string, lang string, source string")
    rows = {(r.chunk, r.n, r.docs) for r in divergence.count_chunks(df.coalesce(1)).collect()}
    assert rows == {("", 0, 0), ("word", 4, 2), ("wo-wo", 1, 0), ("wo", 0, 1)}


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0

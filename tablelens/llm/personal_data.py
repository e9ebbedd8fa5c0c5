"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Plain patterns find what is written in a standard way. A character-level tagger then looks
for what they miss, such as a phone number without its country code or an address with
"(at)" for the sign. It learns from the corpus: spans that the patterns find, in their
context and partly rewritten in such other ways, are its labels.

The tagger reads every stretch around a digit, an at sign or the word "at", since none of these data lacks
all three. A stretch is cut into windows that overlap by half. Each window is decoded on its own;
then the spans of all windows of a text are reconciled: overlapping ones of a kind become one, and
a span stays if it passes the checks of its kind, cuts no word or number, and overlaps no earlier one.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.llm.ngrams import symbol_table, symbols
from tablelens.llm.tagger import Tagger
from tablelens.session import ship_python_code

KINDS = ("email", "ip", "card", "phone")
WINDOW, REACH = 96, 28
# How often a found span also appears in another way among the examples.
REWRITTEN = 3
SIGNS = "@.+-()[] /:_%\n"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
PAD, DIGIT, CAPITAL, OTHER_LETTER, OTHER = range(5)

# A match starts where its run of characters does, so a long run without a match is read once.
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NEAR = re.compile(r"[0-9@]|\bat\b", re.I)
AT_WORD, DOT_WORD = re.compile(r"@|\bat\b"), re.compile(r"\.|\bdot\b")


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def digits_of(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def luhn(digits: list[int]) -> bool:
    return sum(digits[-1::-2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2]) % 10


def valid(kind: str, text: str) -> bool:
    """Whether a span of a kind can be real."""
    digits = digits_of(text)
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    return len(AT_WORD.findall(text.lower())) == 1 and DOT_WORD.search(text.lower()) is not None


def emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def plain_spans(text: str) -> list[Span]:
    """What the patterns find, by start. Per kind, matches are leftmost and don't overlap; those that fail the checks
    of the kind are dropped as a whole."""
    found = [Span(start, 0, end) for start, end in emails(text)]
    for kind, pattern in PATTERNS.items():
        found += [Span(m.start(), KINDS.index(kind), m.end()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return sorted(found)


def covered(spans: list[Span], length: int) -> np.ndarray:
    """How many of the first n characters lie in spans, for every n up to ``length``."""
    inside = np.zeros(length + 1, dtype=np.int64)
    for start, _, end in spans:
        inside[start + 1:end + 1] = 1
    return np.cumsum(inside)


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Parts of a text within REACH of a digit, an at sign or the word."""
    start = end = None
    for match in NEAR.finditer(text):
        if end is None or match.start() - REACH > end:
            if end is not None:
                yield start, end
            start = max(match.start() - REACH, 0)
        end = min(match.end() + REACH, len(text))
    if end is not None:
        yield start, end


def _symbol(char: str, category: str) -> int:
    if char in LETTERS:
        return OTHER + 1 + LETTERS.index(char)
    if char in SIGNS:
        return OTHER + 1 + len(LETTERS) + SIGNS.index(char)
    if "0" <= char <= "9":
        return DIGIT
    return CAPITAL if category == "Lu" else OTHER_LETTER if category[0] == "L" else OTHER


def padded(parts: list[str], table: np.ndarray) -> np.ndarray:
    out = np.full((len(parts), WINDOW), PAD, dtype=np.int64)
    for row, part in zip(out, parts):
        row[:len(part)] = symbols(part, table, ())
    return out


def allowed_tags() -> np.ndarray:
    """Tag 0 is outside; a kind has one tag for its first character and one for the others."""
    tags = np.arange(1 + 2 * len(KINDS))
    inner = (tags > 0) & (tags % 2 == 0)
    return ~inner[None, :] | ((tags[:, None] == tags[None, :]) | (tags[:, None] == tags[None, :] - 1))


def tags_of(spans: list[Span]) -> np.ndarray:
    tags = np.zeros(WINDOW, dtype=np.int64)
    for start, kind, end in spans:
        tags[start:end] = 2 * kind + 2
        tags[start:start + 1] = 2 * kind + 1
    return tags


def rewritten(kind: str, text: str, pick: random.Random) -> str:
    """The same data in a way that the patterns don't know."""
    if kind == "email":
        at, dot = pick.choice([(" at ", " dot "), (" (at) ", " (dot) "), ("(at)", "."), (" [at] ", " [dot] "), ("[at]", "."), (" @ ", ".")])
        name, domain = text.split("@")
        return name + at + domain.replace(".", dot)
    if kind == "phone":
        digits = "".join(map(str, digits_of(text)))[-10:]
        return pick.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "({}) {} {}", "{}/{}-{}"]).format(digits[:3], digits[3:6], digits[6:])
    return text.replace(".", pick.choice([" . ", "[.]"])) if kind == "ip" else " - ".join(re.findall(".{1,4}", re.sub("[^0-9]", "", text)))


def examples(snippets: pd.DataFrame, seed: int = 5) -> tuple[list[str], np.ndarray]:
    """Windows with their tags, from (kind, before, span, after): as written and, if there is a span, rewritten."""
    pick, parts, tags = random.Random(seed), [], []
    for kind, before, span, after in snippets.itertuples(index=False):
        for text in [span, *(rewritten(kind, span, pick) for _ in range(REWRITTEN))] if kind else [span]:
            lead = before[-pick.randint(0, len(before)):] if before else ""
            part = (lead + text + after)[:WINDOW]
            own = [Span(len(lead), KINDS.index(kind), min(len(lead) + len(text), WINDOW))] if kind else []
            others = [s for s in plain_spans(part) if not any(s.start < o.end and o.start < s.end for o in own)]
            parts.append(part)
            tags.append(tags_of(others + own))
    return parts, np.array(tags)


def learn_tagger(documents: DataFrame, *, text: str = "text", per_kind: int = 250) -> Tagger | None:
    """Train on at most ``per_kind`` different spans of each kind, and as many stretches without any, out of all
    documents. None if no document has a span."""
    ship_python_code()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for t in batch[text].dropna():
                found = plain_spans(t)
                inside = covered(found, len(t))
                rows += [(KINDS[k], t[max(s - REACH, 0):s], t[s:e], t[e:e + REACH]) for s, k, e in found if e - s < WINDOW - REACH]
                rows += [("", "", t[start:min(end, start + WINDOW)], "") for start, end in stretches(t) if inside[start] == inside[end]]
            yield pd.DataFrame(rows, columns=["kind", "before", "span", "after"], dtype=object)

    order = Window.partitionBy("kind").orderBy(F.xxhash64("span"), "span")
    chosen = (documents.select(text).mapInPandas(cut, "kind string, before string, span string, after string")
              .groupBy("kind", "span").agg(F.min(F.struct("before", "after")).alias("context"))
              .withColumn("n", F.row_number().over(order)).filter(F.col("n") <= per_kind)
              .select("kind", "context.before", "span", "context.after").toPandas().sort_values(["kind", "span"]))
    if not chosen["kind"].astype(bool).any():
        return None
    parts, tags = examples(chosen)
    tagger = Tagger(OTHER + 1 + len(LETTERS) + len(SIGNS), allowed_tags())
    tagger.fit(padded(parts, symbol_table(_symbol).astype(np.int64)), tags)
    return tagger


def tagged_spans(texts: list[str], tagger: Tagger, table: np.ndarray, batch: int = 256) -> list[list[Span]]:
    """What the tagger finds in each text, reconciled over its windows."""
    places = [(i, at) for i, text in enumerate(texts) for start, end in stretches(text)
              for at in range(start, max(end - WINDOW // 2, start + 1), WINDOW // 2)]
    seen: list[list[Span]] = [[] for _ in texts]
    for first in range(0, len(places), batch):
        some = places[first:first + batch]
        tags = tagger.decode(padded([texts[i][at:at + WINDOW] for i, at in some], table))
        for (i, at), row in zip(some, tags):
            for start in np.flatnonzero(row % 2 == 1):
                inner = row[start + 1:] != row[start] + 1
                end = start + 1 + (int(inner.argmax()) if inner.any() else len(inner))
                seen[i].append(Span(at + int(start), int(row[start]) // 2, min(at + end, len(texts[i]))))
    out = []
    for spans in seen:
        whole: list[Span] = []
        for span in sorted(spans, key=lambda s: (s.kind, s.start)):
            if whole and whole[-1].kind == span.kind and span.start < whole[-1].end:
                whole[-1] = whole[-1]._replace(end=max(span.end, whole[-1].end))
            else:
                whole.append(span)
        out.append(sorted(whole))
    return out


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def personal_data(text: Column, tagger: Tagger | None) -> Column:
    """Struct of what a text holds: the number of spans of each kind that the patterns find (``n_email``, ``n_ip``,
    ``n_card``, ``n_phone``), a SHA-256 digest of their list (``base_sha256``), and the list of all spans, those of the
    tagger included (``spans``), as ``kind:start:end`` in characters, by start.

    A null text counts as empty. Without a tagger, ``spans`` are those of the patterns."""
    ship_python_code()
    counts = [f"n_{kind}" for kind in KINDS]

    @F.pandas_udf(", ".join(f"{c} bigint" for c in counts) + ", base_sha256 string, spans string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = symbol_table(_symbol)
        for batch in batches:
            texts = batch.fillna("").tolist()
            more = tagged_spans(texts, tagger, table) if tagger else [[]] * len(texts)
            rows = []
            for t, tagged in zip(texts, more):
                base, added = plain_spans(t), []
                inside = covered(base, len(t)) if tagged else None
                for span in tagged:
                    start, kind, end = span
                    whole = not (t[start - 1:start].isalnum() or t[end:end + 1].isalnum())
                    clear = inside[start] == inside[end] and not (added and added[-1].end > start)
                    if whole and clear and valid(KINDS[kind], t[start:end]):
                        added.append(span)
                listed = written(base)
                rows.append((*(sum(s.kind == k for s in base) for k in range(len(KINDS))),
                             hashlib.sha256(listed.encode()).hexdigest(), written(sorted(base + added)) if added else listed))
            yield pd.DataFrame(rows, columns=[*counts, "base_sha256", "spans"])

    return find(text)

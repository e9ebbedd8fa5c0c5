"""Main text of web pages, told from boilerplate by what a host repeats.

Markup and text are told apart first. Text inside a page's article (or main element) is
its content, however often other pages quote it. All other text, with or without a
telling tag, joins the token stream of its page. The streams of a host's pages are laid
end to end and their suffixes ranked by prefix doubling, as for a suffix array. Suffixes
that agree in ``RUN`` tokens or more on distinct pages are boilerplate, and the tokens
they cover go. A large host is ranked in shards, and the runs that its shards have in common
are found by a number for each run, so the result doesn't depend on the shards. Of a page without an article, the unique runs left are its text,
unless their markup says menu, footer, advert, form or comment.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.session import ship_python_code

RUN = 8
SHARD_PAGES = 20_000

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^>"'])*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.I | re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose end tags are often missing; they never hold a part of a page on their own.
LOOSE = INLINE | VOID | frozenset("p li dt dd td th tr option h1 h2 h3 h4 h5 h6".split())
CONTENT = frozenset(["article", "main"])
NEVER_FRAME = CONTENT | {"html", "body"}
FRAME = frozenset("nav footer aside form menu dialog button select fieldset head".split())
FRAME_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|sponsored|promo|banner|cookies?|consent|notice|notification|"
    r"alert|popup|modal|overlay|nav|navbar|navigation|menu|breadcrumbs?|footer|contentinfo|sidebar|"
    r"complementary|widget|related|share|sharing|social|newsletter|subscribe|subscription|login|search|comments?|"
    r"replies|disqus)(?:$|[\s_-])", re.I)
# Inside an article these name its own headline.
HEADER_WORDS = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?:$|[\s_-])", re.I)


def _is_frame(tag: str, attributes: str, in_content: bool) -> bool:
    if tag in NEVER_FRAME:
        return False
    if tag in FRAME or tag == "header" and not in_content:
        return True
    found = ATTRIBUTE.findall(attributes) if attributes else ()
    return any(name.lower() == "hidden" or (name.lower() == "aria-hidden" and "true" in values)
               or FRAME_WORDS.search(" ".join(values))
               or not in_content and HEADER_WORDS.search(" ".join(values)) for name, *values in found)


def page_blocks(page: str) -> tuple[list[str], list[int], list[str], list[bool]]:
    """Blocks of a page: those of its article, how many others come before each, the others, and which of them have
    telling markup.

    An element around an article or main element is no frame part, whatever its markup says; only inside an
    article, where further ones are comments or teasers, it stays one."""
    content, places, others, marked, piece = [], [], [], [], []
    # Tag, inside the article or main element, inside an article, inside a frame part
    open_tags: list[tuple[str, bool, bool, bool]] = []
    inside = in_article = framed = False
    frame_start = 0  # the first of the other blocks in the outermost open frame part
    at = 0

    def close() -> None:
        # References are decoded before white space is, so that &nbsp; counts as white space.
        text = " ".join(html.unescape("".join(piece)).split())
        piece.clear()
        if text and inside and not framed:
            content.append(text)
            places.append(len(others))
        elif text:
            others.append(text)
            marked.append(framed)

    for match in MARKUP.finditer(page):
        piece.append(page[at:match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag or tag in INLINE:
            if tag == "br":
                piece.append(" ")
            if not (tag and not match[2] and tag not in VOID and match[4] and _is_frame(tag, match[4], inside)):
                continue
        close()
        if match[2]:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if depth is not None:
                _, inside, in_article, framed = open_tags[depth]
                del open_tags[depth:]
        elif tag not in VOID:
            frame = _is_frame(tag, match[4], inside)
            if tag in CONTENT and framed and not in_article:
                marked[frame_start:] = [False] * (len(marked) - frame_start)
                open_tags = [(*kept, False) for *kept, _ in open_tags]
                framed = False
            if tag not in LOOSE or frame:
                open_tags.append((tag, inside, in_article, framed))
                if frame and not framed:
                    frame_start = len(others)
                inside, in_article, framed = inside or tag in CONTENT, in_article or tag == "article", framed or frame
    piece.append(page[at:])
    close()
    return content, places, others, marked


def covered_tokens(streams: list[list[str]]) -> list[np.ndarray]:
    """Per page, which tokens lie in a run of ``RUN`` or more that another page has too. Each stream is a page's
    blocks; the end of a block is a token of its own, so that lists of short blocks count as runs."""
    tokens = [t for blocks in streams for block in blocks for t in (*block.split(" "), "\n")]
    sizes = np.array([sum(b.count(" ") + 2 for b in blocks) for blocks in streams], dtype=np.int64)
    page, n = np.repeat(np.arange(len(streams)), sizes), len(tokens)
    if not n:
        return [np.empty(0, dtype=bool) for _ in streams]
    rank, step = np.unique(np.array(tokens, dtype=object), return_inverse=True)[1] + 1, 1
    stop = np.repeat(np.cumsum(sizes), sizes)
    while step < RUN:
        after = np.arange(n) + step
        follower = np.where(after < stop, rank[np.minimum(after, n - 1)], 0)
        rank = np.unique(rank * (n + 1) + follower, return_inverse=True)[1] + 1
        step *= 2
    first, last = np.full(n + 2, n), np.full(n + 2, -1)
    np.minimum.at(first, rank, page)
    np.maximum.at(last, rank, page)
    starts = (first[rank] != last[rank]) & (np.arange(n) + RUN <= stop)
    edges = np.zeros(n + RUN + 1, dtype=np.int64)
    np.add.at(edges, np.flatnonzero(starts), 1)
    np.add.at(edges, np.flatnonzero(starts) + RUN, -1)
    return np.split(np.cumsum(edges)[:n] > 0, np.cumsum(sizes)[:-1])


def first_runs(streams: list[list[str]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per page, where runs of ``RUN`` tokens start that no earlier page has, and a number for each, which is the same
    wherever the run stands."""
    runs = []
    for blocks in streams:
        number, step = pd.util.hash_array(np.array([t for b in blocks for t in (*b.split(" "), "\n")], dtype=object)), 1
        while step < RUN:
            mixed = (number ^ number >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)
            number, step = mixed[:-step] + number[step:], step * 2
        runs.append(number.view(np.int64))
    sizes = np.array([len(r) for r in runs], dtype=np.int64)
    page = np.repeat(np.arange(len(runs)), sizes)
    _, first, same = np.unique(np.concatenate([np.empty(0, dtype=np.int64), *runs]), return_index=True, return_inverse=True)
    new = np.split(page[first][same] == page, np.cumsum(sizes)[:-1])
    return [(np.flatnonzero(n), r[n]) for r, n in zip(runs, new)]


def unique_runs(content: list[str], places: list[int], others: list[str], marked: list[bool],
                covered: np.ndarray | None) -> str:
    """The text of a page in its order: the article, and what is left of unmarked other blocks without covered tokens."""
    kept, at, done = [], 0, 0
    for i, (block, is_marked) in enumerate(zip(others, marked)):
        while done < len(content) and places[done] <= i:
            kept.append(content[done])
            done += 1
        words = block.split(" ")
        if not is_marked:
            left = words if covered is None else [w for w, c in zip(words, covered[at:at + len(words)]) if not c]
            kept += [" ".join(left)] if left else []
        at += len(words) + 1
    return "\n".join(kept + content[done:])


def _host(url: Column) -> Column:
    return F.lower(F.nullif(F.regexp_extract(url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def main_text(pages: DataFrame, *, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Extract the main text of every page: (key, url, text, n_chars).

    White space inside a block becomes one space; blocks are joined by a line break in page order. A page
    without text, an empty and a null one give an empty text. Pages of one host with the same text outside
    their articles count as one page, so a copy of a page isn't boilerplate. A page without a host in its URL
    is compared with none. A host of more than ``SHARD_PAGES`` pages is cut into shards for many tasks, which
    changes nothing in the result. Repeated keys stay separate rows.
    """
    ship_python_code()

    @F.pandas_udf("content array<string>, places array<int>, others array<string>, marked array<boolean>")
    def parse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([page_blocks(t or "") for t in texts], columns=["content", "places", "others", "marked"])

    parsed = (pages.select(F.col(key).alias("_key"), F.col(url).alias("_url"), parse(page).alias("_p"))
              .select("_key", "_url", "_p.*", _host(F.col("_url")).alias("host"))
              .withColumn("stream", F.xxhash64("others")))
    streams = parsed.filter("host is not null and size(others) > 0").groupBy("host", "stream").agg(
        F.any_value("others").alias("others"))
    # From URLs alone, so that no page is parsed for it.
    shards = (pages.select(_host(F.col(url)).alias("host")).dropna()
              .groupBy("host").agg(F.ceil(F.count("*") / SHARD_PAGES).alias("shards")))
    dealt = streams.join(shards, "host").withColumn("shard", F.pmod("stream", "shards"))

    def cover(shard: pd.DataFrame) -> pd.DataFrame:
        covered = covered_tokens([list(x) for x in shard["others"]])
        return pd.DataFrame({"host": shard["host"], "stream": shard["stream"],
                             "covered": [np.packbits(c).tobytes() for c in covered]})

    repeated = dealt.groupBy("host", "shard").applyInPandas(cover, "host string, stream bigint, covered binary")

    def first(shard: pd.DataFrame) -> pd.DataFrame:
        places, runs = zip(*first_runs([list(x) for x in shard["others"]]))
        return shard[["host", "shard", "stream"]].assign(places=places, runs=runs)

    # A shard names each of its runs on one page only: where others of the shard have it too, it is covered already.
    run = Window.partitionBy("host", "run")
    across = (dealt.where("shards > 1").groupBy("host", "shard")
              .applyInPandas(first, "host string, shard bigint, stream bigint, places array<int>, runs array<bigint>")
              .select("host", "shard", "stream", F.inline(F.arrays_zip("places", "runs")).alias("place", "run"))
              .withColumn("shared", F.min("shard").over(run) < F.max("shard").over(run)).where("shared")
              .groupBy("host", "stream").agg(F.collect_list("place").alias("starts")))

    def flags(covered: bytes | None, starts: np.ndarray | None) -> np.ndarray | None:
        if covered is None:
            return None
        found = np.unpackbits(np.frombuffer(covered, dtype=np.uint8)).astype(bool)
        if starts is not None:
            found[(np.asarray(starts)[:, None] + np.arange(RUN)).ravel()] = True
        return found

    @F.pandas_udf("string")
    def whole(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for *parts, covered, starts in batches:
            yield pd.Series([unique_runs(*map(list, p), c) for *p, c in zip(*parts, map(flags, covered, starts))], dtype=object)

    return (parsed.join(repeated.join(across, ["host", "stream"], "left"), ["host", "stream"], "left")
            .select(F.col("_key").alias(key), F.col("_url").alias(url),
                    whole("content", "places", "others", "marked", "covered", "starts").alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))

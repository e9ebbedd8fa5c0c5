"""How far the sources of a corpus differ in their words, per language.

Texts are factored into chunks: words in small letters, with their hyphens. Tasks count chunks (``count_chunks``),
each distinct chunk of the whole corpus is cut into terms once, and its terms are joined back to the counts. The
numbers of occurrences add up exactly. Those of documents would not, since a document can hold a term in several
chunks ("word" and "word-play"), so a document counts for each of its terms instead.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.session import ship_python_code, write_and_reread

# Terms are runs of letters: ASCII letters, here made small, and every character beyond ASCII. Hyphens join terms
# to chunks; all other signs end a chunk, like white space. The table is for UTF-8, byte by byte.
HYPHEN = b"-"
FOLDED = bytes(c if c > 127 or c == ord(HYPHEN) else ord(chr(c).lower()) if chr(c).isalpha() else ord(" ") for c in range(256))
SCALE, PRIOR = 1_000_000_000, 5
# Counts that a task holds before it hands them on.
HELD_COUNTS = 800_000
# Cells of a matrix of sources by terms.
BLOCK_CELLS = 250_000


def count_chunks(texts: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each chunk by lang and source, and the documents ``docs`` that hold it as a term, as partial
    counts of the tasks. Every pair of lang and source also has a row with the empty chunk, which no text holds."""
    ship_python_code()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def hand_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (times, docs) in found.items():
                times.update(dict.fromkeys(docs, 0))
                chunks = list(times)
                size = len(chunks) + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * size), pa.array([source] * size),
                     pa.array([b"", *chunks], pa.binary()).cast(pa.string()),
                     pa.array([0, *times.values()], pa.int64()), pa.array([0, *map(docs.__getitem__, chunks)], pa.int64())],
                    ["lang", "source", "chunk", "n", "docs"])
            found.clear()

        held = 0
        for batch in batches:
            langs, sources, rows = (batch.column(i) for i in range(3))
            for lang, source, text in zip(langs.to_pylist(), sources.to_pylist(), rows.cast(pa.binary())):
                words, (times, docs) = text.as_py().translate(FOLDED), found[lang, source]
                chunks = words.split()
                held -= len(times)
                times.update(chunks)
                docs.update(set(words.replace(HYPHEN, b" ").split() if HYPHEN in words else chunks))
                held += len(times)
                if held > HELD_COUNTS:
                    yield from hand_on()
                    held = 0
        yield from hand_on()

    return texts.select("lang", "source", "text").mapInArrow(
        count, "lang string, source string, chunk string, n bigint, docs bigint")


def source_terms(texts: DataFrame, least_documents: int) -> tuple[DataFrame, DataFrame]:
    """From texts (lang, source, text): every (lang, source), and the occurrences ``count`` of each (lang, source,
    term), for terms in at least ``least_documents`` texts of their lang."""
    counts = write_and_reread(count_chunks(texts).groupBy("chunk", "lang", "source")
                              .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    groups = counts.filter("chunk = ''").select("lang", "source")
    chunks = counts.filter("chunk <> ''")
    terms = (chunks.select("chunk").distinct().select("chunk", F.explode(F.split("chunk", HYPHEN.decode())).alias("term"))
             .filter("term <> ''").groupBy("chunk", "term").agg(F.count("*").alias("times")))
    by_source = write_and_reread(
        chunks.join(terms, "chunk").groupBy("lang", "source", "term")
        .agg(F.sum(F.col("n") * F.col("times")).alias("count"), F.sum("docs").alias("docs")))
    kept = by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= least_documents)
    return groups, by_source.select("lang", "source", "term", "count").join(kept.select("lang", "term"), ["lang", "term"])


def share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (count + PRIOR) / (total + PRIOR * terms)), in whole numbers of any size."""
    whole = lambda c: c.cast("decimal(19,0)")
    return 1 + F.call_function("div", whole(F.lit(SCALE)) * whole(count + PRIOR), whole(total + PRIOR * terms))


def block_distances(rows: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Per pair of sources (a < b), the sum over the terms of a block of the differences of their shares. ``rows`` has
    (source, term, p), ``sources`` every source with the share ``absent`` of a term that it lacks."""
    sources = sources.sort_values("source")
    names = sources["source"].to_numpy()
    of_term, terms = pd.factorize(rows["term"])
    shares = np.repeat(sources["absent"].to_numpy(dtype=np.int64)[:, None], len(terms), axis=1)
    shares[pd.Index(names).get_indexer(rows["source"]), of_term] = rows["p"]
    # The last source has none after it, which leaves an empty part of the right types.
    return pd.concat([pd.DataFrame({"lang": sources["lang"].iloc[0], "a": name, "b": names[i + 1:],
                                    "value": np.abs(shares[i + 1:] - shares[i]).sum(axis=1)}).astype({"lang": object, "a": object})
                      for i, name in enumerate(names)])


def source_divergence(documents: DataFrame, *, least_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """Audit the sources of ``documents`` (text, lang, source) against each other and against their language.

    Terms are runs of letters in lower case (A to Z only); a language keeps those in at least ``least_documents``
    of its documents. Each source gives every kept term a smoothed share of its words, in billionths. Returns (lang,
    source, part, item, value, rank), the largest values first, ties by item:

    * part ``pair``: another source of the language, and the sum of all differences of their shares;
    * part ``term``: the ``top_terms`` terms that the source uses more than its language does, and by how much.

    Null text, lang and source count as empty ones. A source without any term still has its pairs. Repeated rows
    are documents of their own. An empty table gives no rows.
    """
    texts = documents.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    groups, kept = source_terms(texts, least_documents)
    kept = write_and_reread(kept)
    of_lang = kept.groupBy("lang", "term").agg(F.sum("count").alias("all"))
    langs = groups.groupBy("lang").agg(F.count("*").alias("sources")).join(
        of_lang.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("words")), "lang", "left")
    totals = write_and_reread(
        groups.join(kept.groupBy("lang", "source").agg(F.sum("count").alias("own")), ["lang", "source"], "left")
        .join(langs, "lang").fillna(0, ["own", "terms", "words"])
        .withColumn("blocks", F.ceil(F.greatest(F.col("terms") * F.col("sources"), F.lit(1)) / BLOCK_CELLS)))
    shares = (kept.join(totals.select("lang", "source", "own", "terms", "words", "blocks"), ["lang", "source"])
              .withColumn("p", share(F.col("count"), F.col("own"), F.col("terms"))))
    spread = (shares.withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks"))).select("lang", "block", "source", "term", "p"))
    absent = F.when(F.col("terms") > 0, share(F.lit(0), F.col("own"), F.greatest("terms", F.lit(1)))).otherwise(0)
    everyone = totals.select("lang", "source", absent.alias("absent"),
                             F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"))
    ship_python_code()
    pairs = (spread.groupBy("lang", "block").cogroup(everyone.groupBy("lang", "block"))
             .applyInPandas(block_distances, "lang string, a string, b string, value bigint")
             .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    ends = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                             F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = (pairs.select("lang", ends.alias("end"), "value")
             .select("lang", "end.source", F.lit("pair").alias("part"), "end.item", "value"))
    terms = (shares.join(of_lang, ["lang", "term"])
             .withColumn("value", F.col("p") - share(F.col("all"), F.col("words"), F.col("terms"))).filter("value > 0")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    return (pairs.withColumn("rank", F.row_number().over(order))
            .union(terms.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms)))

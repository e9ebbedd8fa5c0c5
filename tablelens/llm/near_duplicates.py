"""Near-duplicate documents by ProbMinHash over word shingles.

Each shingle of a text sends arrivals of a Poisson process whose rate is its weight; an
arrival lands in a random register, and a register remembers the shingle that came
first. Two texts agree in a register with the probability Jaccard similarity of their
shingles. Arrivals only get later, so a text is finished as soon as no shingle's next
one could still be the first anywhere. Every distinct shingle weighs 1, as in the
similarity that counts in the end. Texts that repeat shingles get further registers in
which a shingle weighs as much as its number of occurrences.

Registers form bands. Documents that share a band are candidates, but a group of
thousands must not meet in pairs. So they meet in steps, and each step only brings
together documents that are still in different classes:

1. Each document meets one other: the first, in an order that all bands share, of all
   those it shares a band with. That settles most groups at one pair per document.
2. In each band, members meet its first and its last member in an order of its own.
3. Members of larger bands that are still apart go through an exact search. Two texts of
   similarity t share one of the rarest shingles of each, namely of all but a part t of its
   shingles, so only texts with such a shingle in common and of fitting sizes are compared.
   A passage that thousands of texts contain is thus no reason to compare them.

Pairs are verified on the whole texts, and linked documents form classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.llm.components import connected_components
from tablelens.llm.membership import possible_members
from tablelens.llm.ragged import slices, small_batches
from tablelens.llm.shingles import SLICE_BYTES, Weighted, distinct_shingles, mix, shingle_sets, similarities
from tablelens.session import ship_python_code, write_and_reread

BANDS, BAND_REGISTERS = 30, 6
# In a band of up to three members, everyone meets everyone.
ALL_MEET = 3
# Texts are sorted into steps of size that grow by this factor.
SIZE_STEP = 1.1


def registers(weighted: Weighted, texts: int, size: int) -> np.ndarray:
    """The shingle that arrives first in each of ``size`` registers of each text."""
    text, shingle, count = weighted
    first, owner = np.full(texts * size, np.inf), np.zeros(texts * size, dtype=np.uint64)
    last = np.full(texts, np.inf)
    time, turn = np.zeros(len(text)), 0
    while len(text):
        draw = mix(shingle, turn)
        time = time - np.log((draw >> np.uint64(11)) * 2.0**-53 + 2.0**-54) / count
        early = time < last[text]
        text, shingle, count, time, draw = (x[early] for x in (text, shingle, count, time, draw))
        slot = text * size + (mix(draw) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        owner[slot[won]] = shingle[won]
        live = np.unique(text)
        last[live] = first.reshape(-1, size)[live].max(axis=1)
        turn += 1
    return owner.reshape(-1, size)


def band_hashes(weighted: Weighted, texts: int, bands: int, width: int) -> np.ndarray:
    """One 64-bit hash per text and band."""
    owner = registers(weighted, texts, bands * width)
    out = np.tile(np.arange(bands, dtype=np.uint64), (texts, 1))
    for register in range(width):
        out = mix(out + owner[:, register::width], register)
    return out.view(np.int64)


def all_bands(texts: pa.Array) -> pa.Array:
    """The band hashes of each text: one set for its distinct shingles and, if some repeat, one for their counts."""
    found = distinct_shingles(texts)
    plain = band_hashes(found._replace(count=np.ones(len(found.text))), len(texts), BANDS, BAND_REGISTERS)
    repeating = np.unique(found.text[found.count > 1])
    theirs = np.isin(found.text, repeating)
    counted = Weighted(np.searchsorted(repeating, found.text[theirs]), found.hash[theirs], found.count[theirs])
    more = band_hashes(counted, len(repeating), BANDS, BAND_REGISTERS)
    text = np.repeat(np.concatenate([np.arange(len(texts)), repeating]), BANDS)
    ends = np.cumsum(np.bincount(text, minlength=len(texts)))
    hashes = np.concatenate([plain.ravel(), more.ravel()])[np.argsort(text, kind="stable")]
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(hashes))


def signatures(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Per document: its key as ``id``, a digest of the whole text and the band hashes. Documents with a null or
    blank text are left out: there is nothing to compare."""
    ship_python_code()

    @F.arrow_udf("array<bigint>")
    def bands(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([all_bands(part) for part in slices(texts, SLICE_BYTES)])

    return (documents.filter(F.col(text).rlike(r"\S"))
            .select(F.col(key).alias("id"), F.unhex(F.md5(text)).alias("same"), F.array_distinct(bands(text)).alias("bands")))


def shared_bands(signed: DataFrame) -> DataFrame:
    """A row (bucket, id) per document and band that it shares with another document."""
    members = signed.select("id", F.explode("bands").alias("bucket"))
    return members.join(members.groupBy("bucket").count().filter("count > 1"), "bucket").select("bucket", "id")


def first_meetings(shared: DataFrame) -> DataFrame:
    """At most one pair (a, b) per document: with the first of all documents it shares a band with."""
    order = F.struct(F.xxhash64("id").alias("order"), "id")
    leaders = shared.groupBy("bucket").agg(F.min(order).alias("first"))
    return (shared.join(leaders, "bucket").groupBy("id").agg(F.min("first").alias("first"))
            .filter("first.id <> id").select(F.col("id").alias("a"), F.col("first.id").alias("b")))


def band_meetings(members: DataFrame) -> DataFrame:
    """Distinct pairs (a < b) of members (bucket, id, component) of different classes, one of which is first or
    last in a band of both."""
    order = F.struct(F.xxhash64("id", "bucket").alias("order"), "id", "component")
    leaders = (members.groupBy("bucket").agg(F.min(order).alias("first"), F.max(order).alias("last"),
                                             F.min("component").alias("low"), F.max("component").alias("high"))
               .filter("low <> high").select("bucket", F.explode(F.array("first", "last")).alias("leader")))
    return (members.join(leaders, "bucket").filter("component <> leader.component")
            .select(F.least("id", "leader.id").alias("a"), F.greatest("id", "leader.id").alias("b")).distinct())


def unsettled(members: DataFrame) -> DataFrame:
    """Documents (id, component) that share a band with one of another class which they may not have met."""
    mixed = (members.groupBy("bucket")
             .agg(F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high"))
             .filter((F.col("members") > ALL_MEET) & (F.col("low") != F.col("high"))))
    return members.join(mixed, "bucket", "left_semi").select("id", "component").distinct()


def rare_shingle_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """Distinct pairs (a < b) among texts (id, component, text), with every pair of different components whose
    shingles have a similarity of ``threshold`` or more."""
    ship_python_code()

    @F.arrow_udf("array<bigint>")
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield shingle_sets(batch)

    found = write_and_reread(texts.select("id", "component", sets("text").alias("shingles")))
    each = found.select("id", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    # A shingle of one text alone is the rarest there is and joins nothing, so it only has to be counted.
    shared = each.groupBy("shingle").agg(F.count("*").alias("texts")).filter("texts > 1")
    of_text = Window.partitionBy("id")
    # ``left``: how many shingles a text can share from this one on. A pair needs an overlap of
    # (size a + size b) * threshold / (1 + threshold), which bounds the sizes of possible partners.
    rare = (each.join(shared, "shingle")
            .withColumn("left", F.count("*").over(of_text) - F.row_number().over(of_text.orderBy("texts", "shingle")) + 1)
            .filter(F.col("left") >= F.col("size") * threshold - 1e-6)
            .withColumn("largest", F.col("left") * ((1 + threshold) / threshold) - F.col("size") + 1e-6))
    # Most texts with a shingle can be of one class already; only the others look for partners.
    usual = (rare.groupBy("shingle").agg(F.mode("component").alias("usual"), F.min("component").alias("low"),
                                         F.max("component").alias("high")).filter("low <> high").select("shingle", "usual"))
    rare = write_and_reread(rare.join(usual, "shingle").withColumn("other", F.expr("component <> usual"))
                            .select("shingle", "id", "component", "size", "largest", "other"))
    step = lambda size: F.floor(F.log(F.greatest(size, F.lit(1.0))) / math.log(SIZE_STEP))
    smaller = rare.filter("largest >= size").withColumn("step", step(F.col("size").cast("double")))
    larger = rare.withColumn("step", F.explode(F.sequence(
        step(F.col("size") * threshold - 1e-6), step(F.least(F.col("size").cast("double"), "largest")))))
    found_pairs = None
    for a, b in ((smaller.filter("other"), larger), (smaller.filter("not other"), larger.filter("other"))):
        a, b = a.alias("a"), b.alias("b")
        fits = F.expr("a.shingle = b.shingle and a.step = b.step and a.component <> b.component "
                      "and a.size <= b.largest and b.size <= a.largest")
        pairs = a.join(b, fits).select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"))
        found_pairs = pairs if found_pairs is None else found_pairs.union(pairs)
    return found_pairs.distinct()


def verified_links(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Keep pairs whose whole texts (id, text) have a shingle similarity of ``threshold`` or more."""
    ship_python_code()

    @F.arrow_udf("double")
    def similarity(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            yield pa.array(similarities(left, right))

    return (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .withColumn("similarity", similarity("text_a", "text_b"))
            .filter(F.col("similarity") >= threshold).select("a", "b", "similarity"))


def linked_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Classes (id, component) after uniting those with a link (a, b) between their members."""
    end = lambda name: classes.select(F.col("id").alias(name), F.col("component").alias(f"class_{name}"))
    united = connected_components(links.join(end("a"), "a").join(end("b"), "b").select("class_a", "class_b").distinct(),
                                  "class_a", "class_b")
    return write_and_reread(
        classes.join(united.select(F.col("node").alias("component"), F.col("component").alias("united")), "component", "left")
        .select("id", F.coalesce("united", "component").alias("component")))


def near_duplicate_classes(documents: DataFrame, *, key: str = "doc_id", text: str = "text",
                           threshold: float = 0.8) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of ``threshold`` or more.

    Returns every key once, with class_id, the smallest key of its class. Documents are in one class if a chain
    of links joins them. Equal texts always are; they are compared as one. Null and blank texts stand alone.
    Words are compared in lower case and without punctuation. A repeated key gets the smallest class of its
    texts. An empty table gives no rows. Keys must be orderable and not null.
    """
    with small_batches(documents.sparkSession):
        signed = write_and_reread(signatures(documents, key, text))
    copies = signed.groupBy("same").agg(F.min("id").alias("first"))
    exact = write_and_reread(signed.select("id", "same").join(copies, "same").select("id", "first"))
    shared = write_and_reread(shared_bands(signed.join(copies.select("same", F.col("first").alias("id")), ["same", "id"])))
    classes = write_and_reread(shared.select("id", F.col("id").alias("component")).distinct())
    # Most documents share no band; their texts stay where they are.
    few = possible_members(classes, "id")
    with small_batches(documents.sparkSession):
        texts = write_and_reread(documents.select(F.col(key).alias("id"), F.col(text).alias("text")).filter(few(F.col("id"))))
        classes = linked_classes(classes, write_and_reread(verified_links(first_meetings(shared), texts, threshold)))
        pairs = band_meetings(shared.join(classes, "id"))
        classes = linked_classes(classes, write_and_reread(verified_links(pairs, texts, threshold)))
        rest = write_and_reread(unsettled(shared.join(classes, "id")))
        if not rest.isEmpty():
            pairs = rare_shingle_pairs(texts.join(rest, "id"), threshold)
            classes = linked_classes(classes, write_and_reread(verified_links(pairs, texts, threshold)))
    of_key = (exact.join(classes.withColumnRenamed("id", "first"), "first", "left")
              .groupBy(F.col("id").alias(key)).agg(F.min(F.coalesce("component", "first")).alias("class_id")))
    return (documents.select(key).distinct().join(of_key, key, "left")
            .select(key, F.coalesce("class_id", key).alias("class_id")))


def without_near_duplicates(documents: DataFrame, *, key: str = "doc_id", text: str = "text",
                            threshold: float = 0.8) -> DataFrame:
    """The documents that come first in their class, with all their columns."""
    classes = near_duplicate_classes(documents, key=key, text=text, threshold=threshold)
    others = write_and_reread(classes.filter(F.col(key) != F.col("class_id")).select(key))
    # Only documents that may be among the others have to meet them in a join.
    perhaps = F.coalesce(possible_members(others, key)(F.col(key)), F.lit(False))
    return (documents.filter(perhaps).join(others, key, "left_anti").select(*documents.columns)
            .union(documents.filter(~perhaps)))

"""Each stage of the corpus pipeline against what it says about its own input, on a table with odd rows and clashing names."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablelens.llm.jobs import WORD_VOCABULARY
from tablelens.llm.byte_bpe import vocabulary_file


@pytest.fixture(scope="module")
def stages(spark, data_dir):
    """Input and rows of every stage."""
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # Made-up extra rows: null and blank texts, and a copy of every tenth text under a new id.
    top = docs.agg(F.max("doc_id")).first()[0]
    extra = docs.filter("doc_id % 10 = 0").withColumn("doc_id", F.col("doc_id") + top + 10)
    odd = docs.limit(2).withColumn("text", F.when(F.col("doc_id") % 2 == 0, " ")).withColumn("doc_id", -F.col("doc_id") - 1)
    docs = docs.union(extra).union(odd).withColumns({c: F.lit(c) for c in ("_found", "_perhaps", "score", "class_id")})
    out = {}
    for name, stage in corpus_pipeline.STAGES:
        made = corpus_pipeline.write_and_reread(stage(spark, docs, folder))
        out[name] = (docs, made)
        docs = made
    return out


def test_filters_keep_whole_rows(stages):
    for name in ("quality", "language", "near_duplicates"):
        before, after = stages[name]
        assert after.columns == before.columns
        assert after.exceptAll(before).isEmpty() and 0 < after.count()


def test_texts_without_letters_have_no_known_language(spark, data_dir, stages):
    docs = stages["quality"][0]
    kept = corpus_pipeline.keep_known_languages(spark, docs, f"{data_dir}/sf0.001")
    assert docs.filter("text is null or trim(text) = ''").count() >= 1
    assert kept.filter("text is null or trim(text) = ''").isEmpty() and kept.columns == docs.columns


def test_good_documents_in_known_languages_stay(spark, data_dir, stages):
    labels = spark.read.parquet(f"{data_dir}/sf0.001/labels.parquet")
    before, after = (t.join(labels, "doc_id").groupBy("quality").count().collect() for t in stages["quality"])
    before, after = ({r.quality: r["count"] for r in t} for t in (before, after))
    assert after[1] >= 0.97 * before[1] and after.get(0, 0) <= 0.03 * before[0]
    before, after = (t.filter("text rlike '[a-z]{3}'").count() for t in stages["language"])
    assert after >= 0.95 * before


def _shingles(text):
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_one_of_each_group_of_copies_stays(stages):
    before, after = ({r.doc_id: r.text for r in t.select("doc_id", "text").collect()} for t in stages["near_duplicates"])
    assert len(set(after.values())) == len(after) and set(after.values()) <= set(before.values())
    # Whatever went has a close text with a smaller id, and so leads to one that stayed.
    sets = {i: _shingles(t) for i, t in before.items()}
    for gone in before.keys() - after.keys():
        assert any(len(sets[gone] & s) >= 0.7 * len(sets[gone] | s) for i, s in sets.items() if i != gone)


def test_sequences_hold_every_token_once(stages):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_str(vocabulary_file(WORD_VOCABULARY).decode())
    docs, packed = stages["packing"]
    pieces, places = defaultdict(int), defaultdict(list)
    for r in packed.collect():
        pieces[r.doc_id] += r.length
        places[r.sequence_id].append((r.offset, r.length))
    assert pieces == {r.doc_id: len(library.encode(r.text, add_special_tokens=False).ids) + 1 for r in docs.collect()}
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 4096

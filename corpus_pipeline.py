"""Prepare a document corpus for training: keep good texts in a known language,
one of each group of near-duplicates, and pack them into token sequences.

Every stage takes ``(spark, docs, folder)`` and returns a table; its rows are
written and reread as the next stage's ``docs``. Stages pass whole texts to Python, so
they set the session's batches to a size in bytes that suits texts of any length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.byte_bpe import vocabulary_file
from tablelens.llm.jobs import WORD_VOCABULARY
from tablelens.llm.language import UNKNOWN, language, learn_languages
from tablelens.llm.near_duplicates import without_near_duplicates
from tablelens.llm.packing import pack_documents
from tablelens.llm.quality import learn_quality, quality_score
from tablelens.llm.ragged import BATCH_BYTES, TEXT_BATCH
from tablelens.session import write_and_reread
from tablelens.sources.tables import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier takes for good ones."""
    spark.conf.set(BATCH_BYTES, TEXT_BATCH)
    model = learn_quality(docs, spark.read.parquet(table_path(folder, "labels")))
    return docs.filter(quality_score(F.col("text"), model) >= 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is one of those in the corpus, more likely than not."""
    spark.conf.set(BATCH_BYTES, TEXT_BATCH)
    found = language(F.col("text"), learn_languages(docs))
    return docs.filter((found["lang_pred"] != UNKNOWN) & (found["score"] >= 0.5))


def keep_first_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id."""
    return without_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of a document in sequences of 4,096 tokens."""
    spark.conf.set(BATCH_BYTES, TEXT_BATCH)
    return pack_documents(docs, vocabulary_file(WORD_VOCABULARY))


STAGES = [
    ("quality", keep_good_texts),
    ("language", keep_known_languages),
    ("near_duplicates", keep_first_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for _, stage in STAGES:
        docs = write_and_reread(stage(spark, docs, folder))
    return docs

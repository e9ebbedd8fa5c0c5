"""Jobs over a folder of Parquet tables: documents, labels, embeddings and pages.

Each takes ``(spark, folder)`` and works on every row of its tables. Vocabulary
files come from the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.byte_bpe import encoding_digests, vocabulary_file
from tablelens.llm.divergence import source_divergence
from tablelens.llm.language import language, learn_languages
from tablelens.llm.near_duplicates import near_duplicate_classes
from tablelens.llm.packing import pack_documents
from tablelens.llm.page_text import main_text
from tablelens.llm.personal_data import learn_tagger, personal_data
from tablelens.llm.quality import learn_quality, quality_score
from tablelens.llm.vector_search import top_products
from tablelens.llm.word_bpe import token_counts
from tablelens.sources.tables import table_path

BYTE_VOCABULARY, WORD_VOCABULARY = "byte_bpe_multi_50k.tiktoken", "word_bpe_49k.json"
CONTEXT_TOKENS = 2_048
NEIGHBOURS = 20


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def held_out() -> Column:
    """A fixed third of the documents, which no classifier learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document: token count and digests of ids and decoded bytes."""
    texts = _documents(spark, folder).select("doc_id", "text")
    return encoding_digests(texts, "text", vocabulary_file(BYTE_VOCABULARY)).drop("text")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest doc_id."""
    return near_duplicate_classes(_documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best neighbours, by inner product, of every twentieth vector."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return top_products(vectors, F.col("vec_id") % 20 == 0, NEIGHBOURS)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return pack_documents(_documents(spark, folder), vocabulary_file(WORD_VOCABULARY))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labelled ones."""
    documents = _documents(spark, folder)
    labels = spark.read.parquet(table_path(folder, "labels"))
    model = learn_quality(documents, labels.filter(~held_out()))
    return (documents.select("doc_id", held_out().alias("held_out"), quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of 2,048 tokens."""
    texts = _documents(spark, folder).select("doc_id", "text")
    return token_counts(texts, "text", vocabulary_file(WORD_VOCABULARY), CONTEXT_TOKENS).drop("text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from two thirds of those with a known one."""
    documents = _documents(spark, folder)
    model = learn_languages(documents.filter(~held_out()))
    return (documents.select("doc_id", held_out().alias("held_out"), language(F.col("text"), model).alias("_l"))
            .select("doc_id", "held_out", "_l.lang_pred", "_l.score"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text(spark.read.parquet(table_path(folder, "pages")))


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, from each other and from the language."""
    return source_divergence(_documents(spark, folder))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    documents = _documents(spark, folder)
    found = personal_data(F.col("text"), learn_tagger(documents))
    return documents.select("doc_id", found.alias("_found")).select("doc_id", "_found.*")

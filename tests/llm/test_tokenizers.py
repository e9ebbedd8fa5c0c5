"""Both encoders against the libraries whose vocabularies they read."""

from __future__ import annotations

import json
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablelens.llm.byte_bpe import ByteBpe, encoding_digests, token_bytes, token_ids
from tablelens.llm.word_bpe import WordBpe, token_counts

LETTERS = "ab c\n\t  é'sdll0123٣!?$漢字\x1c\x85　🎉Σ́"
# Made-up texts: random signs, white space of every kind, long runs and strings that look like control tokens.
TEXTS = ["", " ", "a", "don't DON'T 'S", "ΑΣ ΟΔΟΣ Σ", "İstanbul", "a" * 3000, "ab" * 400, " " * 500 + "b", "é" * 300 + "x",
         "x<|endoftext|>y <|EndOfText|> <|startoftext|>", "one  two   three \n four\n\n five ",
         *("".join(random.Random(i).choices(LETTERS, k=i % 60)) for i in range(1500))]


def test_byte_bpe_equals_library_and_decodes(rank_file):
    tiktoken = pytest.importorskip("tiktoken")
    bpe = ByteBpe(rank_file)
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=bpe.ranks, special_tokens={})
    for text, ids in zip(TEXTS, bpe.encode(pa.array(TEXTS)).split(), strict=True):
        assert ids.tolist() == library.encode_ordinary(text)
        assert bpe.decode(ids.tolist()) == text.encode()


def test_word_bpe_equals_library(word_file):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_str(word_file.decode())
    for text, ids in zip(TEXTS, WordBpe(word_file).encode(pa.array(TEXTS)).split(), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_any_number_of_special_strings_is_recognised(word_file):
    tokenizers = pytest.importorskip("tokenizers")
    spec = json.loads(word_file)
    size = max(spec["model"]["vocab"].values()) + 1
    # Made-up control strings beside those of the vocabulary.
    more = [f"<|extra{i}|>" for i in range(15)]
    spec["added_tokens"] += [spec["added_tokens"][0] | {"id": size + i, "content": text} for i, text in enumerate(more)]
    spec["model"]["vocab"] |= {text: size + i for i, text in enumerate(more)}
    file = json.dumps(spec)
    library = tokenizers.Tokenizer.from_str(file)
    texts = ["".join(more), " ".join(reversed(more)), *("".join(random.Random(i).choices([*more, "a", "b ", "!"], k=12)) for i in range(200))]
    for text, ids in zip(texts, WordBpe(file.encode()).encode(pa.array(texts)).split(), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_columns(spark, rank_file, word_file):
    df = spark.createDataFrame([(1, "Hello there", "x"), (2, None, "y"), (2, "", None)], "id int, text string, n_tokens string")
    ids = df.select(token_bytes(token_ids(F.col("text"), rank_file), rank_file).alias("b")).collect()
    assert [bytes(r.b) for r in ids] == [b"Hello there", b"", b""]
    digests = encoding_digests(df, "text", rank_file)
    assert digests.columns == ["id", "text", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert [r.n_tokens for r in digests.collect()][1:] == [0, 0]
    assert encoding_digests(df.withColumn("_digests", F.lit(7)), "text", rank_file).first()["_digests"] == 7
    counted = token_counts(df, "text", word_file, 1).collect()
    assert [(r.n_bytes, r.n_tokens, r.over_limit) for r in counted] == [(11, 2, True), (0, 0, False), (0, 0, False)]
    assert token_counts(df.limit(0), "text", word_file, 1).count() == 0

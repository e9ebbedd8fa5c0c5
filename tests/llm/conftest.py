"""Vocabulary files for the tokenizer tests."""

from __future__ import annotations

import pytest

from tablelens.llm.byte_bpe import vocabulary_file


@pytest.fixture(scope="session")
def rank_file() -> bytes:
    return vocabulary_file("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="session")
def word_file() -> bytes:
    return vocabulary_file("word_bpe_49k.json")

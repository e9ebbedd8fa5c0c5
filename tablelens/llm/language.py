"""Language of a text by multinomial logistic regression on character n-grams.

Features are n-grams of letters in lower case, weighted by TF-IDF with document
frequencies of the whole learning corpus. The sparse model is trained by
follow-the-regularised-leader with an elastic-net penalty: weights that never earn
their keep stay exactly zero. A temperature, fitted on texts left out of the training,
turns its outputs into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.llm.ngrams import SPACE, gram_counts, learning_sample, shuffled, symbol_table, symbols
from tablelens.session import ship_python_code

LONGEST, BITS = 3, 15
UNKNOWN = "und"


def _letter(char: str, category: str) -> int:
    return ord(char.lower()[0]) if category[0] in "LM" else SPACE


def _grams(text: str | None, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return gram_counts(symbols(text or "", table, (SPACE,)), LONGEST, BITS)


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray
    idf: np.ndarray
    temperature: float

    def vector(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = np.log1p(counts) * self.idf[features]
        return values / max(np.linalg.norm(values), 1e-9)

    def probabilities(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(self.vector(features, counts) @ self.weights[features] / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def document_frequencies(texts: DataFrame, text: str) -> np.ndarray:
    """Number of texts that hold each feature, over the whole table, and the number of texts at the end. Tasks
    count on their own, so one row per task and feature is left to add up."""
    ship_python_code()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen = symbol_table(_letter), np.zeros((1 << BITS) + 1, dtype=np.int64)
        for batch in batches:
            for t in batch.column(0).to_pylist():
                seen[_grams(t, table)[0]] += 1
                seen[-1] += 1
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["feature", "n"])

    found = (texts.select(text).mapInArrow(count, "feature bigint, n bigint")
             .groupBy("feature").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros((1 << BITS) + 1, dtype=np.int64)
    out[found["feature"].to_numpy(dtype=np.int64)] = found["n"]
    return out


def fit_language(rows: pd.DataFrame, frequencies: np.ndarray, *, rate: float = 1.0, l1: float = 0.02, l2: float = 0.1,
                 rounds: int = 3) -> LanguageModel:
    """Fit to rows of (id, features, counts, label)."""
    languages = sorted(rows["label"].unique())
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1
    shape = (1 << BITS, len(languages))
    model = LanguageModel(languages, np.zeros(shape), idf, 1.0)
    if not languages:
        return model
    fit, held = shuffled(rows.assign(target=rows["label"].map(languages.index)))
    pull, squares = np.zeros(shape), np.zeros(shape)
    vectors = [model.vector(f, c) for f, c in zip(fit["features"], fit["counts"])]
    for _ in range(rounds):
        for features, values, target in zip(fit["features"], vectors, fit["target"]):
            z, n = pull[features], squares[features]
            weights = np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))
            error = _softmax(values @ weights)
            error[target] -= 1
            gradient = values[:, None] * error
            squares[features] = n + gradient**2
            pull[features] = z + gradient - (np.sqrt(squares[features]) - np.sqrt(n)) / rate * weights
    weights = np.where(np.abs(pull) <= l1, 0, (np.sign(pull) * l1 - pull) / ((1 + np.sqrt(squares)) / rate + l2))
    model = model._replace(weights=weights)
    if held.empty:
        return model
    outputs = np.stack([model.vector(f, c) @ weights[f] for f, c in zip(held["features"], held["counts"])])
    own = held["target"].to_numpy()
    loss = lambda t: -np.log(_softmax(outputs / t)[np.arange(len(own)), own] + 1e-12).mean()
    return model._replace(temperature=float(min(np.geomspace(0.05, 5, 60), key=loss)))


def learn_languages(documents: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "lang",
                    per_label: int = 1_000) -> LanguageModel:
    """Learn from documents with a known language. Document frequencies come from all of them, weights from at
    most ``per_label`` random ones of each language. Null languages and null texts don't count."""
    known = documents.filter(F.col(label).isNotNull() & F.col(text).isNotNull())
    frequencies = document_frequencies(known, text)
    sample = learning_sample(known.select(F.col(key).alias("id"), F.col(label).alias("label")), known, key, text,
                             per_label)
    ship_python_code()

    @F.pandas_udf("features array<int>, counts array<int>")
    def grams(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = symbol_table(_letter)
        for texts in batches:
            yield pd.DataFrame([_grams(t, table) for t in texts], columns=["features", "counts"])

    rows = sample.select("id", "label", grams("text").alias("g")).select("id", "label", "g.features", "g.counts")
    return fit_language(rows.toPandas(), frequencies)


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of the likeliest language (``lang_pred``) and its probability (``score``). A text that is null or has
    no letter is ``und`` with score 0, and so is every text if nothing was learnt."""
    ship_python_code()

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = symbol_table(_letter)
        for texts in batches:
            rows = []
            for t in texts:
                if not model.languages or not any(map(str.isalpha, t or "")):
                    rows.append((UNKNOWN, 0.0))
                    continue
                p = model.probabilities(*_grams(t, table))
                rows.append((model.languages[int(p.argmax())], float(p.max())))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    return predict(text)

"""Text quality by naive Bayes features in a linear support vector machine.

A text is read by its shape: capitals, words, digits, spaces and each other
sign, so that what is learnt in one language holds in another. Features say which
n-grams of shape occur. Each is scaled by its log-count ratio, that is by how much
more often good texts show it than bad ones; dual coordinate descent then fits a
hinge-loss model to the scaled features. A logistic curve turns margins into scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.llm.ngrams import CAPITAL, DIGIT, LETTER, SPACE, gram_counts, learning_sample, shuffled, symbol_table, \
    symbols
from tablelens.session import ship_python_code

LONGEST, BITS = 6, 16


def _shape(char: str, category: str) -> int:
    if category in ("Lu", "Lt"):
        return CAPITAL
    return {"L": LETTER, "M": LETTER, "N": DIGIT}.get(category[0], SPACE if category == "Zs" else ord(char))


def shape_grams(text: Column) -> Column:
    """The n-grams of shape in a text, as an array of feature numbers; none for a null text."""
    ship_python_code()

    @F.arrow_udf("array<int>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = symbol_table(_shape)
        for texts in batches:
            yield pa.array([gram_counts(symbols(t or "", table, (LETTER, DIGIT)), LONGEST, BITS)[0]
                            for t in texts.to_pylist()], pa.list_(pa.int32()))

    return features(text)


class QualityModel(NamedTuple):
    weights: np.ndarray
    ratios: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, features: np.ndarray) -> float:
        scaled = self.ratios[features]
        return float(self.weights[features] @ scaled / max(np.linalg.norm(scaled), 1e-9) + self.bias)

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features) + self.shift, -30, 30))))


def fit_quality(rows: pd.DataFrame, penalty: float = 1.0, rounds: int = 10) -> QualityModel:
    """Fit to rows of (id, features, label), label 1 for good texts. Without rows of both labels, every text
    scores the share of good ones (one half if there is no row)."""
    weights, size = np.zeros(1 << BITS), 1 << BITS
    if rows["label"].nunique() < 2:
        share = np.clip(rows["label"].mean() if len(rows) else 0.5, 0.01, 0.99)
        return QualityModel(weights, weights, 0.0, 1.0, float(np.log(share / (1 - share))))
    fit, held = shuffled(rows)
    counts = [1 + np.bincount(np.concatenate([np.empty(0, np.int64), *fit["features"][fit["label"] == label]])
                              .astype(np.int64), minlength=size) for label in (1, 0)]
    good = (fit["label"] == 1).sum()
    ratios = np.log(counts[0] / (good + 2)) - np.log(counts[1] / (len(fit) - good + 2))
    features, sign = fit["features"].tolist(), np.where(fit["label"] == 1, 1.0, -1.0)
    scaled = [ratios[f] / max(np.linalg.norm(ratios[f]), 1e-9) for f in features]
    squares, dual, bias, random = [v @ v + 1 for v in scaled], np.zeros(len(fit)), 0.0, np.random.default_rng(7)
    for _ in range(rounds):
        for i in random.permutation(len(fit)):
            gradient = sign[i] * (weights[features[i]] @ scaled[i] + bias) - 1
            new = min(max(dual[i] - gradient / squares[i], 0.0), penalty)
            step, dual[i] = (new - dual[i]) * sign[i], new
            weights[features[i]] += step * scaled[i]
            bias += step
    model = QualityModel(weights, ratios, bias, 1.0, 0.0)
    return model._replace(**_curve(np.array([model.margin(f) for f in held["features"]]),
                                   held["label"].to_numpy(dtype=np.float64)))


def _curve(margins: np.ndarray, labels: np.ndarray) -> dict[str, float]:
    """Slope of the logistic curve from margins to scores, by Newton steps on rows that weren't fitted. The
    curve keeps one half at margin 0, where the classes part, and a positive slope. A mild pull towards 1
    keeps it finite when the classes are apart."""
    slope = 1.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margins, -30, 30)))
        first = (margins * (p - labels)).sum() + 0.1 * (slope - 1)
        slope = max(slope - first / ((margins**2 * p * (1 - p)).sum() + 0.1), 0.1)
    return {"slope": float(slope), "shift": 0.0}


def learn_quality(documents: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text",
                  label: str = "quality", per_label: int = 5_000) -> QualityModel:
    """Learn from labelled documents: at most ``per_label`` random ones of each label (0 or 1). Null labels, null
    texts and labels without a document don't count."""
    known = labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("label"))
    sample = learning_sample(known, documents, key, text, per_label)
    return fit_quality(sample.select("id", "label", shape_grams(F.col("text")).alias("features")).toPandas())


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score of a text from 0 (bad) to 1 (good). A null text scores as an empty one."""
    ship_python_code()

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = symbol_table(_shape)
        for texts in batches:
            yield pa.array([model.score(gram_counts(symbols(t or "", table, (LETTER, DIGIT)), LONGEST, BITS)[0])
                            for t in texts.to_pylist()], pa.float64())

    return score(text)

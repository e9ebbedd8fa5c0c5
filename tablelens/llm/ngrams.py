"""Character n-grams of texts as numbered features, and samples to learn from."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LETTER, CAPITAL, DIGIT, SPACE = map(ord, "aA0 ")
LABEL_PARTS = 256


def symbol_table(symbol: Callable[[str, str], int]) -> np.ndarray:
    """What stands for each character: ``symbol(character, Unicode category)``. Characters beyond the basic
    plane share the entry of its last place."""
    return np.array([symbol(chr(i), unicodedata.category(chr(i))) for i in range(0x10000)], dtype=np.uint64)


def symbols(text: str, table: np.ndarray, single: tuple[int, ...]) -> np.ndarray:
    """A text in the symbols of a table; runs of a symbol in ``single`` count once."""
    found = table[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4"), 0xFFFF)]
    again = np.zeros(len(found), dtype=bool)
    again[1:] = (found[1:] == found[:-1]) & np.isin(found[1:], np.array(single, dtype=np.uint64))
    return found[~again]


def gram_counts(found: np.ndarray, longest: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Features of a text (hashed n-grams of one to ``longest`` symbols, 2^bits numbers) and their counts."""
    run, hashed = np.zeros(len(found), dtype=np.uint64), []
    for size in range(1, min(longest, len(found)) + 1):
        run = run[:len(found) - size + 1] * np.uint64(0x100000001B3) + found[size - 1:] + np.uint64(size)
        hashed.append((run * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits))
    if not hashed:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    counts = np.bincount(np.concatenate(hashed).astype(np.int64), minlength=1 << bits)
    features = np.flatnonzero(counts)
    return features, counts[features]


def learning_sample(known: DataFrame, documents: DataFrame, key: str, text: str, per_label: int) -> DataFrame:
    """Texts to learn from: at most ``per_label`` random documents of each label, as (id, text, label).

    ``known`` has (id, label). The choice depends on ids alone, and only then are texts read: the chosen ids
    are few enough to go to every task, so no text is shuffled.
    """
    # A label may hold most of the rows: the first ones of each of its parts are found before those of all.
    chosen = known.dropna().withColumn("part", F.pmod(F.xxhash64("id", "label"), F.lit(LABEL_PARTS)))
    for group in (["label", "part"], ["label"]):
        order = Window.partitionBy(*group).orderBy(F.xxhash64("id"), "id")
        chosen = chosen.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= per_label)
    chosen = chosen.select("id", "label")
    return (documents.select(F.col(key).alias("id"), F.col(text).alias("text")).dropna()
            .join(F.broadcast(chosen), "id"))


def shuffled(rows: pd.DataFrame, seed: int = 7) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Rows in random but repeatable order: four fifths to fit, the rest to calibrate on."""
    mixed = rows.sort_values(["id", "label"]).sample(frac=1, random_state=seed)
    cut = len(mixed) - len(mixed) // 5
    return mixed.iloc[:cut], mixed.iloc[cut:]

"""Hard negatives: for an anchor and one of its positives, rows of other labels that score almost as high.

The search uses an inverted multi-index. Each half of the vectors has a codebook, and a pair of
half codes is a cell. How well a row can score for an anchor is bounded by the halves of its cell:
the product with the code's centre plus the radius of the code's rows. Sorted by these half bounds,
the two codebooks span a grid in which a heap visits the cells from the best bound down. The visit
ends as soon as no further cell can change the result.

Anchors meet all rows in blocks of bounded size. A first search finds the anchors' positives,
a second one the negatives in the window of scores that each positive opens.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.session import ship_python_code, write_and_reread

ANCHOR_BLOCK, ROW_BLOCK = 2_048, 16_384
CODES, CODEBOOK_ROWS, CODEBOOK_ROUNDS = 12, 4_096, 5


class Half(NamedTuple):
    """One half of the vectors of a block: codes with a centre and a radius."""

    centres: np.ndarray
    radii: np.ndarray
    code: np.ndarray


def learn_codes(vectors: np.ndarray) -> np.ndarray:
    """Centres of up to CODES groups, by k-means from evenly spaced rows."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(CODES, len(vectors))).astype(int)]
    for _ in range(CODEBOOK_ROUNDS):
        near = nearest(vectors, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, vectors)
        sizes = np.bincount(near, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def encode(vectors: np.ndarray) -> Half:
    """Codes from at most CODEBOOK_ROWS evenly spaced rows of the block; every row gets one."""
    centres = learn_codes(vectors[np.linspace(0, len(vectors) - 1, min(CODEBOOK_ROWS, len(vectors))).astype(int)])
    code = nearest(vectors, centres)
    radii = np.zeros(len(centres))
    np.maximum.at(radii, code, np.linalg.norm(vectors - centres[code], axis=1))
    return Half(centres, radii, code)


class MultiIndex:
    """The rows of a block by cell."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.cut = vectors.shape[1] // 2
        self.halves = encode(vectors[:, :self.cut]), encode(vectors[:, self.cut:])
        cell = self.halves[0].code * CODES + self.halves[1].code
        self.rows = np.argsort(cell, kind="stable")
        self.starts = np.searchsorted(cell[self.rows], np.arange(CODES * CODES + 1))
        self.norm = float(np.linalg.norm(vectors, axis=1).max())

    def visit(self, anchor: np.ndarray):
        """Yield (bound, rows) of each filled cell, from the highest bound down. No row of this or a later cell scores
        above the bound."""
        slack = 1e-9 * (1 + np.linalg.norm(anchor) * self.norm)
        bounds = [half.centres @ part + half.radii * np.linalg.norm(part)
                  for half, part in zip(self.halves, (anchor[:self.cut], anchor[self.cut:]))]
        order = [np.argsort(-b) for b in bounds]
        first, second = (b[o].tolist() for b, o in zip(bounds, order))
        heap = [(-(first[0] + second[0]), 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            # (i, j) leads to (i, j + 1), and the cells (i, 0) lead to the next i: each cell comes up once.
            if j + 1 < len(second):
                heapq.heappush(heap, (-(first[i] + second[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-(first[i + 1] + second[0]), i + 1, 0))
            cell = order[0][i] * CODES + order[1][j]
            rows = self.rows[self.starts[cell]:self.starts[cell + 1]]
            if len(rows):
                yield slack - bound, rows


def best_in_windows(index: MultiIndex, exact: np.ndarray, ids: np.ndarray, allowed: np.ndarray, anchor: np.ndarray,
                    lows: np.ndarray, highs: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per window of scores the ``k`` best allowed rows in it as (ids, scores), ties to the smaller id. A window is
    certified once no further cell can reach its k-th score, or its lower end."""
    found = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=exact.dtype)) for _ in lows]
    needed = lows.astype(np.float64)
    for bound, rows in index.visit(anchor.astype(np.float64)):
        if bound < needed.min():
            break
        rows = rows[allowed[rows]]
        scores = exact[rows] @ anchor
        for w in np.flatnonzero(needed <= bound):
            fits = (scores >= needed[w]) & (scores <= highs[w])
            if fits.any():
                near, best = np.concatenate([found[w][0], ids[rows[fits]]]), np.concatenate([found[w][1], scores[fits]])
                order = np.lexsort((near, -best))[:k]
                found[w] = near[order], best[order]
                if len(order) == k:
                    needed[w] = best[order[-1]]
    return found


def prepared(vectors: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """Usable rows as (id, label, size, v), with whole-number components."""
    value = F.col("v")
    return (vectors.select(F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"),
                           F.col(vector).cast("array<double>").alias("v"))
            .filter(F.col("label").isNotNull() & value.isNotNull()
                    & ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
            .select("id", "label", F.size(value).alias("size"), F.transform(value, lambda x: F.floor(x * scale)).alias("v")))


def search(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """Per window of each anchor (id, label, size, v, windows: array of (positive_id, low, high)) the ``k`` best rows in it,
    out of those of the anchor's label or of all others: (anchor_id, positive_id, high, id, score)."""
    n = anchors.count(), rows.count()
    a_blocks, r_blocks = -(-n[0] // ANCHOR_BLOCK) or 1, -(-n[1] // ROW_BLOCK) or 1
    block = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    ship_python_code()

    def of_block(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(some) and len(others) and some["size"].iloc[0] > 1:
            vectors, wanted = np.stack(others["v"]), np.stack(some["v"])
            # Whole numbers are exact in double precision up to 2^53; beyond, integer arithmetic takes over.
            largest = float(np.abs(vectors).max()) * float(np.abs(wanted).max()) * vectors.shape[1]
            exact, wanted = (x.astype(np.float64 if largest < 2**53 else np.int64) for x in (vectors, wanted))
            index, ids, labels = MultiIndex(vectors.astype(np.float64)), others["id"].to_numpy(), others["label"].to_numpy()
            for own, label, anchor, windows in zip(some["id"], some["label"], wanted, some["windows"]):
                allowed = ((labels == label) == same_label) & (ids != own)
                lows, highs = (np.array([w[end] for w in windows]) for end in ("low", "high"))
                best = best_in_windows(index, exact, ids, allowed, anchor, lows, highs, k)
                out += [pd.DataFrame({"anchor_id": own, "positive_id": w["positive_id"], "high": w["high"], "id": near,
                                      "score": scores.astype(np.int64)}) for w, (near, scores) in zip(windows, best) if len(near)]
        return pd.concat(out) if out else pd.DataFrame(
            {"anchor_id": [], "positive_id": [], "high": [], "id": [], "score": []}, dtype="int64")

    groups = ("size", "a_block", "r_block")
    left = anchors.withColumn("a_block", block(a_blocks)).withColumn("r_block", every(r_blocks))
    right = rows.withColumn("r_block", block(r_blocks)).withColumn("a_block", every(a_blocks))
    return (left.groupBy(*groups).cogroup(right.groupBy(*groups))
            .applyInPandas(of_block, "anchor_id bigint, positive_id bigint, high bigint, id bigint, score bigint"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, *, key: str = "vec_id", vector: str = "embedding",
                   label: str = "label", scale: int = 256, positives: int = 5, negatives: int = 5,
                   percent: int = 80) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the ``negatives`` best rows of other labels
    that score at most as high as the positive and at least ``percent`` of it.

    Scores are inner products of vectors whose components count as ``floor(scale * x)``; ties go to the smaller key.
    ``is_anchor`` is a condition on the key column. Returns anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score. Rows with a null label or vector, or a null or non-finite component, take no part. Vectors of
    different lengths don't meet. Rows that repeat a whole row count once, and rows with the anchor's own key are
    no partners. An anchor without positives, or a positive without rows in its window, gives no rows.
    """
    rows = write_and_reread(prepared(vectors, key, vector, label, scale).distinct())
    anchors = write_and_reread(rows.withColumnRenamed("id", key).filter(is_anchor).withColumnRenamed(key, "id"))
    lowest, highest = F.lit(-2**62).alias("low"), F.lit(2**62).alias("high")
    everything = F.array(F.struct(F.lit(0).cast("bigint").alias("positive_id"), lowest, highest))
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    # The window [percent * score / 100, score] is empty below zero.
    low = F.ceil(F.col("score") * percent / F.lit(100).cast("decimal(3,0)")).cast("bigint")
    windows = (search(anchors.withColumn("windows", everything), rows, True, positives)
               .withColumn("place", F.row_number().over(best)).filter((F.col("place") <= positives) & (F.col("score") >= 0))
               .groupBy(F.col("anchor_id").alias("id"))
               .agg(F.collect_list(F.struct(F.col("id").alias("positive_id"), low.alias("low"), F.col("score").alias("high")))
                    .alias("windows")))
    asked = write_and_reread(anchors.join(windows, "id"))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return (search(asked, rows, False, negatives).withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                    F.col("high").alias("positive_score"), F.col("score").alias("negative_score")))

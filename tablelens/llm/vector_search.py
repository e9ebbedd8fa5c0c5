"""Exact top-k search by inner product.

Queries and candidates meet in blocks of bounded size. Inside a block, each vector is
summed up at several resolutions by the mean and the deviation of its segments. From
these follows an upper bound of an inner product (a lower bound of a distance): means
multiply, and deviations can at best point the same way. The coarsest bounds give each
query its first candidates and so a score to beat; finer bounds thin out the rest, and
only the survivors' inner products are computed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.session import ship_python_code

QUERY_BLOCK, CANDIDATE_BLOCK = 2_048, 16_384
SEGMENTS = (4, 16)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Per vector and segment: the mean times the root of its length, and the norm of what differs from the mean.
    The inner product of two such rows is never below that of the vectors."""
    parts = np.array_split(vectors, min(segments, max(vectors.shape[1], 1)), axis=1)
    means = [p.sum(axis=1) / np.sqrt(max(p.shape[1], 1)) for p in parts]
    rest = [np.linalg.norm(p - p.mean(axis=1, keepdims=True), axis=1) if p.shape[1] else np.zeros(len(p))
            for p in parts]
    return np.stack(means + rest, axis=1)


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per query the ``k`` best (ids, scores) of a block, ties to the smaller id, without the query's own id."""
    # Whole numbers are exact in double precision up to 2^53; beyond, integer arithmetic takes over.
    largest = [np.abs(x.astype(np.float64)).max(initial=0) for x in (queries, vectors)]
    kind = np.float64 if largest[0] * largest[1] * max(vectors.shape[1], 1) < 2**53 else np.int64
    exact, wanted = vectors.astype(kind), queries.astype(kind)
    levels = [(segment_statistics(queries.astype(np.float64), s), segment_statistics(vectors.astype(np.float64), s))
              for s in SEGMENTS]
    slack = 1e-9 * largest[0] * largest[1] * max(vectors.shape[1], 1) + 1e-6
    coarse, out = levels[0][0] @ levels[0][1].T + slack, []
    for i, own in enumerate(query_ids):
        bounds = coarse[i]
        bounds[ids == own] = -np.inf
        first = np.argpartition(-bounds, k)[:k] if len(ids) > k else np.flatnonzero(bounds > -np.inf)
        to_beat = (exact[first] @ wanted[i]).min() if len(ids) > k and bounds[first].min() > -np.inf else -np.inf
        left = np.flatnonzero((bounds >= to_beat) & (bounds > -np.inf))
        for of_query, of_vectors in levels[1:]:
            left = left[of_vectors[left] @ of_query[i] + slack >= to_beat]
        scores = exact[left] @ wanted[i]
        best = np.lexsort((ids[left], -scores))[:k]
        out.append((ids[left][best], scores[best].astype(np.int64)))
    return out


def top_products(vectors: DataFrame, is_query: Column, k: int, *, key: str = "vec_id", vector: str = "embedding",
                 scale: int = 64) -> DataFrame:
    """For each query row the ``k`` rows with the largest inner product, out of all other rows.

    Components count as ``floor(scale * x)``. Returns query_id, rank (from 1), the key column and score; equal
    scores rank by key. Vectors that are null or hold a null or non-finite component take no part; vectors of
    different lengths don't meet. Rows with the query's own key are left out. Fewer than ``k`` candidates give
    fewer rows, an empty table none.
    """
    ship_python_code()
    value = F.col("_v")
    whole = (vectors.select(F.col(key).cast("bigint").alias("_id"), F.col(vector).cast("array<double>").alias("_v"),
                            is_query.alias("_query"))
             .filter(value.isNotNull() & ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
             .select("_id", "_query", F.size(value).alias("_size"),
                     F.transform(value, lambda x: F.floor(x * scale)).alias("_v")))
    n = whole.agg(F.count("*").alias("rows"), F.count_if("_query").alias("queries")).first()
    q_blocks, c_blocks = -(-n["queries"] // QUERY_BLOCK) or 1, -(-n["rows"] // CANDIDATE_BLOCK) or 1
    block = lambda count: F.pmod(F.xxhash64("_id"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint")))
    queries = whole.filter("_query").withColumn("_q", block(q_blocks)).withColumn("_c", every(c_blocks))
    candidates = whole.withColumn("_c", block(c_blocks)).withColumn("_q", every(q_blocks))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            ids = left["_id"].to_numpy()
            best = search_block(np.stack(left["_v"]), ids, np.stack(right["_v"]), right["_id"].to_numpy(), k)
            found = [pd.DataFrame({"query_id": i, key: of, "score": scores}) for i, (of, scores) in zip(ids, best)]
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], key: [], "score": []}, dtype="int64")

    groups = ("_size", "_q", "_c")
    near = (queries.groupBy(*groups).cogroup(candidates.groupBy(*groups))
            .applyInPandas(search, f"query_id bigint, `{key}` bigint, score bigint"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), key))
    return near.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", key, "score")

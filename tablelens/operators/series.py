"""Correlations between many daily series, by products of matrix blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.numbers import round_half_up
from tablelens.session import ship_python_code, write_and_reread

BLOCK = 512


def _block_correlations(key: tuple[pa.Scalar, ...], series: pa.Table, total_days: int) -> pa.Table:
    """r of every pair of series between two blocks, or within one."""
    first, second = (k.as_py() for k in key)
    series = series.combine_chunks()
    names, block = series["name"].combine_chunks(), series["block"].to_numpy()
    lengths = series["days"].combine_chunks().value_lengths().to_numpy()
    days, at = np.unique(series["days"].combine_chunks().flatten().to_numpy(), return_inverse=True)
    values = np.zeros((len(names), len(days)))
    values[np.repeat(np.arange(len(names)), lengths), at] = series["sums"].combine_chunks().flatten().to_numpy()
    # Days on which only series of other blocks have rows count as 0 here.
    others = total_days - len(days)
    low, high = values.min(axis=1), values.max(axis=1)
    varies = (low < high) | ((others > 0) & (high != 0))
    mean = values.sum(axis=1) / total_days
    centred = values - mean[:, None]
    deviation = np.sqrt((centred**2).sum(axis=1) + others * mean**2)

    left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
    products = centred[left] @ centred[right].T + others * np.outer(mean[left], mean[right])
    i, j = np.triu_indices(len(left), 1) if first == second else map(np.ravel, np.indices(products.shape))
    a, b = left[i], right[j]
    defined = varies[a] & varies[b]
    r = np.divide(products[i, j], deviation[a] * deviation[b], out=np.zeros(len(a)), where=defined)
    place = np.empty(len(names), dtype=np.int64)
    place[np.argsort(np.array(names.to_pylist(), dtype=object))] = np.arange(len(names))
    swap = place[a] > place[b]
    return pa.table({"name_a": names.take(pa.array(np.where(swap, b, a))), "name_b": names.take(pa.array(np.where(swap, a, b))),
                     "r": pa.array(np.clip(r, -1, 1), mask=~defined)})


def series_correlations(rows: DataFrame, name: str, day: str, value: str, block: int = BLOCK) -> DataFrame:
    """Pearson r of every two series, 4 places.

    A series is the sum of a numeric ``value`` per ``day`` (a date) for one ``name`` (text), over all days that any
    row has; a day without rows of its own counts as 0. Rows with a null in one of the three columns are left out.
    Returns name_a, name_b (name_a first in code-point order) and r, null if either series never varies. Fewer
    than two series give no rows.

    The series are dealt into blocks of about ``block``. Every two blocks meet in one task, whose matrix product gives
    all their pairs at once. So memory follows the block and the number of days, not the number of series or rows.
    """
    sums = (rows.select(F.col(name).alias("name"), F.unix_date(day).alias("day"), F.col(value).alias("value")).dropna()
            .groupBy("name", "day").agg(F.sum("value").cast("double").alias("sum")))
    series = write_and_reread(sums.groupBy("name").agg(F.collect_list("day").alias("days"),
                                                       F.collect_list("sum").alias("sums")))
    total_days = series.select(F.explode("days")).distinct().count()
    blocks = -(-series.count() // block) or 1
    ship_python_code()
    own, other = F.col("block"), F.col("other")
    return (series.withColumn("block", F.pmod(F.xxhash64("name"), F.lit(blocks)))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))
            .groupBy(F.least(own, other).alias("first"), F.greatest(own, other).alias("second"))
            .applyInArrow(lambda key, table: _block_correlations(key, table, total_days),
                          "name_a string, name_b string, r double")
            .withColumn("r", round_half_up(F.col("r"), 4)))

"""Exact quantiles with linear interpolation, without one giant buffer.

Spark's ``percentile`` merges every distinct value of a group into one buffer on
one task. Here rows are first counted per distinct value, which combines repeats
map-side, so a value held by a third of the rows costs nothing. The values of a group
fall into narrow slices in value order: a quantile sketch of its distinct values cuts them into
shares of about equal size, and each share is cut evenly once more. So slices fit the
values wherever they lie. Running totals over the slices tell which one holds a wanted
rank, and only the values between the bounds of those slices are walked one by one. The bounds are
values, since a sketch may cut differently when a task runs again. Every size takes this path, with
one scan of the rows.

The result equals ``percentile(v, p)``: with ``n`` values sorted ascending
and ``pos = p * (n - 1)``, the value at rank ``floor(pos)`` plus the fraction
of the step to the next one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.sources.tables import unpivot

SHARES, SLICES_PER_SHARE = 32, 1 << 12


def _slice_of(value: Column, cuts: Column) -> Column:
    """Number of a value's slice among ascending ``cuts``. It never falls as the value rises. Values below the
    first cut, from the last one on, and in shares without a finite width have one slice a share."""
    share = sum(((F.get(cuts, F.lit(i)) <= value).cast("int") for i in range(SHARES + 1)), F.lit(0))
    low, high = F.get(cuts, share - 1), F.get(cuts, share)
    part = F.floor((value - low) / F.nullif(high - low, F.lit(0.0)) * SLICES_PER_SHARE)
    inner = F.when((high - low < float("inf")), F.least(part, F.lit(SLICES_PER_SHARE - 1)))
    return share.cast("bigint") * SLICES_PER_SHARE + F.coalesce(inner, F.lit(0))


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    names: Sequence[str] | None = None, *, many_groups: bool = False) -> DataFrame:
    """Exact linear-interpolation quantiles of ``value`` per group of ``keys``.

    The cuts of every group go to each task, so that a group with most of the values is shared among tasks.
    With ``many_groups`` values are sent to the cuts of their group instead.
    Nulls are skipped. Returns ``keys``, ``n`` (non-null count) and one double
    column per probability (named by ``names``, default ``q0, q1, ...``).
    Groups with no values are absent; a null key is a group of its own.
    """
    keys = list(keys)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    counts = (df.select(*keys, F.col(value).cast("double").alias("_v")).where("_v is not null")
              .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")))
    shares = F.array(*[F.lit(i / SHARES) for i in range(SHARES + 1)])
    cuts = counts.groupBy(*keys).agg(F.percentile_approx("_v", shares, 1000).alias("_cuts")).select(
        *[F.col(k).alias(f"_{i}") for i, k in enumerate(keys)], "_cuts")
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_{i}"))

    def shared(groups: DataFrame) -> DataFrame:
        return groups if many_groups else F.broadcast(groups)

    sliced = counts.join(shared(cuts), same).select(*keys, "_v", "_c", _slice_of(F.col("_v"), F.col("_cuts")).alias("_slice"))
    position = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    ranks = [r for p in position for r in (F.floor(p), F.ceil(p))]
    group = Window.partitionBy(*keys)
    below = F.sum("_s").over(group.orderBy("_slice")) - F.col("_s")
    slices = (sliced.groupBy(*keys, "_slice").agg(F.sum("_c").alias("_s"), F.min("_v").alias("_first"), F.max("_v").alias("_last"))
              .select(*keys, "_slice", "_s", "_first", "_last", below.alias("_below"), F.sum("_s").over(group).alias("n"))
              .where(F.exists(F.array(*ranks), lambda r: (r >= F.col("_below")) & (r < F.col("_below") + F.col("_s")))))
    wanted = slices.select(*[F.col(k).alias(f"_{i}") for i, k in enumerate(keys)], "_first", "_last", "_below", "n")
    walked = counts.join(shared(wanted), same & F.col("_v").between(F.col("_first"), F.col("_last"))).withColumn(
        "_to", F.col("_below") + F.sum("_c").over(Window.partitionBy(*keys, "_first").orderBy("_v")))

    def at(rank: Column) -> Column:
        return F.max(F.when((rank >= F.col("_to") - F.col("_c")) & (rank < F.col("_to")), F.col("_v")))

    found = walked.groupBy(*keys).agg(F.first("n").alias("n"), *[at(r).alias(f"_r{i}") for i, r in enumerate(ranks)])
    low, high = [F.col(f"_r{2 * i}") for i in range(len(probs))], [F.col(f"_r{2 * i + 1}") for i in range(len(probs))]
    return found.select(*keys, "n", *[
        F.when(a == b, a).otherwise(a + (b - a) * (p - F.floor(p))).alias(name)
        for a, b, p, name in zip(low, high, position, names)])


def column_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     names: Sequence[str] | None = None) -> DataFrame:
    """Exact quantiles of several numeric columns, one row per column
    (``column_name``, ``n``, quantiles). NaN counts as missing."""
    return exact_quantiles(to_long_numeric(df, columns), ["column_name"], "value", probs, names)


def to_long_numeric(df: DataFrame, columns: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric columns into (extra..., column_name, value double),
    NaN and null dropped."""
    if not columns:
        schema = ", ".join([f"`{e}` {df.schema[e].dataType.simpleString()}" for e in extra]
                           + ["column_name string", "value double"])
        return df.sparkSession.createDataFrame([], schema)
    dtypes = dict(df.dtypes)
    cells = {c: (F.when(F.isnan(F.col(f"`{c}`")), None).otherwise(F.col(f"`{c}`"))
                 if dtypes[c] in ("double", "float") else F.col(f"`{c}`")).cast("double") for c in columns}
    return unpivot(df, cells, extra).where(F.col("value").isNotNull())

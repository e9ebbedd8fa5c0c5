"""The data behind each chart: sampled points, grouped bars, bins, box
figures, correlation cells and pie slices. Totals always use every row;
only point charts (line and scatter) are sampled.

The sample is reproducible and independent of partitioning: every row gets
a hash of (seed, row position), and the rows with the smallest hashes are
kept. ``orderBy(...).limit(n)`` plans as a per-task top-n followed by one
merge of at most n rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens import config
from tablelens.functions.numbers import round_half_up
from tablelens.operators.profile import q
from tablelens.operators.quantiles import exact_quantiles
from tablelens.operators.stats import correlation_matrix
from tablelens.sources.tables import ROW


class ChartError(ValueError):
    """A chart cannot be drawn from the given columns or data."""


def sample_key(seed: int = config.CHART_SEED) -> Column:
    return F.xxhash64(F.lit(seed), F.col(ROW))


def sample_rows(df: DataFrame, n: int = config.CHART_SAMPLE_ROWS, seed: int = config.CHART_SEED) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, the same ones on every run."""
    return df.orderBy(sample_key(seed), F.col(ROW)).limit(n)


def _non_nan(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c.cast("double"))


def line_series(df: DataFrame, x: str, y: str, series: str | None = None, n: int = config.CHART_SAMPLE_ROWS,
                seed: int = config.CHART_SEED) -> DataFrame:
    """Sampled points with x and y present, numbered in x order (ties by row)."""
    eligible = df.where(q(x).isNotNull() & _non_nan(q(y)))
    if eligible.limit(2).count() < 2:
        raise ChartError(f"a line chart of {y} over {x} needs at least 2 points")
    pts = sample_rows(eligible, n, seed)
    w = Window.orderBy(q(x), F.col(ROW))
    return pts.select(F.row_number().over(w).cast("int").alias("point_order"), F.col(ROW).alias("source_row"),
                      q(x).alias("x"), q(y).cast("double").alias("y"),
                      (q(series) if series else F.lit(None).cast("string")).alias("series"))


def scatter_points(df: DataFrame, x: str, y: str, group: str | None = None, n: int = config.CHART_SAMPLE_ROWS,
                   seed: int = config.CHART_SEED) -> DataFrame:
    """Sampled numeric pairs, coloured by an optional group column."""
    eligible = df.where(_non_nan(q(x)) & _non_nan(q(y)))
    pts = sample_rows(eligible, n, seed)
    return pts.select(F.col(ROW).alias("source_row"), q(x).cast("double").alias("x"),
                      q(y).cast("double").alias("y"),
                      (q(group) if group else F.lit(None).cast("string")).alias("grp"))


def bar_means(df: DataFrame, x: str, y: str, k: int = 15) -> DataFrame:
    """Mean and count of ``y`` per non-null ``x``; the ``k`` highest means."""
    v = q(y).cast("double")
    groups = (df.where(q(x).isNotNull()).groupBy(q(x).alias("x"))
              .agg(F.avg(v).alias("mean_y"), F.count(v).alias("count_y")).where(F.col("count_y") > 0))
    top = groups.orderBy(F.col("mean_y").desc(), F.col("x").asc()).limit(k)
    if top.limit(2).count() < 2:
        raise ChartError(f"a bar chart of {y} by {x} needs at least 2 groups")
    w = Window.orderBy(F.col("mean_y").desc(), F.col("x").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "x", "mean_y", "count_y")


def bar_sums(df: DataFrame, x: str, y: str, group: str | None = None, k: int = 35) -> DataFrame:
    """Sum of ``y`` (nulls as 0) per ``x`` and optional ``group``; the first
    ``k`` bars in key order."""
    keys = [q(x).alias("x")] + ([q(group).alias("grp")] if group else [])
    cond = q(x).isNotNull() & (q(group).isNotNull() if group else F.lit(True))
    sums = df.where(cond).groupBy(*keys).agg(F.sum(F.coalesce(q(y), F.lit(0))).alias("sum_y"))
    order = ["x", "grp"] if group else ["x"]
    return sums.orderBy(*order).limit(k)


def histogram(df: DataFrame, column: str, bins: int = 30, group: str | None = None) -> DataFrame:
    """Equal-width bins between the minimum and maximum, empty bins
    included; the maximum falls in the last bin. A constant column gives
    one bin holding every value. With a ``group``, each of its values (column
    ``grp``, nulls as one) has all of these bins."""
    keys = ["grp"] if group else []
    vals = df.select(*([q(group).alias("grp")] if group else []), q(column).cast("double").alias("v")
                     ).where(_non_nan(F.col("v")))
    rng = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).where("lo is not null")
    count = F.when(F.col("hi") > F.col("lo"), bins).otherwise(1)
    width = (F.col("hi") - F.col("lo")) / count
    place = F.when(width > 0, F.least(F.floor((F.col("v") - F.col("lo")) / width) + 1, count)).otherwise(1)
    counted = (vals.crossJoin(F.broadcast(rng)).groupBy(*keys, place.cast("int").alias("bin"))
               .agg(F.count(F.lit(1)).alias("count")))
    frame = rng.select("lo", width.alias("width"), "hi", F.explode(F.sequence(F.lit(1), count)).alias("bin"))
    if group:
        frame = frame.crossJoin(vals.select("grp").distinct())
    frame, counted = frame.alias("a"), counted.alias("b")
    same = F.col("a.bin") == F.col("b.bin")
    if group:
        same = same & F.col("a.grp").eqNullSafe(F.col("b.grp"))
    upper = F.when(F.col("width") > 0, F.col("lo") + F.col("a.bin") * F.col("width")).otherwise(F.col("hi"))
    return (frame.join(counted, same, "left")
            .select(*[F.col(f"a.{k}").alias(k) for k in keys], F.col("a.bin").alias("bin"),
                    (F.col("lo") + (F.col("a.bin") - 1) * F.col("width")).alias("lower"), upper.alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")).orderBy(*keys, "bin"))


def box_stats(df: DataFrame, y: str, x: str, group: str | None = None,
              factor: float = config.IQR_FACTOR) -> DataFrame:
    """Quartiles, whiskers and outlier counts of ``y`` per non-null ``x`` and, if
    given, per ``group`` (column ``grp``; a null group counts as one)."""
    keys = ["x"] + (["grp"] if group else [])
    vals = df.select(q(x).alias("x"), *([q(group).alias("grp")] if group else []), q(y).cast("double").alias("v")
                     ).where(F.col("x").isNotNull() & _non_nan(F.col("v")))
    quart = exact_quantiles(vals, keys, "v", [0.25, 0.5, 0.75], ["q1", "median", "q3"], many_groups=True).withColumn(
        "iqr", F.col("q3") - F.col("q1"))
    # Repeated values are counted first, so a common x moves its distinct values only.
    counted = vals.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("c")).alias("a")
    same = F.col("a.x") == F.col("b.x")
    if group:
        same = same & F.col("a.grp").eqNullSafe(F.col("b.grp"))
    lo, hi = F.col("q1") - factor * F.col("iqr"), F.col("q3") + factor * F.col("iqr")
    return (counted.join(quart.alias("b"), same)
            .groupBy(*[F.col(f"b.{k}").alias(k) for k in keys], F.col("n").alias("count"), "q1", "median", "q3", "iqr")
            .agg(F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("lower_whisker"),
                 F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("upper_whisker"),
                 F.sum(F.when((F.col("v") < lo) | (F.col("v") > hi), F.col("c")).otherwise(0)).alias("outlier_count"))
            .orderBy(*keys))


def correlation_heatmap(df: DataFrame, columns: Sequence[str], max_columns: int = 8) -> DataFrame:
    """Pearson cells for every ordered pair of up to ``max_columns`` numeric
    columns; at least 3 are needed."""
    cols = list(columns)[:max_columns]
    if len(cols) < 3:
        raise ChartError("a correlation heatmap needs at least 3 numeric columns")
    return correlation_matrix(df, cols).select(F.col("col_a").alias("row_col"), F.col("col_b").alias("col_col"), "r")


def pie_shares(df: DataFrame, category: str, value: str | None = None, k: int = 10) -> DataFrame:
    """Slices: without ``value`` the ``k`` most common categories (ties by
    name); with it, sums of ``value`` for the first ``k`` categories in key
    order. Shares are of the slices kept."""
    base = df.where(q(category).isNotNull())
    if value is None:
        slices = (base.groupBy(q(category).alias("slice")).agg(F.count(F.lit(1)).alias("count"))
                  .orderBy(F.col("count").desc(), F.col("slice").asc()).limit(k))
    else:
        slices = (base.groupBy(q(category).alias("slice")).agg(F.sum(q(value)).alias("count"))
                  .orderBy("slice").limit(k))
    total = F.sum("count").over(Window.partitionBy(F.lit(1)))
    return slices.select("slice", "count", round_half_up(F.lit(100.0) * F.col("count") / total, 2)
                         .alias("share_pct")).orderBy(F.col("count").desc(), F.col("slice").asc())


CHART_TYPES = ("line", "bar", "grouped_bar", "histogram", "box", "scatter", "pie", "donut", "heatmap")


def custom_chart(df: DataFrame, chart_type: str, x: str | None = None, y: str | None = None,
                 group: str | None = None) -> DataFrame:
    """The data table of a chart the user picks. The request is checked
    against the schema first: an unknown chart type, a missing or unknown
    column, a text measure or an empty table is a ``ChartError``."""
    kind = chart_type.strip().lower().replace(" ", "_").replace("-", "_").removesuffix("_chart").removesuffix("_plot")
    group = None if group in (None, "None") else group
    if kind not in CHART_TYPES:
        raise ChartError(f"unknown chart type {chart_type!r}")
    names = [c for c in df.columns if c != ROW]
    dtypes = dict(df.dtypes)
    for role, col in (("x", x), ("y", y), ("group", group)):
        if col is not None and col not in names:
            raise ChartError(f"{role} column {col!r} is not in the table")
    numeric = {c for c in names if dtypes[c] in ("tinyint", "smallint", "int", "bigint", "float", "double")
               or dtypes[c].startswith("decimal")}
    needs_x = kind in ("line", "bar", "grouped_bar", "histogram", "scatter", "pie", "donut")
    needs_y = kind in ("line", "bar", "grouped_bar", "box", "scatter")
    if needs_x and x is None:
        raise ChartError(f"a {kind} chart needs an x column")
    if needs_y and y is None:
        raise ChartError(f"a {kind} chart needs a y column")
    if y is not None and needs_y and y not in numeric:
        raise ChartError(f"the measure {y!r} of a {kind} chart must be numeric")
    if kind == "scatter" and x not in numeric:
        raise ChartError(f"the x column {x!r} of a scatter chart must be numeric")
    if df.limit(1).count() == 0:
        raise ChartError("the table is empty")
    if kind == "line":
        return line_series(df, x, y, group)
    if kind in ("bar", "grouped_bar"):
        return bar_sums(df, x, y, group)
    if kind == "histogram":
        if x not in numeric:
            keys = [q(group).alias("grp")] if group else []
            return (df.where(q(x).isNotNull()).groupBy(*keys, q(x).cast("string").alias("value"))
                    .agg(F.count(F.lit(1)).alias("count")).orderBy(*["grp"][:len(keys)], "value"))
        return histogram(df, x, group=group)
    if kind == "box":
        return box_stats(df, y, x, group) if x is not None else box_stats(
            df.withColumn("_all", F.lit("all")), y, "_all", group)
    if kind == "scatter":
        return scatter_points(df, x, y, group)
    if kind in ("pie", "donut"):
        return pie_shares(df, x, y)
    return correlation_heatmap(df, [c for c in names if c in numeric])

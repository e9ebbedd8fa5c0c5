"""Statistics: numeric summaries, category frequencies and rare values,
group summaries and extremes, correlations, first-to-last trends and the
largest steps between consecutive rows in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens import config
from tablelens.functions.numbers import round_half_up
from tablelens.operators.profile import cv_pct, numeric_statistics, q
from tablelens.operators.sequence import consecutive_pairs
from tablelens.sources.tables import ROW, unpivot


def _r(c: str, digits: int = 4) -> Column:
    return round_half_up(F.col(c), digits)


def numeric_summary(df: DataFrame, columns: Sequence[str], stats: DataFrame | None = None) -> DataFrame:
    """count, sum, mean, median, min, max, range, std, variance, quartiles,
    IQR (4 places) and CV% (2 places) per numeric column with values."""
    stats = (stats if stats is not None else numeric_statistics(df, columns)).where(F.col("count") > 0)
    order = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)],
                                            "column_name string, _pos int")
    return (stats.join(order, "column_name").orderBy("_pos").select(
        "column_name", "count", _r("sum").alias("sum"), _r("mean").alias("mean"),
        _r("median").alias("median"), _r("min").alias("min"), _r("max").alias("max"),
        round_half_up(F.col("max") - F.col("min"), 4).alias("range"), _r("std").alias("std"),
        _r("variance").alias("variance"), _r("q25").alias("q25"), _r("median").alias("q50"),
        _r("q75").alias("q75"), _r("iqr").alias("iqr"),
        cv_pct(F.col("std"), F.col("mean")).alias("cv_pct")))


def category_counts(df: DataFrame, columns: Sequence[str], counts: DataFrame | None = None) -> DataFrame:
    """Rows per ``(column_name, value)`` with null as its own category, plus
    the table's row count on each row. ``counts`` may pass in the table's
    value counts."""
    if counts is not None:
        counts = counts.where(F.col("column_name").isin(list(columns)))
    else:
        counts = (unpivot(df, {c: q(c).cast("string") for c in columns}).groupBy("column_name", "value")
                  .agg(F.count(F.lit(1)).alias("count")))
    # Row totals per column come from an aggregate (one row per column), not
    # a window over each column's values, which could hold a whole column.
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("rows"))
    return counts.join(F.broadcast(totals), "column_name")


def _rank_window() -> Window:
    return Window.partitionBy("column_name").orderBy(
        F.col("count").desc(), F.col("value").asc_nulls_last())


def category_frequencies(df: DataFrame, columns: Sequence[str], k: int = 5,
                         counts: DataFrame | None = None) -> DataFrame:
    """Top ``k`` values per column by count (ties by value, null last) with
    their share of all rows, the distinct count (null included) and the
    leading value."""
    counts = category_counts(df, columns, counts)
    per_col = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    ranked = (counts.withColumn("rank", F.row_number().over(_rank_window()))
              .where(F.col("rank") <= k))
    top = ranked.where(F.col("rank") == 1).select("column_name", F.col("value").alias("top_value"))
    return (ranked.join(per_col, "column_name").join(top, "column_name")
            .select("column_name", F.col("rank").cast("int").alias("rank"), "value", "count",
                    round_half_up(F.lit(100.0) * F.col("count") / F.col("rows"), 2).alias("pct"),
                    "distinct_count", "top_value"))


def rare_categories(df: DataFrame, columns: Sequence[str], share_pct: float = config.RARE_CATEGORY_PCT,
                    k: int = 5, counts: DataFrame | None = None) -> DataFrame:
    """Values under ``share_pct`` of all rows, for columns with more than two
    values (null counts as one); the ``k`` most frequent of them per column."""
    counts = category_counts(df, columns, counts)
    per_col = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("_distinct"))
    rare = (counts.join(per_col.where(F.col("_distinct") > 2), "column_name")
            .where(F.col("count") * 100.0 / F.col("rows") < share_pct))
    ranked = rare.withColumn("rank", F.row_number().over(_rank_window())).where(F.col("rank") <= k)
    return ranked.select("column_name", F.col("rank").cast("int").alias("rank"), "value", "count",
                         round_half_up(F.lit(100.0) * F.col("count") / F.col("rows"), 2).alias("pct"))


def group_aggregates(df: DataFrame, group: str, metric: str, by: Sequence[str] = ()) -> DataFrame:
    """mean, sum, count, min and max of ``metric`` per non-null ``group``;
    groups without a metric value are left out."""
    v = q(metric).cast("double")
    return (df.where(q(group).isNotNull())
            .groupBy(*by, q(group).alias("group"))
            .agg(F.avg(v).alias("mean"), F.sum(v).alias("sum"), F.count(v).alias("count"),
                 F.min(v).alias("min"), F.max(v).alias("max"))
            .where(F.col("count") > 0))


def group_summary(df: DataFrame, group: str, metric: str, k: int = 10) -> DataFrame:
    """The ``k`` groups with the highest mean (ties by group), ranked from 1."""
    aggs = group_aggregates(df, group, metric)
    top = aggs.orderBy(F.col("mean").desc(), F.col("group").asc()).limit(k)
    w = Window.orderBy(F.col("mean").desc(), F.col("group").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), F.col("group").alias(group),
                      "mean", "sum", "count", "min", "max")


def group_extremes(df: DataFrame, group: str, metric: str, by: Sequence[str] = ()) -> DataFrame:
    """Highest- and lowest-mean group out of all groups (ties by name) and
    the mean over every row with a metric value; 2 places. One row, or one
    per table if ``df`` holds the rows of many and ``by`` names their key."""
    aggs = group_aggregates(df, group, metric, by)
    ext = aggs.groupBy(*by).agg(
        F.min_by(F.struct("group", "sum", "mean", "count"),
                 F.struct((-F.col("mean")).alias("m"), F.col("group").alias("g"))).alias("top"),
        F.min_by(F.struct("group", "sum", "mean", "count"),
                 F.struct(F.col("mean").alias("m"), F.col("group").alias("g"))).alias("bottom"))
    overall = df.groupBy(*by).agg(F.avg(q(metric).cast("double")).alias("overall_mean"))
    both = ext.join(overall, list(by)) if by else ext.crossJoin(overall)
    return both.where(F.col("top").isNotNull()).select(
        *by,
        F.col("top.group").alias("top_group"), round_half_up(F.col("top.sum"), 2).alias("top_sum"),
        round_half_up(F.col("top.mean"), 2).alias("top_mean"), F.col("top.count").alias("top_count"),
        F.col("bottom.group").alias("bottom_group"),
        round_half_up(F.col("bottom.sum"), 2).alias("bottom_sum"),
        round_half_up(F.col("bottom.mean"), 2).alias("bottom_mean"),
        F.col("bottom.count").alias("bottom_count"),
        round_half_up(F.col("overall_mean"), 2).alias("overall_mean"))


def correlation_matrix(df: DataFrame, columns: Sequence[str], pairs_per_pass: int = 64) -> DataFrame:
    """Pearson r for every ordered pair (diagonal included) over rows where
    both values are present, 4 places; null for fewer than 2 rows or a
    constant column.

    A first aggregate finds each column's mean; the second sums products of
    mean-centred values per pair (plain sums, which codegen well and keep
    precision). Each aggregate covers up to ``pairs_per_pass`` pairs, so
    wide tables do not make one huge expression."""
    columns = list(columns)
    dtypes = dict(df.dtypes)

    def v(c: str) -> Column:
        x = q(c).cast("double")
        return F.when(F.isnan(x), None).otherwise(x) if dtypes[c] in ("double", "float") else x

    means_row = df.agg(*[F.avg(v(c)).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    means = [means_row[f"m{i}"] or 0.0 for i in range(len(columns))]
    centred = [v(c) - F.lit(means[i]) for i, c in enumerate(columns)]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    parts = []
    for start in range(0, len(pairs), pairs_per_pass):
        batch = pairs[start:start + pairs_per_pass]
        aggs = []
        for i, j in batch:
            both = centred[i].isNotNull() & centred[j].isNotNull()
            x, y = F.when(both, centred[i]), F.when(both, centred[j])
            aggs += [F.count(x).alias(f"n_{i}_{j}"), F.sum(x).alias(f"sx_{i}_{j}"), F.sum(y).alias(f"sy_{i}_{j}"),
                     F.sum(x * x).alias(f"sxx_{i}_{j}"), F.sum(y * y).alias(f"syy_{i}_{j}"),
                     F.sum(x * y).alias(f"sxy_{i}_{j}"),
                     ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias(f"vary_{i}_{j}")]
        wide = df.agg(*aggs)
        cells = []
        for i, j in batch:
            n = F.col(f"n_{i}_{j}").cast("double")
            sx, sy = F.col(f"sx_{i}_{j}"), F.col(f"sy_{i}_{j}")
            cxx = F.col(f"sxx_{i}_{j}") - sx * sx / n
            cyy = F.col(f"syy_{i}_{j}") - sy * sy / n
            cxy = F.col(f"sxy_{i}_{j}") - sx * sy / n
            den = F.sqrt(cxx * cyy)
            r = F.when((n >= 2) & F.col(f"vary_{i}_{j}") & (cxx > 0) & (cyy > 0) & (den > 0),
                       round_half_up(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cxy / den)), 4))
            for a, b in {(i, j), (j, i)}:
                cells.append(F.struct(F.lit(columns[a]).alias("col_a"), F.lit(columns[b]).alias("col_b"),
                                      F.lit(a * len(columns) + b).alias("_pos"),
                                      F.col(f"n_{i}_{j}").alias("n_pairs"), r.alias("r")))
        parts.append(wide.select(F.inline(F.array(*cells))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_pos").drop("_pos")


def trend_summary(df: DataFrame, time: str, metric: str, by: Sequence[str] = ()) -> DataFrame:
    """First and last row by time (ties by table position), the change in
    percent and its direction. Needs two rows; no sort, two aggregates.
    ``by`` names the key of tables whose rows ``df`` holds together."""
    v = q(metric).cast("double")
    rows = df.where(q(time).isNotNull() & v.isNotNull() & ~F.isnan(v)).select(
        *by, q(time).alias("_t"), v.alias("_v"), F.col(ROW))
    key = F.struct("_t", ROW)
    agg = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("points"),
                   F.min_by(F.struct("_t", "_v"), key).alias("first"),
                   F.max_by(F.struct("_t", "_v"), key).alias("last"))
    change = F.when(F.col("first._v") == 0, F.lit(0.0)).otherwise(
        round_half_up(F.lit(100.0) * (F.col("last._v") - F.col("first._v")) / F.col("first._v"), 2))
    return agg.where(F.col("points") >= 2).select(
        *by, "points", F.col("first._t").alias("first_time"), F.col("first._v").alias("first_value"),
        F.col("last._t").alias("last_time"), F.col("last._v").alias("last_value"),
        change.alias("change_pct"),
        F.when(change > config.TREND_STABLE_PCT, "Increasing")
        .when(change < -config.TREND_STABLE_PCT, "Decreasing").otherwise("Stable").alias("direction"))


def step_changes(df: DataFrame, time: str, metric: str, by: Sequence[str] = ()) -> DataFrame:
    """Largest rise and largest fall in percent between consecutive rows in
    time order (ties by table position); zero bases skipped; ties go to the
    earliest pair; needs 3 rows. Pairs come from a range-bucketed ``lag``,
    so no window runs over the whole table on one task. ``by`` names the key
    of tables whose rows ``df`` holds together; no pair spans two of them."""
    v = q(metric)
    rows = df.where(q(time).isNotNull() & v.isNotNull()
                    & (~F.isnan(v.cast("double")))).select(
        *by, q(time).alias("_t"), v.alias("_v"), F.col(ROW))
    pairs = consecutive_pairs(rows, [*by, "_t", ROW], [*by, "_t", "_v", ROW])
    for key in by:
        pairs = pairs.where(F.col(key) == F.col(f"prev_{key}"))
    base = F.col("prev__v").cast("double")
    change = round_half_up(F.lit(100.0) * (F.col("_v").cast("double") - base) / base, 2)
    steps = pairs.select(*by, F.when(base != 0, change).alias("chg"), F.col("prev__t").alias("ft"),
                         F.col("_t").alias("tt"), F.col("prev__v").alias("fv"),
                         F.col("_v").alias("tv"), F.col("prev__t").alias("ot"),
                         F.col(f"prev_{ROW}").alias("orow"))
    vtype = dict(rows.dtypes)["_v"]
    item = F.struct("chg", "ft", "tt", "fv", "tv")
    best = steps.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_pairs"),
        F.min_by(F.when(F.col("chg") > 0, item), F.when(F.col("chg") > 0, F.struct(
            (-F.col("chg")).alias("c"), F.col("ot"), F.col("orow")))).alias("rise"),
        F.min_by(F.when(F.col("chg") < 0, item), F.when(F.col("chg") < 0, F.struct(
            F.col("chg").alias("c"), F.col("ot"), F.col("orow")))).alias("fall"))
    # n rows give n - 1 pairs; three rows are needed.
    return best.where(F.col("_pairs") >= 2).select(
        *by, F.coalesce(F.col("rise.chg"), F.lit(0.0)).alias("rise_pct"),
        F.col("rise.ft").alias("rise_from_time"), F.col("rise.tt").alias("rise_to_time"),
        F.col("rise.fv").cast(vtype).alias("rise_from_value"), F.col("rise.tv").cast(vtype).alias("rise_to_value"),
        F.coalesce(F.col("fall.chg"), F.lit(0.0)).alias("fall_pct"),
        F.col("fall.ft").alias("fall_from_time"), F.col("fall.tt").alias("fall_to_time"),
        F.col("fall.fv").cast(vtype).alias("fall_from_value"), F.col("fall.tv").cast(vtype).alias("fall_to_value"))


def approx_quantile_profile(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Exact counts and approximate quartiles (rank error about n/accuracy)
    from mergeable sketches: one scan, no shuffle of values."""
    dtypes = dict(df.dtypes)

    def v(c: str) -> Column:
        x = q(c).cast("double")
        return F.when(F.isnan(x), None).otherwise(x) if dtypes[c] in ("double", "float") else x

    wide = df.agg(*[F.count(v(c)).alias(f"n{i}") for i, c in enumerate(columns)],
                  *[F.percentile_approx(v(c), [0.25, 0.5, 0.75], accuracy).alias(f"p{i}")
                    for i, c in enumerate(columns)])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
                               F.col(f"p{i}")[0].alias("q25"), F.col(f"p{i}")[1].alias("q50"),
                               F.col(f"p{i}")[2].alias("q75")) for i, c in enumerate(columns)])
    return wide.select(F.inline(cells))

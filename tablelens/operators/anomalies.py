"""Quality issues and outliers: missing, constant and all-unique columns;
interquartile and z-score outliers with their evidence; per-method totals.

Outlier checks unpivot the numeric columns into ``(column_name, _row,
value)`` cells and join them to one row of statistics per column (a
broadcast of a table whose size is the number of columns). Report caps
("the first 10 hits of a column in row order") are a per-column
``row_number`` that Spark plans as a group limit, so each task forwards at
most the cap per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens import config
from tablelens.functions.numbers import round_half_up
from tablelens.operators.profile import distinct_counts, missing_profile, numeric_moments, q
from tablelens.operators.quantiles import exact_quantiles, to_long_numeric
from tablelens.sources.tables import ROW


def missing_value_issues(df: DataFrame, columns: Sequence[str] | None = None,
                         profile: DataFrame | None = None) -> DataFrame:
    """An issue per column with missing cells: High above 20% of rows.
    ``profile`` may pass in the table's ``missing_profile``."""
    prof = (profile if profile is not None else missing_profile(df, columns)).where(F.col("missing_count") > 0)
    return prof.select(
        "column_name", "missing_count", "missing_pct",
        F.when(F.col("missing_pct") > config.MISSING_HIGH_PCT, "High").otherwise("Medium").alias("severity"),
        F.lit("MISSING_VALUES").alias("issue_type"), "position")


def constant_column_issues(df: DataFrame, columns: Sequence[str], moments: DataFrame | None = None,
                           rows: int | None = None) -> DataFrame:
    """A Low issue per numeric column with at least two values whose sample
    standard deviation rounds (4 places) to 0."""
    mom = moments if moments is not None else numeric_moments(df, columns)
    order = df.sparkSession.createDataFrame([(c, i + 1) for i, c in enumerate(columns)],
                                            "column_name string, position int")
    rows = df.count() if rows is None else rows
    out = (mom.where((F.col("count") >= 2) & (round_half_up(F.col("std"), 4) == 0))
           .join(order, "column_name")
           .select("column_name", F.col("min").alias("value"), F.lit("Low").alias("severity"),
                   F.lit("CONSTANT_COLUMN").alias("issue_type"), "position"))
    return out if rows > 1 else out.limit(0)


def unique_text_issues(df: DataFrame, columns: Sequence[str], min_rows: int = 10,
                       counts: DataFrame | None = None, rows: int | None = None) -> DataFrame:
    """A Low issue per text column whose values are all different (every row
    has a distinct non-null value) on more than ``min_rows`` rows. ``counts``
    may pass in the table's value counts."""
    rows = df.count() if rows is None else rows
    order = df.sparkSession.createDataFrame([(c, i + 1) for i, c in enumerate(columns)],
                                            "column_name string, position int")
    if counts is None:
        counts = distinct_counts(df, columns)
    else:
        counts = (counts.where(F.col("value").isNotNull() & F.col("column_name").isin(list(columns)))
                  .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count")))
    return (counts.join(order, "column_name")
            .where((F.col("distinct_count") == F.lit(rows)) & F.lit(rows > min_rows))
            .select("column_name", "distinct_count", F.lit(rows).cast("bigint").alias("rows"),
                    F.lit("Low").alias("severity"), F.lit("ALL_UNIQUE_TEXT").alias("issue_type"),
                    "position"))


def _cells(df: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    return to_long_numeric(df, columns, extra=[ROW, *keep])


def iqr_statistics(df: DataFrame, columns: Sequence[str], factor: float = config.IQR_FACTOR,
                   cells: DataFrame | None = None) -> DataFrame:
    """Per column with at least 3 values and IQR > 0: quartiles, median and
    fences."""
    cells = cells if cells is not None else to_long_numeric(df, columns)
    quart = exact_quantiles(cells, ["column_name"], "value", [0.25, 0.5, 0.75], ["q25", "median", "q75"])
    iqr = F.col("q75") - F.col("q25")
    return (quart.where((F.col("n") >= 3) & (iqr > 0))
            .select("column_name", "n", "q25", "median", "q75", iqr.alias("iqr"),
                    (F.col("q25") - factor * iqr).alias("lower"),
                    (F.col("q75") + factor * iqr).alias("upper")))


def iqr_outliers(df: DataFrame, columns: Sequence[str], *, factor: float = config.IQR_FACTOR,
                 limit: int | None = None, keep: Sequence[str] = (), stats: DataFrame | None = None) -> DataFrame:
    """Values strictly outside the IQR fences, with score |v - median| / IQR
    and evidence. ``limit`` keeps the first hits per column in row order
    (``hit_order``); ``None`` keeps all of them. ``stats`` may pass in the
    shared statistics frame (column_name, count, q25, median, q75)."""
    cells = _cells(df, columns, keep)
    if stats is None:
        stats = iqr_statistics(df, columns, factor, cells.select("column_name", "value"))
    else:
        stats = fences_from(stats, factor)
    hits = (cells.join(F.broadcast(stats), "column_name")
            .where((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))))
    score = round_half_up(F.abs(F.col("value") - F.col("median")) / F.col("iqr"), 2)
    dev = F.when(F.col("median") == 0, F.lit(0.0)).otherwise(
        round_half_up(F.lit(100.0) * F.abs(F.col("value") - F.col("median")) / F.col("median"), 1))
    out = hits.select(
        "column_name", F.col(ROW).alias("source_row"), *[q(k) for k in keep], "value",
        score.alias("score"),
        F.when(score >= 2, "Statistical Anomaly").otherwise("Unusual Observation").alias("anomaly_type"),
        round_half_up(F.col("q25"), 4).alias("q25"), round_half_up(F.col("q75"), 4).alias("q75"),
        round_half_up(F.col("lower"), 4).alias("lower"), round_half_up(F.col("upper"), 4).alias("upper"),
        round_half_up(F.col("median"), 4).alias("median"), dev.alias("deviation_pct"))
    return _cap(out, limit)


def fences_from(stats: DataFrame, factor: float = config.IQR_FACTOR) -> DataFrame:
    """IQR fences from a statistics frame, for columns with 3 values and IQR > 0."""
    iqr = F.col("q75") - F.col("q25")
    return (stats.where((F.col("count") >= 3) & (iqr > 0))
            .select("column_name", F.col("count").alias("n"), "q25", "median", "q75", iqr.alias("iqr"),
                    (F.col("q25") - factor * iqr).alias("lower"), (F.col("q75") + factor * iqr).alias("upper")))


def _cap(hits: DataFrame, limit: int | None) -> DataFrame:
    """Keep the first ``limit`` hits per column in row order, numbered by
    ``hit_order``; the per-column ``row_number <= limit`` plans as a group
    limit, so no task holds more than ``limit`` hits of a column. Without a
    limit every hit is kept and ``hit_order`` is left empty."""
    if limit is None:
        return hits.withColumn("hit_order", F.lit(None).cast("int"))
    w = Window.partitionBy("column_name").orderBy("source_row")
    return hits.withColumn("hit_order", F.row_number().over(w).cast("int")).where(F.col("hit_order") <= limit)


def zscore_statistics(df: DataFrame, columns: Sequence[str], moments: DataFrame | None = None) -> DataFrame:
    mom = moments if moments is not None else numeric_moments(df, columns)
    return mom.where((F.col("count") >= 3) & (F.col("std") > 0)).select("column_name", "mean", "std")


def zscore_outliers(df: DataFrame, columns: Sequence[str], *,
                    threshold: float = config.ZSCORE_THRESHOLD, limit: int | None = None,
                    keep: Sequence[str] = (), stats: DataFrame | None = None) -> DataFrame:
    """Values with |z| strictly above ``threshold`` (sample std), score |z|."""
    cells = _cells(df, columns, keep)
    stats = zscore_statistics(df, columns, stats)
    z = (F.col("value") - F.col("mean")) / F.col("std")
    hits = cells.join(F.broadcast(stats), "column_name").where(F.abs(z) > threshold)
    out = hits.select(
        "column_name", F.col(ROW).alias("source_row"), *[q(k) for k in keep], "value",
        round_half_up(z, 2).alias("z"), round_half_up(F.abs(z), 2).alias("score"),
        round_half_up(F.col("mean"), 4).alias("mean"), round_half_up(F.col("std"), 4).alias("std"),
        F.lit("Statistical Anomaly").alias("anomaly_type"))
    return _cap(out, limit)


def severity_of_score(score: Column) -> Column:
    """Item severity: High above 0.8, Medium above 0.5, else Low."""
    return F.when(score > 0.8, "High").when(score > 0.5, "Medium").otherwise("Low")


def anomaly_items(df: DataFrame, columns: Sequence[str], *, iqr_limit: int | None = config.IQR_ITEM_LIMIT,
                  z_limit: int | None = config.ZSCORE_ITEM_LIMIT, stats: DataFrame | None = None) -> DataFrame:
    """The anomaly report's items: IQR hits, then z-score hits, capped per
    column in row order (``None`` for no cap). ``stats`` may pass in the
    shared statistics frame of ``numeric_statistics``; then both methods
    come from one pass over the unpivoted cells."""
    if stats is not None and iqr_limit is not None and z_limit is not None:
        return _items_one_pass(df, columns, stats, iqr_limit, z_limit)
    iqr = iqr_outliers(df, columns, limit=iqr_limit, stats=stats).select(
        F.lit("iqr").alias("method"), "column_name", "source_row", "value", "score", "anomaly_type",
        "hit_order")
    z = zscore_outliers(df, columns, limit=z_limit, stats=stats).select(
        F.lit("zscore").alias("method"), "column_name", "source_row", "value", "score", "anomaly_type",
        "hit_order")
    return iqr.unionByName(z).withColumn("severity", severity_of_score(F.col("score")))


def _items_one_pass(df: DataFrame, columns: Sequence[str], stats: DataFrame, iqr_limit: int,
                    z_limit: int) -> DataFrame:
    cells = _cells(df, columns, [])
    iqr = F.col("q75") - F.col("q25")
    facts = stats.select(
        "column_name", "median", "mean", "std", iqr.alias("iqr"),
        F.when((F.col("count") >= 3) & (iqr > 0), F.col("q25") - config.IQR_FACTOR * iqr).alias("lower"),
        F.when((F.col("count") >= 3) & (iqr > 0), F.col("q75") + config.IQR_FACTOR * iqr).alias("upper"),
        ((F.col("count") >= 3) & (F.col("std") > 0)).alias("z_ok"))
    joined = cells.join(F.broadcast(facts), "column_name")
    v = F.col("value")
    iqr_hit = (v < F.col("lower")) | (v > F.col("upper"))
    z = (v - F.col("mean")) / F.col("std")
    z_hit = F.col("z_ok") & (F.abs(z) > config.ZSCORE_THRESHOLD)
    iqr_score = round_half_up(F.abs(v - F.col("median")) / F.col("iqr"), 2)
    z_score = round_half_up(F.abs(z), 2)
    hits = joined.where(F.coalesce(iqr_hit, F.lit(False)) | F.coalesce(z_hit, F.lit(False))).select(
        "column_name", F.col(ROW).alias("source_row"), "value",
        F.filter(F.array(
            F.when(iqr_hit, F.struct(F.lit("iqr").alias("method"), iqr_score.alias("score"),
                                     F.when(iqr_score >= 2, "Statistical Anomaly")
                                     .otherwise("Unusual Observation").alias("anomaly_type"))),
            F.when(z_hit, F.struct(F.lit("zscore").alias("method"), z_score.alias("score"),
                                   F.lit("Statistical Anomaly").alias("anomaly_type")))),
            lambda x: x.isNotNull()).alias("_m"))
    items = hits.select("column_name", "source_row", "value", F.explode("_m").alias("m")).select(
        F.col("m.method").alias("method"), "column_name", "source_row", "value",
        F.col("m.score").alias("score"), F.col("m.anomaly_type").alias("anomaly_type"))
    w = Window.partitionBy("method", "column_name").orderBy("source_row")
    limit = F.when(F.col("method") == "iqr", F.lit(iqr_limit)).otherwise(F.lit(z_limit))
    ranked = items.withColumn("hit_order", F.row_number().over(w).cast("int"))
    return (ranked.where(F.col("hit_order") <= F.lit(max(iqr_limit, z_limit))).where(F.col("hit_order") <= limit)
            .withColumn("severity", severity_of_score(F.col("score"))))


def anomaly_summary(df: DataFrame, columns: Sequence[str], *, limit: int = config.IQR_ITEM_LIMIT
                    ) -> DataFrame:
    """Hits per method and column, with per-method and overall totals: ``capped_count`` counts at most ``limit`` hits
    of a column, ``total_count`` every one. A column without outliers has zeros."""
    hits = (anomaly_items(df, columns, iqr_limit=None, z_limit=None).groupBy("method", "column_name")
            .agg(F.count(F.lit(1)).alias("total")).select("method", "column_name", "total"))
    none = df.sparkSession.createDataFrame([(m, c, 0) for m in ("iqr", "zscore") for c in (None, *columns)],
                                           "method string, column_name string, total bigint")
    counted = hits.unionByName(none).withColumn("capped", F.least("total", F.lit(limit)))
    sums = [F.sum("capped").cast("bigint").alias("capped_count"), F.sum("total").cast("bigint").alias("total_count")]
    per_column = counted.where("column_name is not null").groupBy("method", "column_name").agg(*sums)
    per_method = counted.groupBy("method").agg(*sums).withColumn("column_name", F.lit(None).cast("string"))
    total = counted.agg(*sums).withColumns({c: F.lit(None).cast("string") for c in ("method", "column_name")})
    return (per_column.unionByName(per_method).unionByName(total)
            .orderBy(F.col("method").asc_nulls_last(), F.col("column_name").asc_nulls_last()))


def quality_issues(df_std: DataFrame, numeric: Sequence[str], texts: Sequence[str], *,
                   stats: DataFrame | None = None, counts: DataFrame | None = None,
                   rows: int | None = None, missing: DataFrame | None = None) -> DataFrame:
    """Missing, constant and all-unique issues of a standardised table, in
    column order, then issue order within a column. ``stats`` and
    ``counts`` may pass in the shared statistics and value counts."""
    order = {"MISSING_VALUES": 1, "CONSTANT_COLUMN": 2, "ALL_UNIQUE_TEXT": 3}
    miss = missing_value_issues(df_std, profile=missing).select("issue_type", "column_name", "severity", "position",
                                               F.col("missing_pct").alias("measure"))
    const = constant_column_issues(df_std, numeric, stats, rows).select(
        "issue_type", "column_name", "severity", F.lit(0).alias("position"),
        F.col("value").alias("measure"))
    uniq = unique_text_issues(df_std, texts, counts=counts, rows=rows).select(
        "issue_type", "column_name", "severity", F.lit(0).alias("position"),
        F.col("distinct_count").cast("double").alias("measure"))
    cols = [c for c in df_std.columns if c != ROW]
    pos = df_std.sparkSession.createDataFrame([(c, i + 1) for i, c in enumerate(cols)],
                                              "column_name string, col_pos int")
    kind = F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))])
    allissues = miss.unionByName(const).unionByName(uniq).join(pos, "column_name")
    w = Window.orderBy("col_pos", kind[F.col("issue_type")])
    return allissues.select("issue_type", "column_name", "severity", "measure",
                            F.row_number().over(w).cast("int").alias("position"))

"""Column and table profiles: missing values, cardinality, samples,
numeric and temporal summaries, semantic classes and roles, duplicates.

Every per-column figure comes from one wide aggregate or from one unpivoted
``(column_name, value)`` frame, so the number of Spark jobs does not grow
with the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens import config
from tablelens.functions.dates import parse_datetime
from tablelens.functions.numbers import float_text, round_half_up, safe_pct
from tablelens.functions.text import trim_unicode
from tablelens.operators.quantiles import column_quantiles
from tablelens.sources.tables import ROW, data_columns, unpivot


def q(name: str) -> Column:
    """A column reference that tolerates dots and spaces in the name."""
    return F.col(f"`{name}`")


def type_name(dtype: T.DataType) -> str:
    """Short lower-case type name; wall-clock timestamps read as 'timestamp'."""
    name = dtype.simpleString()
    return "timestamp" if name == "timestamp_ntz" else name


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def is_temporal(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType))


def missing_cell(name: str, dtype: T.DataType) -> Column:
    """True when a cell is null, or NaN in a floating column."""
    c = q(name)
    return (c.isNull() | F.isnan(c)) if is_floating(dtype) else c.isNull()


def as_text(name: str, dtype: T.DataType) -> Column:
    """A cell as exact text for counting values; NaN becomes null and -0.0
    reads as 0.0."""
    c = q(name)
    if isinstance(dtype, T.StringType):
        return c
    if is_floating(dtype):
        return F.when(F.isnan(c), F.lit(None)).otherwise((c + F.lit(0.0)).cast("string"))
    if isinstance(dtype, T.BinaryType):
        return F.base64(c)
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def long_values(df: DataFrame, columns: Sequence[str] | None = None, *,
                keep_row: bool = False) -> DataFrame:
    """Unpivot columns into ``(column_name, value)`` text cells (nulls kept)."""
    columns = list(columns) if columns is not None else data_columns(df)
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    return unpivot(df, {c: as_text(c, dtypes[c]) for c in columns}, [ROW] if keep_row else [])


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows per ``(column_name, value)``, the null value included.

    Repeats combine before the shuffle, so a value that fills a third of a
    column costs one partial row per task."""
    return long_values(df, columns).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("count"))


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct non-null values per column (NaN excluded, text exact)."""
    columns = list(columns) if columns is not None else data_columns(df)
    counts = (long_values(df, columns).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.lit(1).alias("_one"))
              .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count")))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(counts, "column_name", "left").select(
        "column_name", F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"))


def cardinality_band(count: Column) -> Column:
    return (F.when(count <= config.LOW_CARDINALITY, "low")
            .when(count <= config.MEDIUM_CARDINALITY, "medium").otherwise("high"))


def _column_positions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.sparkSession.createDataFrame(
        [(c, i + 1) for i, c in enumerate(columns)], "column_name string, position int")


def missing_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: missing cells (null, or NaN in floating columns) and their
    share of rows. One scan, no shuffle."""
    columns = list(columns) if columns is not None else data_columns(df)
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(missing_cell(c, dtypes[c])).alias(f"_m{i}")
                    for i, c in enumerate(columns)])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                               F.col(f"_m{i}").alias("missing_count")) for i, c in enumerate(columns)])
    return wide.select("_rows", F.inline(cells)).select(
        "column_name", "position", "missing_count",
        safe_pct(F.col("missing_count"), F.col("_rows")).alias("missing_pct"))


def cardinality_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct non-null values per column and a low/medium/high band."""
    counts = distinct_counts(df, columns)
    return counts.select("column_name", "distinct_count",
                         cardinality_band(F.col("distinct_count")).alias("cardinality"))


def approx_cardinality_profile(df: DataFrame, columns: Sequence[str] | None = None,
                               lg_k: int = 14, exact_below: int = 200) -> DataFrame:
    """Distinct values per column from HyperLogLog sketches: one scan, a few
    kilobytes of state per column, no shuffle of values. Columns whose
    estimate is under ``exact_below`` are then counted exactly in a second,
    cheap pass (they have few values), so small cardinalities and the
    low/medium/high bands are exact."""
    columns = list(columns) if columns is not None else data_columns(df)
    dtypes = {f.name: f.dataType for f in df.schema.fields}

    def sketch_input(c: str) -> Column:
        dt = dtypes[c]
        if isinstance(dt, (T.StringType, T.LongType, T.IntegerType, T.BinaryType)):
            return q(c)
        return as_text(c, dt)

    row = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(c), lg_k)).alias(f"_d{i}")
                   for i, c in enumerate(columns)]).first()
    estimates = {c: int(row[f"_d{i}"] or 0) for i, c in enumerate(columns)}
    small = [c for c in columns if estimates[c] < exact_below]
    if small:
        estimates.update({r.column_name: r.distinct_count for r in distinct_counts(df, small).collect()})
    frame = df.sparkSession.createDataFrame([(c, estimates[c]) for c in columns],
                                            "column_name string, distinct_estimate bigint")
    return frame.select("column_name", "distinct_estimate",
                        cardinality_band(F.col("distinct_estimate")).alias("cardinality"))


def sample_values(df: DataFrame, columns: Sequence[str] | None = None, k: int = 5) -> DataFrame:
    """The first ``k`` non-null values of each column in row order, as text.

    ``row_number() <= k`` per column is planned as a group limit, so each task
    keeps at most ``k`` candidates per column before the shuffle."""
    columns = list(columns) if columns is not None else data_columns(df)
    floats = [f.name for f in df.schema.fields if f.name in columns and is_floating(f.dataType)]
    if floats:
        df = df.select(*[(F.when(F.isnan(q(c)), None).otherwise(float_text(q(c))).alias(c) if c in floats
                          else q(c)) for c in df.columns])
    cells = long_values(df, columns, keep_row=True).where(F.col("value").isNotNull())
    w = Window.partitionBy("column_name").orderBy(ROW)
    firsts = cells.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    picked = firsts.groupBy("column_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct(ROW, "value"))), lambda s: s["value"])
        .alias("samples"))
    names = _column_positions(df, columns)
    return (names.join(picked, "column_name", "left")
            .select("column_name", F.coalesce("samples", F.array().cast("array<string>")).alias("samples"),
                    "position")
            .orderBy("position").drop("position"))


def numeric_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, sum, min, max, mean, sample std and variance, zero and negative
    counts per numeric column (NaN as missing), from one wide aggregate.
    Sums are taken as decimals so they do not depend on row order."""
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(columns):
        v = F.when(F.isnan(q(c)), None).otherwise(q(c)).cast("double") if is_floating(dtypes[c]) \
            else q(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.min(v).alias(f"mn{i}"), F.max(v).alias(f"mx{i}"),
                 F.avg(v).alias(f"av{i}"), F.stddev_samp(v).alias(f"sd{i}"),
                 F.var_samp(v).alias(f"vr{i}"), F.sum(v).alias(f"sm{i}"),
                 F.count_if(v == 0).alias(f"z{i}"), F.count_if(v < 0).alias(f"ng{i}")]
    wide = df.agg(*aggs)
    cells = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"), F.col(f"sm{i}").alias("sum"),
        F.col(f"mn{i}").alias("min"), F.col(f"mx{i}").alias("max"), F.col(f"av{i}").alias("mean"),
        F.when(F.col(f"n{i}") == 1, F.lit(0.0)).otherwise(F.col(f"sd{i}")).alias("std"),
        F.when(F.col(f"n{i}") == 1, F.lit(0.0)).otherwise(F.col(f"vr{i}")).alias("variance"),
        F.col(f"z{i}").alias("zero_count"), F.col(f"ng{i}").alias("negative_count"))
        for i, c in enumerate(columns)])
    return wide.select(F.inline(cells))


def numeric_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unrounded moments and exact quartiles per numeric column: the shared
    statistics frame that profiles, outlier checks and cleaning all read."""
    columns = list(columns)
    moments = numeric_moments(df, columns)
    quarts = column_quantiles(df, columns, [0.25, 0.5, 0.75], ["q25", "median", "q75"])
    return (moments.join(quarts.drop("n"), "column_name", "left")
            .withColumn("iqr", F.col("q75") - F.col("q25")))


def numeric_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Descriptive statistics per numeric column, rounded for display: four
    places, and two for the coefficient of variation."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.name != ROW and is_numeric(f.dataType)]
    stats = numeric_statistics(df, columns)
    def r4(c: str) -> Column:
        return round_half_up(F.col(c), 4)

    order = _column_positions(df, columns)
    return (stats.join(order, "column_name").orderBy("position").select(
        "column_name", "count", r4("min").alias("min"), r4("max").alias("max"),
        r4("mean").alias("mean"), r4("median").alias("median"), r4("std").alias("std"),
        r4("variance").alias("variance"), r4("q25").alias("q25"), r4("q75").alias("q75"),
        r4("iqr").alias("iqr"), cv_pct(F.col("std"), F.col("mean")).alias("cv_pct"),
        "zero_count", "negative_count"))


def cv_pct(std: Column, mean: Column) -> Column:
    """Coefficient of variation in percent, 0 when the mean is 0."""
    return F.when(mean.isNull(), F.lit(None).cast("double")).when(mean == 0, F.lit(0.0)).otherwise(
        round_half_up(F.lit(100.0) * std / mean, 2))


def time_named(name: str, domain: config.Domain | None = None) -> bool:
    norm = config.normalise_name(name)
    if any(part in norm for part in config.TIME_NAME_PARTS):
        return True
    return domain is not None and norm in domain.time_keywords


def temporal_profile(df: DataFrame, domain: config.Domain | None = None) -> DataFrame:
    """Range of every timestamp column, and parse rate and range of every
    text column whose name suggests a time. All rows, one scan."""
    fields = [f for f in df.schema.fields if f.name != ROW]
    texts = {f.name for f in fields if isinstance(f.dataType, T.StringType) and time_named(f.name, domain)}
    # Trim in its own projection: the parser reads each value many times.
    df = df.select(*[(trim_unicode(q(f.name)).alias(f.name) if f.name in texts else q(f.name)) for f in fields])
    df = df.select("*", *[parse_datetime(q(f.name)).alias(f"__ts{i}") for i, f in enumerate(fields) if f.name in texts])
    aggs, cells = [], []
    for i, f in enumerate(fields):
        if is_temporal(f.dataType):
            v = q(f.name).cast("timestamp_ntz")
            aggs += [F.count(v).alias(f"n{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
            cells.append(F.struct(F.lit(f.name).alias("column_name"), F.lit("timestamp").alias("kind"),
                                  F.col(f"n{i}").alias("non_null"), F.col(f"n{i}").alias("parsed"),
                                  F.lit(100.0).alias("parse_pct"), F.col(f"lo{i}").alias("min_ts"),
                                  F.col(f"hi{i}").alias("max_ts"), F.lit(True).alias("is_temporal")))
        elif f.name in texts:
            text = q(f.name)
            ts = F.col(f"__ts{i}")
            aggs += [F.count(text).alias(f"n{i}"), F.count(ts).alias(f"p{i}"),
                     F.min(ts).alias(f"lo{i}"), F.max(ts).alias(f"hi{i}")]
            pct = safe_pct(F.col(f"p{i}"), F.col(f"n{i}"))
            cells.append(F.struct(F.lit(f.name).alias("column_name"), F.lit("text").alias("kind"),
                                  F.col(f"n{i}").alias("non_null"), F.col(f"p{i}").alias("parsed"),
                                  pct.alias("parse_pct"), F.col(f"lo{i}").alias("min_ts"),
                                  F.col(f"hi{i}").alias("max_ts"),
                                  (pct > F.lit(config.DATE_NAME_PARSE_RATE * 100)).alias("is_temporal")))
    if not cells:
        return df.sparkSession.createDataFrame(
            [], "column_name string, kind string, non_null bigint, parsed bigint, parse_pct double, "
                "min_ts timestamp_ntz, max_ts timestamp_ntz, is_temporal boolean")
    return df.agg(*aggs).select(F.inline(F.array(*cells)))


def identifier_named(name: str, domain: config.Domain | None = None) -> bool:
    norm = config.normalise_name(name)
    if any(part in norm for part in config.IDENTIFIER_NAME_PARTS):
        return True
    return domain is not None and norm in domain.id_keywords


def column_facts(df: DataFrame, domain: config.Domain | None = None,
                 columns: Sequence[str] | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Per column: rows ``n``, distinct non-null values ``u``, whether every
    value is a boolean token, and (for time-named text) the parse rate of
    its first 50 non-null values. The inputs of the semantic classes."""
    columns = list(columns) if columns is not None else data_columns(df)
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    counts = counts if counts is not None else value_counts(df, columns)
    per_col = (counts.where(F.col("value").isNotNull())
               .groupBy("column_name")
               .agg(F.count(F.lit(1)).alias("u"),
                    F.bool_and(F.lower("value").isin(list(config.BOOLEAN_TOKENS))).alias("all_bool")))
    rows = counts.groupBy("column_name").agg(F.sum("count").alias("n"))
    sampled = [c for c in columns if isinstance(dtypes[c], T.StringType) and time_named(c, domain)]
    if sampled:
        firsts = (long_values(df, sampled, keep_row=True).where(F.col("value").isNotNull())
                  .withColumn("_rn", F.row_number().over(Window.partitionBy("column_name").orderBy(ROW)))
                  .where(F.col("_rn") <= config.DATE_SAMPLE_SIZE)
                  .groupBy("column_name")
                  .agg((F.count_if(parse_datetime(F.col("value")).isNotNull()) / F.count(F.lit(1)))
                       .alias("sample_parse_rate")))
    else:
        firsts = df.sparkSession.createDataFrame([], "column_name string, sample_parse_rate double")
    names = df.sparkSession.createDataFrame(
        [(c, i + 1, dtypes[c].simpleString()) for i, c in enumerate(columns)],
        "column_name string, position int, data_type string")
    return (names.join(per_col, "column_name", "left").join(firsts, "column_name", "left")
            .crossJoin(F.broadcast(rows.agg(F.max("n").alias("n"))))
            .select("column_name", "position", "data_type",
                    F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("u", F.lit(0)).alias("u"),
                    F.coalesce("all_bool", F.lit(True)).alias("all_bool"), "sample_parse_rate")
            .orderBy("position"))


_NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def classify_expr(domain: config.Domain, columns: Sequence[str]) -> Column:
    """The five semantic classes as one expression over ``column_facts``."""
    n, u = F.col("n"), F.col("u")
    id_cols = [c for c in columns if identifier_named(c, domain)]
    time_cols = [c for c in columns if time_named(c, domain)]
    unique_enough = (u >= F.greatest(F.lit(1), F.floor(n * 0.8))) | ((n <= 15) & (u >= n - 2))
    dt = F.col("data_type")
    numeric = dt.isin(*_NUMERIC_TYPES) | dt.startswith("decimal")
    return (F.when(F.col("column_name").isin(id_cols) & unique_enough, "identifier")
            .when((dt == "boolean") | ((u <= 2) & F.col("all_bool")), "boolean")
            .when(numeric, "numerical")
            .when(dt.isin("date", "timestamp", "timestamp_ntz"), "datetime")
            .when((dt == "string") & F.col("column_name").isin(time_cols)
                  & (F.coalesce(F.col("sample_parse_rate"), F.lit(0.0)) > config.DATE_NAME_PARSE_RATE),
                  "datetime")
            .otherwise("categorical"))


def classify_columns(df: DataFrame, domain: str | None = None) -> DataFrame:
    """One semantic class per column: identifier, boolean, numerical,
    datetime or categorical (first rule that holds)."""
    dom = config.domain_for(domain)
    facts = column_facts(df, dom)
    return facts.select("column_name", classify_expr(dom, data_columns(df)).alias("inferred_class"),
                        "position").orderBy("position").drop("position")


def column_roles(df: DataFrame, domain: str | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Role and suitability for grouping, measuring and time series, with the
    domain's group keywords forcing text and boolean columns to grouping.
    ``counts`` may pass in the table's ``value_counts`` when already known."""
    dom = config.domain_for(domain)
    facts = column_facts(df, dom, counts=counts)
    cols = data_columns(df)
    forced = [c for c in cols if any(k in config.normalise_name(c) for k in dom.group_keywords)]
    u = F.col("u")
    cls = F.col("inferred_class")
    base_group = (F.when(cls == "boolean", True)
                  .when(cls == "numerical", u <= config.NUMERIC_GROUPABLE_CARDINALITY)
                  .when(cls == "categorical", u <= config.GROUPABLE_CARDINALITY)
                  .otherwise(False))
    is_forced = cls.isin("categorical", "boolean") & F.col("column_name").isin(forced)
    base_role = (F.when(cls == "identifier", "identifier").when(cls == "boolean", "grouping")
                 .when(cls == "numerical", "measurement").when(cls == "datetime", "temporal")
                 .when(u <= config.GROUPABLE_CARDINALITY, "grouping").otherwise("general"))
    return (facts.withColumn("inferred_class", classify_expr(dom, cols))
            .select("column_name", "inferred_class",
                    F.when(is_forced, "grouping").otherwise(base_role).alias("role"),
                    (base_group | is_forced).alias("can_group"),
                    (cls == "numerical").alias("can_measure"),
                    (cls == "datetime").alias("can_time"), "u", "position")
            .orderBy("position"))


def duplicate_count(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows, and rows equal in every column to an earlier row (nulls equal,
    NaN equals NaN). Repeats combine map-side before the shuffle."""
    columns = list(columns) if columns is not None else data_columns(df)
    groups = df.groupBy(*[q(c) for c in columns]).agg(F.count(F.lit(1)).alias("_c"))
    return groups.agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("rows"),
                      F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


CLASSES = ("identifier", "numerical", "categorical", "datetime", "boolean")


def dataset_profile(df: DataFrame, domain: str | None = None) -> DataFrame:
    """One row: rows, columns, missing cells, duplicate rows and the column
    names of each semantic class in schema order."""
    cols = data_columns(df)
    classes = classify_columns(df, domain).withColumn(
        "position", F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name")))
    lists = classes.agg(*[
        F.transform(F.array_sort(F.collect_list(F.when(F.col("inferred_class") == k,
                                                       F.struct("position", "column_name")))),
                    lambda s: s["column_name"]).alias(f"{k}_columns") for k in CLASSES])
    missing = missing_profile(df, cols).agg(F.sum("missing_count").cast("bigint").alias("missing_cells"))
    dups = duplicate_count(df, cols)
    return (dups.crossJoin(missing).crossJoin(lists)
            .select("rows", F.lit(len(cols)).alias("columns"), "missing_cells", "duplicate_rows",
                    *[f"{k}_columns" for k in CLASSES]))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Type, rows, missing and distinct counts for every column of several
    tables, as one job: the tables are unpivoted and unioned, then counted
    by ``(table_name, column_name, value)`` together."""
    spark = next(iter(tables.values())).sparkSession
    longs, meta = [], []
    for name, df in tables.items():
        cols = data_columns(df)
        dtypes = {f.name: f.dataType for f in df.schema.fields}
        longs.append(long_values(df, cols).select(F.lit(name).alias("table_name"), "*"))
        meta += [(name, c, i + 1, type_name(dtypes[c])) for i, c in enumerate(cols)]
    union = longs[0]
    for other in longs[1:]:
        union = union.unionByName(other)
    per_value = union.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    per_col = per_value.groupBy("table_name", "column_name").agg(
        F.sum("c").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("c"))), F.lit(0)).alias("missing_count"),
        F.count("value").alias("distinct_count"))
    names = spark.createDataFrame(meta, "table_name string, column_name string, position int, "
                                        "data_type string")
    return (names.join(per_col, ["table_name", "column_name"], "left")
            .select("table_name", "column_name", "data_type",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("missing_count", F.lit(0)).cast("bigint").alias("missing_count"),
                    F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
                    safe_pct(F.coalesce("missing_count", F.lit(0)), F.coalesce("rows", F.lit(0)))
                    .alias("missing_pct"), "position")
            .orderBy("table_name", "position").drop("position"))


def preview_rows(df: DataFrame, n: int = 25) -> DataFrame:
    """The first ``n`` rows in table order with their position."""
    return (df.where(F.col(ROW) < n).orderBy(ROW)
            .select(F.col(ROW).alias("source_row"), *[q(c) for c in data_columns(df)]))


__all__ = [
    "approx_cardinality_profile", "cardinality_profile", "classify_columns", "column_facts",
    "column_roles", "dataset_profile", "distinct_counts", "duplicate_count", "long_values",
    "missing_profile", "numeric_profile", "numeric_statistics", "preview_rows", "profile_tables",
    "sample_values", "temporal_profile", "value_counts",
]

"""Cleaning: trim text and null its missing tokens, convert text columns to
numbers or timestamps by parse rate, drop whole-row duplicates, fill numeric
gaps with medians and text gaps with modes, and flag IQR outlier rows.

The order matters and is kept: duplicates are judged after trimming and
conversion, fill values are computed after de-duplication, and the outlier
fences after filling.

Two small actions decide the plan (conversion rates per text column; fill
values per column); each returns one row per column to the Spark driver. The
de-duplicated table is written once to the checkpoint folder so later
statistics reread it instead of repeating the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens import config
from tablelens.functions.dates import parse_datetime
from tablelens.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, safe_pct
from tablelens.functions.text import null_tokens, trim_unicode
from tablelens.operators.profile import is_floating, is_numeric, is_temporal, q
from tablelens.operators.quantiles import exact_quantiles, to_long_numeric
from tablelens.session import write_and_reread
from tablelens.sources.tables import ROW, data_columns, unpivot


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.name != ROW and isinstance(f.dataType, T.StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.name != ROW and is_numeric(f.dataType)]


def standardize_text(df: DataFrame, *, nan_as_null: bool = False) -> DataFrame:
    """Trim every text column of Unicode white space and null the missing
    tokens; case is kept and other columns pass through. With
    ``nan_as_null`` NaN in floating columns becomes null too.

    Trimming and the token check are two projections, so each value is
    trimmed once (the optimizer keeps a non-trivial expression that is read
    twice in its own projection)."""
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name != ROW}
    trimmed = df.select(*[(trim_unicode(q(c)).alias(c) if c in texts else q(c)) for c in df.columns])
    out = []
    for f in df.schema.fields:
        if f.name in texts:
            out.append(null_tokens(q(f.name)).alias(f.name))
        elif nan_as_null and is_floating(f.dataType):
            out.append(F.when(F.isnan(q(f.name)), F.lit(None)).otherwise(q(f.name)).alias(f.name))
        else:
            out.append(q(f.name))
    return trimmed.select(*out)


def conversion_rates(df: DataFrame, columns: Sequence[str] | None = None, *, standardize: bool = False) -> DataFrame:
    """Per text column: non-null values, plain numbers, whole numbers, and
    values that parse as dates with their range. With ``standardize`` the
    text is first trimmed and its missing tokens nulled.

    The text cells are unpivoted first, so each cell is parsed once and the
    aggregate is grouped by column name with a map-side combine."""
    columns = list(columns) if columns is not None else string_columns(df)
    if not columns:
        return df.sparkSession.createDataFrame(
            [], "column_name string, non_null bigint, numeric_count bigint, integer_count bigint, "
                "parsed bigint, min_ts timestamp_ntz, max_ts timestamp_ntz")
    cells = unpivot(df, {c: q(c) for c in columns}).withColumnRenamed("value", "v")
    v = F.col("v")
    if standardize:
        cells = cells.withColumn("v", trim_unicode(v)).withColumn("v", null_tokens(v))
    # Numbers start with a digit, a sign or a point, which all sort before a colon.
    number = (v < ":") & v.rlike(DECIMAL_PATTERN)
    feats = cells.select("column_name", "v", parse_datetime(v).alias("ts"), number.alias("d")).select(
        "*", (F.col("d") & v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull()).alias("i"))
    rates = feats.groupBy("column_name").agg(
        F.count("v").alias("non_null"), F.count_if("d").alias("numeric_count"),
        F.count_if("i").alias("integer_count"), F.count("ts").alias("parsed"),
        F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"))
    order = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _pos int")
    return order.join(rates, "column_name", "left").orderBy("_pos").select(
        "column_name", F.coalesce("non_null", F.lit(0)).alias("non_null"),
        F.coalesce("numeric_count", F.lit(0)).alias("numeric_count"),
        F.coalesce("integer_count", F.lit(0)).alias("integer_count"),
        F.coalesce("parsed", F.lit(0)).alias("parsed"), "min_ts", "max_ts")


def numeric_decision(rates: DataFrame) -> DataFrame:
    """Which text columns become numbers: strictly more than 80% of non-null
    values are plain decimals; bigint when all of those are whole numbers."""
    converted = F.col("numeric_count") > F.col("non_null") * config.CONVERSION_RATE
    return rates.select(
        "column_name", "non_null", "numeric_count",
        safe_pct(F.col("numeric_count"), F.col("non_null")).alias("numeric_pct"),
        converted.alias("converted"),
        F.when(converted & (F.col("integer_count") == F.col("numeric_count")), "bigint")
        .when(converted, "double").alias("target_type"))


def datetime_decision(rates: DataFrame) -> DataFrame:
    """Which remaining text columns become timestamps, by the same rule."""
    converted = F.col("parsed") > F.col("non_null") * config.CONVERSION_RATE
    return rates.select(
        "column_name", "non_null", "parsed",
        safe_pct(F.col("parsed"), F.col("non_null")).alias("parse_pct"),
        converted.alias("converted"),
        F.when(converted, F.col("min_ts")).alias("min_ts"),
        F.when(converted, F.col("max_ts")).alias("max_ts"))


@dataclass
class ConversionPlan:
    """Text columns to convert: name -> 'bigint', 'double' or 'timestamp'."""

    targets: dict[str, str] = field(default_factory=dict)

    @property
    def numeric(self) -> list[str]:
        return [c for c, t in self.targets.items() if t in ("bigint", "double")]

    @property
    def datetime(self) -> list[str]:
        return [c for c, t in self.targets.items() if t == "timestamp"]


def plan_conversions(df: DataFrame, convert: bool = True, *, standardize: bool = False) -> ConversionPlan:
    """Decide conversions from one aggregate (one row per text column), with
    ``standardize`` for text that isn't trimmed yet."""
    if not convert:
        return ConversionPlan()
    rows = conversion_rates(df, standardize=standardize).collect()
    targets: dict[str, str] = {}
    for r in rows:
        if r.numeric_count > r.non_null * config.CONVERSION_RATE:
            targets[r.column_name] = "bigint" if r.integer_count == r.numeric_count else "double"
        elif r.parsed > r.non_null * config.CONVERSION_RATE:
            targets[r.column_name] = "timestamp"
    order = string_columns(df)
    return ConversionPlan({c: targets[c] for c in order if c in targets})


def apply_conversions(df: DataFrame, plan: ConversionPlan) -> DataFrame:
    """Convert the planned columns; values that fail become null."""
    out = []
    for c in df.columns:
        target = plan.targets.get(c)
        v = q(c)
        if target in ("bigint", "double"):
            out.append(F.when(v.rlike(DECIMAL_PATTERN), v.try_cast(target)).alias(c))
        elif target == "timestamp":
            out.append(parse_datetime(v).alias(c))
        else:
            out.append(v)
    return df.select(*out)


def drop_duplicates(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep the earliest row (lowest ``_row``) of each set of rows equal in
    every column; nulls equal nulls, NaN equals NaN. Repeats combine
    map-side, so a heavily repeated row does not load one task."""
    columns = list(columns) if columns is not None else data_columns(df)
    kept = df.groupBy(*[q(c) for c in columns]).agg(F.min(ROW).alias(ROW))
    return kept.select(*[q(c) for c in columns], ROW)


@dataclass
class FillPlan:
    medians: dict[str, float | None]
    modes: dict[str, str]
    missing: dict[str, int]
    rows: int


def column_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    long = to_long_numeric(df, columns)
    return exact_quantiles(long, ["column_name"], "value", [0.5], ["median"])


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Most frequent non-null text per column, smallest value on ties."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, mode string")
    counts = (unpivot(df, {c: q(c).cast("string") for c in columns}).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c")))
    return counts.groupBy("column_name").agg(
        F.min_by("value", F.struct((-F.col("c")).alias("neg"), F.col("value").alias("v"))).alias("mode"))


def plan_fills(df: DataFrame) -> FillPlan:
    """Missing counts, medians of numeric columns and modes of text and
    boolean columns, collected as one small row per column."""
    cols = data_columns(df)
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    nums = [c for c in cols if is_numeric(dtypes[c])]
    texts = [c for c in cols if isinstance(dtypes[c], (T.StringType, T.BooleanType))]
    missing_row = df.agg(F.count(F.lit(1)).alias("_rows"), *[
        F.count_if(q(c).isNull() | (F.isnan(q(c)) if is_floating(dtypes[c]) else F.lit(False)))
        .alias(f"m{i}") for i, c in enumerate(cols)]).first()
    rows = int(missing_row["_rows"])
    medians = {r.column_name: r.median for r in column_medians(df, nums).collect()} if nums else {}
    modes = {r.column_name: r.mode for r in column_modes(df, texts).collect()}
    return FillPlan(
        medians={c: medians.get(c) for c in nums},
        modes={c: modes.get(c) if modes.get(c) is not None else "Unknown" for c in texts},
        missing={c: int(missing_row[f"m{i}"]) for i, c in enumerate(cols)},
        rows=int(missing_row["_rows"]))


def apply_fills(df: DataFrame, plan: FillPlan, *, numeric_as_double: bool = True) -> DataFrame:
    """Numeric nulls take the median (as double), text and boolean nulls the
    mode; timestamps keep their nulls."""
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for c in df.columns:
        v = q(c)
        dt = dtypes[c]
        if c in plan.medians:
            d = F.when(F.isnan(v), None).otherwise(v).cast("double") if is_floating(dt) else v.cast("double")
            med = plan.medians[c]
            filled = d if med is None else F.coalesce(d, F.lit(float(med)))
            out.append((filled if numeric_as_double else filled.cast(dt)).alias(c))
        elif c in plan.modes:
            out.append(F.coalesce(v, F.lit(plan.modes[c]).cast(dt)).alias(c))
        else:
            out.append(v)
    return df.select(*out)


def outlier_fence_columns(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    """Numeric columns the cleaning outlier check looks at: names that do
    not end in id, pk, code or number."""
    columns = list(columns) if columns is not None else numeric_columns(df)
    return [c for c in columns
            if not config.normalise_name(c).endswith(config.OUTLIER_SKIP_SUFFIXES)]


def iqr_fences(df: DataFrame, columns: Sequence[str], factor: float = config.IQR_FACTOR) -> dict:
    """Per column with IQR > 0: (lower, upper) fences from exact quartiles."""
    if not columns:
        return {}
    long = to_long_numeric(df, columns)
    quart = exact_quantiles(long, ["column_name"], "value", [0.25, 0.75], ["q25", "q75"])
    out = {}
    for r in quart.collect():
        iqr = r.q75 - r.q25
        if iqr > 0:
            out[r.column_name] = (r.q25 - factor * iqr, r.q75 + factor * iqr)
    return out


def flag_outlier_rows(df: DataFrame, columns: Sequence[str] | None = None,
                      factor: float = config.IQR_FACTOR, fences: dict | None = None) -> DataFrame:
    """Add ``outlier_columns`` (checked columns strictly outside their IQR
    fences, in schema order) and ``is_outlier``. Nothing is removed. The
    fences are one small row per column, inlined into the projection;
    ``fences`` may pass them in when already computed."""
    checked = outlier_fence_columns(df, columns)
    fences = fences if fences is not None else iqr_fences(df, checked, factor)
    flags = [F.when((q(c).cast("double") < lo) | (q(c).cast("double") > hi), F.lit(c))
             for c, (lo, hi) in ((c, fences[c]) for c in checked if c in fences)]
    names = F.filter(F.array(*flags), lambda x: x.isNotNull()) if flags else F.array().cast("array<string>")
    return df.withColumn("outlier_columns", names).withColumn(
        "is_outlier", F.size("outlier_columns") > 0)


@dataclass
class CleaningResult:
    """The cleaned table and what each step did."""

    cleaned: DataFrame
    deduplicated: DataFrame
    rows_before: int
    rows_after: int
    columns_before: int
    columns_after: int
    duplicates_removed: int
    standardized: list[str]
    conversions: ConversionPlan
    fills: FillPlan | None
    steps: list[str]

    @property
    def missing_handled(self) -> int:
        return sum(self.fills.missing.values()) if self.fills else 0

    @property
    def warnings(self) -> list[str]:
        if not self.fills or self.fills.rows == 0:
            return []
        return [c for c, m in self.fills.missing.items()
                if 100.0 * m / self.fills.rows > config.MISSING_WARNING_PCT]


def clean_table(df: DataFrame, *, handle_missing: bool = True, remove_duplicates: bool = True,
                convert_types: bool = True, standardize: bool = True,
                persist: bool = True) -> CleaningResult:
    """Run the cleaning steps in order on a frame carrying ``_row``."""
    cols = data_columns(df)
    steps = []
    rows_before = df.count()
    texts = string_columns(df)
    work = standardize_text(df, nan_as_null=True) if standardize else df
    if standardize:
        steps.append("standardize_text")
    # Cells of one column are faster to trim than those of many side by side.
    plan = plan_conversions(df, convert_types, standardize=standardize)
    if plan.targets:
        steps.append("convert_types")
    work = apply_conversions(work, plan)
    if remove_duplicates:
        work = drop_duplicates(work, cols)
        steps.append("drop_duplicates")
    if persist:
        work = write_and_reread(work)
    fills = None
    cleaned = work
    if handle_missing:
        fills = plan_fills(work)
        cleaned = apply_fills(work, fills)
        steps.append("impute_missing")
        rows_after = fills.rows
    else:
        rows_after = work.count()
    return CleaningResult(
        cleaned=cleaned, deduplicated=work, rows_before=rows_before, rows_after=rows_after,
        columns_before=len(cols), columns_after=len(cols),
        duplicates_removed=rows_before - rows_after, standardized=texts if standardize else [],
        conversions=plan, fills=fills, steps=steps)


def missing_audit(result: CleaningResult) -> DataFrame:
    """Per column after conversion and de-duplication: missing count and
    share, the action taken and the fill value as text."""
    spark = result.deduplicated.sparkSession
    fills = result.fills or plan_fills(result.deduplicated)
    dtypes = {f.name: f.dataType for f in result.deduplicated.schema.fields}
    rows = []
    for i, c in enumerate(data_columns(result.deduplicated)):
        m = fills.missing[c]
        if m == 0:
            action, value = "none", None
        elif c in fills.medians:
            med = fills.medians[c]
            action, value = "median", (None if med is None else repr(float(med)))
        elif is_temporal(dtypes[c]):
            action, value = "preserved", None
        else:
            action, value = "mode", fills.modes.get(c, "Unknown")
        rows.append((c, i + 1, m, fills.rows, action, value))
    frame = spark.createDataFrame(rows, "column_name string, position int, missing_count bigint, "
                                        "rows bigint, action string, fill_value string")
    pct = safe_pct(F.col("missing_count"), F.col("rows"))
    return frame.select("column_name", "missing_count", pct.alias("missing_pct"), "action", "fill_value",
                        (pct > config.MISSING_WARNING_PCT).alias("warning"))


def cleaning_report(result: CleaningResult, outlier_rows: int | None = None) -> DataFrame:
    """One row summarising what cleaning did."""
    spark = result.cleaned.sparkSession
    if outlier_rows is None:
        outlier_rows = flag_outlier_rows(result.cleaned).where("is_outlier").count()
    row = (result.rows_before, result.rows_after, result.columns_before, result.columns_after,
           result.duplicates_removed, result.standardized, result.conversions.numeric,
           result.conversions.datetime, result.missing_handled, outlier_rows, result.warnings)
    return spark.createDataFrame([row], (
        "rows_before bigint, rows_after bigint, columns_before int, columns_after int, "
        "duplicates_removed bigint, standardized array<string>, numeric_converted array<string>, "
        "datetime_converted array<string>, missing_handled bigint, outlier_rows bigint, "
        "warnings array<string>"))


def median_fill_report(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: missing count, median fill (double) and filled count."""
    columns = list(columns) if columns is not None else numeric_columns(df)
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    miss = df.agg(*[F.count_if(q(c).isNull() | (F.isnan(q(c)) if is_floating(dtypes[c]) else F.lit(False)))
                    .alias(f"m{i}") for i, c in enumerate(columns)])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                               F.col(f"m{i}").alias("missing_count")) for i, c in enumerate(columns)])
    missing = miss.select(F.inline(cells))
    med = column_medians(df, columns).select("column_name", F.col("median").alias("fill_value"))
    return (missing.join(med, "column_name", "left")
            .select("column_name", "missing_count", "fill_value",
                    F.when(F.col("fill_value").isNull(), F.lit(0)).otherwise(F.col("missing_count"))
                    .cast("bigint").alias("filled_count"), "position")
            .orderBy("position").drop("position"))


def mode_fill_report(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per text column: missing count, mode fill ('Unknown' if all null)."""
    columns = list(columns) if columns is not None else string_columns(df)
    miss = df.agg(*[F.count_if(q(c).isNull()).alias(f"m{i}") for i, c in enumerate(columns)])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                               F.col(f"m{i}").alias("missing_count")) for i, c in enumerate(columns)])
    missing = miss.select(F.inline(cells))
    modes = column_modes(df, columns)
    return (missing.join(modes, "column_name", "left")
            .select("column_name", "missing_count",
                    F.coalesce("mode", F.lit("Unknown")).alias("fill_value"),
                    F.col("missing_count").alias("filled_count"), "position")
            .orderBy("position").drop("position"))

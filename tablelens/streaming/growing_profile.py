"""Keep the column profile of a growing table up to date as rows arrive.

Each micro-batch adds what its own rows say about every column and month:
counts, moments, and two sketches that merge without their rows (theta for
distinct values, KLL for quantiles). Earlier rows are never read again. A
batch overwrites its own partition, so a replay after a stop counts nothing
twice. The profile as of a month merges the stored parts up to that month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.operators.profile import is_floating, q
from tablelens.streaming.common import run_available, table_stream, write_batch

# A theta sketch is exact up to 2^14 distinct values; beyond, its standard error is 0.8%.
DISTINCT_LG_ENTRIES = 14
# A KLL sketch of this size misplaces a quantile by about 0.3% of the rows.
QUANTILE_ENTRIES = 1024


def month_parts(rows: DataFrame, time_column: str, measures: Sequence[str]) -> DataFrame:
    """One row per month of ``time_column`` and column of ``rows``, in mergeable form. ``measures`` are the columns
    that get moments and quantiles. Nulls and NaN are missing. One aggregate by month reads all columns at once."""
    month = F.trunc(q(time_column), "month").alias("load_month")
    aggregates = []
    for field in rows.schema.fields:
        value = q(field.name)
        if is_floating(field.dataType):
            # Both zeros are one value.
            value = F.when(~F.isnan(value), F.when(value == 0, F.lit(0.0)).otherwise(value))
        number = value.cast("double") if field.name in measures else F.lit(None).cast("double")
        moments = F.struct(F.count(number).alias("n"), F.avg(number).alias("mean"),
                           (F.var_pop(number) * F.count(number)).alias("squares"))
        aggregates.append(F.struct(
            F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("rows"), F.count_if(value.isNull()).alias("missing"),
            # Sketches skip empty text, so every value gets a first character.
            F.theta_sketch_agg(F.concat(F.lit("="), value.cast("string")), DISTINCT_LG_ENTRIES).alias("distinct"),
            F.min(number).alias("min"), F.max(number).alias("max"), moments.alias("moments"),
            (F.kll_sketch_agg_double(number, QUANTILE_ENTRIES) if field.name in measures
             else F.lit(None).cast("binary")).alias("quantiles")))
    return rows.groupBy(month).agg(F.array(*aggregates).alias("parts")).select("load_month", F.inline("parts"))


def merged_moments(parts: Column) -> Column:
    """Count, mean and sum of squared deviations of several parts together, without the cancellation of plain sums of squares."""
    def add(total: Column, part: Column) -> Column:
        n = total["n"] + part["n"]
        apart = part["mean"] - total["mean"]
        return F.struct(n.alias("n"), (total["mean"] + apart * part["n"] / n).alias("mean"),
                        (total["squares"] + part["squares"] + apart * apart * total["n"] * part["n"] / n).alias("squares"))

    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("squares"))
    return F.aggregate(F.array_sort(F.filter(parts, lambda p: p["n"] > 0)), start, add)


def profile_by_month(parts: DataFrame) -> DataFrame:
    """The profile of all rows up to the end of each month, from the parts of any number of batches. Parts meet per month
    first, so the running merge of a column reads one row a month."""
    def merge(over: Window | None) -> list[Column]:
        aggregates = {
            "rows": F.sum("rows"), "missing": F.sum("missing"), "distinct": F.theta_union_agg("distinct", DISTINCT_LG_ENTRIES),
            "min": F.min("min"), "max": F.max("max"), "moments": F.collect_list("moments"),
            "quantiles": F.kll_merge_agg_double("quantiles", QUANTILE_ENTRIES)}
        return [(a.over(over) if over is not None else a).alias(name) for name, a in aggregates.items()]

    months = parts.groupBy("load_month", "column_name").agg(*merge(None)).withColumn("moments", merged_moments(F.col("moments")))
    so_far = Window.partitionBy("column_name").orderBy("load_month").rowsBetween(Window.unboundedPreceding, 0)
    running = months.select("load_month", "column_name", *merge(so_far)).withColumn("moments", merged_moments(F.col("moments")))
    n = F.col("moments.n")
    quantile = lambda p: F.when(n > 0, F.kll_sketch_get_quantile_double("quantiles", F.lit(p)))
    return running.select(
        "load_month", "column_name", "rows", "missing", F.theta_sketch_estimate("distinct").alias("distinct_estimate"),
        "min", "max", F.when(n > 0, F.col("moments.mean")).alias("mean"),
        F.when(n > 1, F.sqrt(F.col("moments.squares") / (n - 1))).when(n == 1, 0.0).alias("std"),
        quantile(0.25).alias("q25"), quantile(0.5).alias("q50"), quantile(0.75).alias("q75"))


def growing_profile(spark: SparkSession, root: str, table: str, time_column: str, measures: Sequence[str], out: str) -> DataFrame:
    """Take in the files of ``table`` that arrived since the last call with the same ``out`` and return the profile as of every month."""
    out = out.rstrip("/")

    def add_batch(rows: DataFrame, batch_id: int) -> None:
        write_batch(month_parts(rows, time_column, measures), f"{out}/parts", batch_id)

    stream = table_stream(spark, root, table)
    run_available(stream.writeStream.foreachBatch(add_batch), f"{out}/_checkpoint")
    return profile_by_month(spark.read.parquet(f"{out}/parts"))

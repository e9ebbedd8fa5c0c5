"""Monitor the sales feed as it loads: per load day, rows, missing or
unparsable amounts, missing regions and rows that repeat an earlier row.

Each micro-batch appends its partial counts to a monitoring table. Repeats
are found against a table of row fingerprints (SHA-256 of the whole row)
kept on disk, one sorted file set per batch, so the check reads only the
load days a batch touches (Parquet min/max statistics skip the rest) and no
state grows in memory. Copies of a row share its load time, so a late copy
still falls on the same day. Batch writes overwrite their own batch
partition, so a replay after a stop counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.numbers import PLAIN_AMOUNT_PATTERN
from tablelens.functions.text import standardize
from tablelens.session import warehouse_dir
from tablelens.streaming.common import run_available, table_stream, write_batch


def _fingerprint(df: DataFrame) -> F.Column:
    # As text a timestamp keeps its microseconds, which JSON would cut.
    return F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns]),
                            {"ignoreNullFields": "false"}), 256)


def monitor_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    spark = batch.sparkSession
    amount = standardize(F.col("sales_amount"))
    rows = batch.select(
        F.to_date("loaded_at").alias("load_day"), _fingerprint(batch).alias("fp"),
        (amount.isNull() | ~amount.rlike(PLAIN_AMOUNT_PATTERN)).alias("bad_amount"),
        standardize(F.col("region")).isNull().alias("missing_region"))
    # Equal rows share their flags, so the batch is read once and everything else comes from its fingerprints.
    per_fp = rows.groupBy("load_day", "fp").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("bad_amount").alias("bad_amount"),
        F.count_if("missing_region").alias("missing_region"))
    write_batch(per_fp.sortWithinPartitions("load_day", "fp"), f"{out}/fingerprints", batch_id)
    seen = spark.read.parquet(f"{out}/fingerprints")
    own = seen.where(F.col("batch_id") == batch_id).drop("batch_id")
    day_list = [r.load_day for r in own.select("load_day").distinct().collect()]
    earlier = (seen.where((F.col("batch_id") < batch_id) & F.col("load_day").isin(day_list))
               .select("load_day", "fp").distinct().withColumn("_old", F.lit(True)))
    daily = own.join(earlier, ["load_day", "fp"], "left").groupBy("load_day").agg(
        F.sum("rows").alias("rows"), F.sum("bad_amount").alias("bad_amount"), F.sum("missing_region").alias("missing_region"),
        F.sum(F.when(F.col("_old"), F.col("rows")).otherwise(F.col("rows") - 1)).alias("repeats"))
    write_batch(daily, f"{out}/daily_counts", batch_id)


def sales_load_quality(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the monitor over everything available and return per-day totals."""
    out = (out or f"{warehouse_dir(spark)}/streams/sales_load_quality").rstrip("/")
    stream = table_stream(spark, root, "sales_txn")
    run_available(stream.writeStream.foreachBatch(lambda df, bid: monitor_batch(df, bid, out)),
                  f"{out}/_checkpoint")
    daily = spark.read.parquet(f"{out}/daily_counts")
    return (daily.groupBy("load_day").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("bad_amount").cast("bigint").alias("bad_amount"),
        F.sum("missing_region").cast("bigint").alias("missing_region"),
        F.sum("repeats").cast("bigint").alias("repeats")).orderBy("load_day"))


__all__ = ["monitor_batch", "sales_load_quality"]

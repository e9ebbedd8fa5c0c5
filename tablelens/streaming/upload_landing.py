"""Land uploaded comma-separated files as long rows as they arrive.

Each micro-batch decodes its uploads once: readable CSV files become
``(file_id, row_number, column_name, value)`` rows in a landing table
partitioned by upload day; everything else goes to a quarantine table with
the reason. Batch writes replace only their own batch partitions, so a
restart from the checkpoint neither skips nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.config import FIELD_TOKENS
from tablelens.functions.text import null_tokens
from tablelens.session import warehouse_dir
from tablelens.sources.uploads import is_csv, upload_cells, upload_manifest
from tablelens.streaming.common import run_available, table_stream, write_batch


def land_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    csvs = batch.where(is_csv(F.col("file_name")))
    manifest = upload_manifest(batch)
    days = batch.select("file_id", F.to_date("uploaded_at").alias("upload_day"))
    rejected = (manifest.where((F.col("status") != "ok") | ~is_csv(F.col("file_name")))
                .select("file_id", "file_name", F.when(is_csv(F.col("file_name")), F.col("status"))
                        .otherwise(F.lit("not_csv")).alias("reason")))
    write_batch(rejected, f"{out}/quarantine", batch_id)
    cells = upload_cells(csvs).join(days, "file_id").select(
        "file_id", "row_number", "column_name", null_tokens(F.col("value"), FIELD_TOKENS).alias("value"),
        "upload_day")
    write_batch(cells, f"{out}/landing", batch_id, ("upload_day",))


def land_uploads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the landing stream over everything available; return the landed rows."""
    out = (out or f"{warehouse_dir(spark)}/streams/upload_rows").rstrip("/")
    stream = table_stream(spark, root, "upload_files")
    run_available(stream.writeStream.foreachBatch(lambda df, bid: land_batch(df, bid, out)),
                  f"{out}/_checkpoint")
    return (spark.read.parquet(f"{out}/landing")
            .select("file_id", F.col("row_number").cast("bigint"), "column_name", "value")
            .orderBy("file_id", "row_number"))

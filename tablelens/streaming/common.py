"""Stream sources and idempotent batch writes shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# Bytes of files that one micro-batch takes in: enough work for every task of a cluster.
BATCH_SIZE = 1 << 30


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``root`` as they appear, with the table's schema: the part
    files of a folder ``name.parquet``, or else a file of that name and later ``name-*.parquet`` files.
    A micro-batch takes ``max_files`` files, by default as many as ``BATCH_SIZE`` holds."""
    root = root.rstrip("/")
    table = spark.read.parquet(f"{root}/{name}.parquet")
    reader = spark.readStream.schema(table.schema)
    reader = reader.option("maxFilesPerTrigger", max_files) if max_files else reader.option("maxBytesPerTrigger", BATCH_SIZE)
    if any(f"/{name}.parquet/" in f for f in table.inputFiles()[:1]):
        return reader.parquet(f"{root}/{name}.parquet")
    return reader.option("pathGlobFilter", f"{{{name}.parquet,{name}-*.parquet}}").parquet(root)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch so that a replay of the same batch replaces its
    own output instead of adding to it: rows carry ``batch_id`` and only the
    partitions this batch writes are overwritten."""
    from pyspark.sql import functions as F

    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, "batch_id").parquet(path))


def run_available(query_builder, checkpoint: str):
    """Start a stream that processes everything available, then stops;
    restarting from the same checkpoint resumes where it stopped."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query

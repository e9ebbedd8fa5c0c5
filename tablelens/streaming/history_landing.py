"""Land audit-run records into the append-only history as they arrive.

Run rows are taken in first but held back; then findings and summaries land, and
only then the run rows held. A service writes a run's children before its run row, so
a landed run row marks a complete run, even if more runs arrive meanwhile. Children
that arrive before their run are kept and simply not shown until the run lands. Each
stream uses Spark's file sink, whose commit log makes every record land
exactly once across restarts from the same checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators.history import landed_per_run
from tablelens.session import warehouse_dir
from tablelens.streaming.common import run_available, table_stream


def land_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the runs, findings and summaries tables into ``out`` and show
    per run what has landed."""
    out = (out or f"{warehouse_dir(spark)}/streams/run_history").rstrip("/")
    arrived = table_stream(spark, root, "audit_runs")
    run_available(arrived.writeStream.format("parquet").option("path", f"{out}/arrived_runs"),
                  f"{out}/_checkpoints/arrived_runs")
    for name, target in (("run_findings", "findings"), ("run_summaries", "summaries")):
        stream = table_stream(spark, root, name)
        run_available(stream.writeStream.format("parquet").option("path", f"{out}/{target}"),
                      f"{out}/_checkpoints/{target}")
    runs = (spark.readStream.schema(arrived.schema).parquet(f"{out}/arrived_runs")
            .withColumn("created_date", F.to_date("created_at")))
    run_available(runs.writeStream.format("parquet").partitionBy("created_date").option("path", f"{out}/runs"),
                  f"{out}/_checkpoints/runs")
    r = spark.read.parquet(f"{out}/runs").drop("created_date")
    f = spark.read.parquet(f"{out}/findings")
    s = spark.read.parquet(f"{out}/summaries")
    return landed_per_run(r, f, s).orderBy("run_id")

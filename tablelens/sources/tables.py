"""Reading tables with a stable row position.

Several reports speak of "table order": the first rows, the first hits of a
column, the earliest of a set of repeated rows. Spark does not keep an order,
so each row gets an explicit 0-based position (``_row``) when it is scanned:
the row's index inside its Parquet file, offset by the rows of the files
that sort before it. One small aggregate over the file list gives the
offsets; no rows move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROW = "_row"


def table_path(root: str, name: str) -> str:
    """Location of a named table under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *, position: bool = True) -> DataFrame:
    """Read ``root/name.parquet`` and, by default, add its row position ``_row``."""
    return read_parquet(spark, table_path(root, name), position=position)


def read_parquet(spark: SparkSession, path: str, *, position: bool = True) -> DataFrame:
    raw = spark.read.parquet(path)
    if not position:
        return raw
    cols = [F.col(f"`{c}`") for c in raw.columns]
    if len(raw.inputFiles()) <= 1:
        return raw.select(*cols, F.col("_metadata.row_index").alias(ROW))
    tagged = raw.select(*cols, F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.row_index").alias("_idx"))
    # One row per file: its row count and the rows of all earlier files.
    offsets = (raw.select(F.col("_metadata.file_path").alias("_file"))
               .groupBy("_file").count()
               .withColumn("_offset", F.coalesce(
                   F.sum("count").over(Window.orderBy("_file").rowsBetween(
                       Window.unboundedPreceding, -1)), F.lit(0)))
               .select("_file", "_offset"))
    return (tagged.join(F.broadcast(offsets), "_file")
            .select(*cols, (F.col("_offset") + F.col("_idx")).alias(ROW)))


def data_columns(df: DataFrame) -> list[str]:
    """Columns of a frame other than the row position."""
    return [c for c in df.columns if c != ROW]


def unpivot(df: DataFrame, cells: dict[str, Column], extra: Sequence[str] = ()) -> DataFrame:
    """One row per cell: the ``extra`` columns, ``column_name`` and ``value``, nulls kept. ``cells`` gives every column
    name its value, all of one type.

    An array of all cells of a row would do the same, but for a table of some 15 columns it makes code that is too long
    for the JVM to compile."""
    kept = [f"_kept_{i}" for i in range(len(extra))]
    wide = df.select(*[F.col(f"`{e}`").alias(k) for e, k in zip(extra, kept)], *[v.alias(c) for c, v in cells.items()])
    return (wide.unpivot(kept, [F.col(f"`{c}`") for c in cells], "column_name", "value")
            .select(*[F.col(k).alias(e) for e, k in zip(extra, kept)], "column_name", "value"))

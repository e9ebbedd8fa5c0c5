"""Jobs that turn uploaded files into clean or combined tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.text import standardize
from tablelens.plans.common import UPLOADS
from tablelens.plans.uploads import cleaned_cells, filled_cells
from tablelens.session import cut_lineage, warehouse_dir
from tablelens.sources import uploads as U
from tablelens.sources.tables import ROW, read_table


def write_rejected(uploads: DataFrame, path: str) -> None:
    """Record which uploads can't be read as a table, and why."""
    U.upload_manifest(uploads).where("status != 'ok'").select("file_id", "file_name", "status").write.parquet(path)


def cleaned_tables(uploads: DataFrame) -> DataFrame:
    """Every readable upload cleaned by its own columns, one row per kept record and column. The value stands in the column of
    its kind; ``value`` also holds it as text."""
    # Columns keep the names of the file; repeated ones differ by position.
    cells = U.upload_cells(uploads).withColumn("column_key", F.col("column_name"))
    cells = filled_cells(cut_lineage(cleaned_cells(cells)))
    kind = F.when(F.col("target") == "timestamp", "time").otherwise(F.coalesce("target", F.lit("text")))
    return cells.withColumn("kind", kind).select(
        "file_id", F.col(ROW).alias("row_number"), "position", "column_name", "kind", F.col("number").alias("number_value"),
        F.when(F.col("kind") == "time", F.col("value").try_cast("timestamp_ntz")).alias("time_value"),
        F.when(F.col("kind") == "text", F.col("value")).alias("text_value"),
        (F.col("gap") & F.col("value").isNotNull()).alias("filled"), "value")


def _csv_line(fields: Column) -> Column:
    """An array of texts as one line; null is an empty field."""
    written = F.transform(fields, lambda v: F.when(v.rlike('[",\r\n]'), F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"')))
                          .otherwise(F.coalesce(v, F.lit(""))))
    line = F.array_join(written, ",")
    # A blank line would not count as a record.
    return F.when(line == "", '""').otherwise(line)


def write_tables_as_csv(cells: DataFrame, path: str) -> None:
    """Write each file's table as comma-separated text with a header, in a folder ``file_id=...`` of its own. ``cells`` has the columns
    ``file_id, row_number, position, column_name, value``."""
    in_order = lambda text: F.array_sort(F.collect_list(F.struct("position", F.col(text).alias("text"))))["text"]
    records = cells.groupBy("file_id", "row_number").agg(in_order("value").alias("fields"))
    columns = cells.select("file_id", "position", "column_name").distinct()
    header = columns.groupBy("file_id").agg(in_order("column_name").alias("fields")).select("file_id", F.lit(0).alias("row_number"), "fields")
    (records.unionByName(header).select("file_id", "row_number", _csv_line(F.col("fields")).alias("line"))
     .repartition("file_id").sortWithinPartitions("file_id", "row_number").drop("row_number")
     .write.partitionBy("file_id").text(path))


def clean_uploads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean every readable upload, write its table for download and return all cleaned cells."""
    uploads = read_table(spark, root, UPLOADS, position=False)
    out = out or f"{warehouse_dir(spark)}/clean_uploads/{uuid.uuid4().hex}"
    write_rejected(uploads, f"{out}/rejected")
    cells = cut_lineage(cleaned_tables(uploads))
    write_tables_as_csv(cells, f"{out}/tables")
    return cells.drop("value")


def combined_records(uploads: DataFrame) -> DataFrame:
    """The distinct records of all readable uploads that have the same column names in any order, with the place where each
    occurs first and how often it occurs.

    A record's repeats in one file are counted before files meet."""
    cells = U.upload_cells(uploads).withColumn("value", standardize(F.col("value")))
    fields = F.array_sort(F.collect_list(F.struct("column_name", "position", "value")))
    records = (cells.groupBy("file_id", "row_number").agg(fields.alias("fields"))
               .select("file_id", "row_number", F.col("fields.column_name").alias("columns"), F.col("fields.value").alias("values")))
    in_file = records.groupBy("columns", "values", "file_id").agg(F.min("row_number").alias("row_number"), F.count(F.lit(1)).alias("copies"))
    return (in_file.join(uploads.select("file_id", "uploaded_at"), "file_id").groupBy("columns", "values").agg(
        F.min(F.struct("uploaded_at", "file_id", "row_number")).alias("first"), F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("files"))
        .select(F.col("first.file_id").alias("first_file_id"), F.col("first.row_number").alias("first_row_number"), "columns", "values", "copies", "files"))


def combine_uploads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the uploads that share a layout, write one table per layout (a folder ``layout=...``) and return all records."""
    uploads = read_table(spark, root, UPLOADS, position=False)
    out = out or f"{warehouse_dir(spark)}/combined_uploads/{uuid.uuid4().hex}"
    write_rejected(uploads, f"{out}/rejected")
    combined = combined_records(uploads)
    combined.withColumn("layout", F.md5(F.to_json("columns"))).write.partitionBy("layout").parquet(f"{out}/tables")
    return spark.read.parquet(f"{out}/tables").drop("layout")

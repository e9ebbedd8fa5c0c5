"""Reading CSV files and workbooks from storage paths.

* ``read_files`` lists files with Spark's ``binaryFile`` source, giving the
  same ``(file_id, file_name, sheet_name, content)`` shape as uploads, so
  the manifest, encoding and sheet readers apply to files on disk too.
* ``read_csv_table`` reads comma-separated files (header, quoted fields with
  line breaks), nulls the missing tokens, and types each column with one
  aggregate: bigint, double, boolean or text.
  Files are grouped by header and encoding (UTF-8, else Latin-1) so that
  files with reordered columns are joined by name, not by position. Each
  row keeps its table position.
* ``read_workbook_table`` reads one sheet of workbooks into a typed table.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.config import FIELD_TOKENS
from tablelens.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from tablelens.functions.text import null_tokens
from tablelens.sources.filebytes import unique_names
from tablelens.sources.records import quoted_records
from tablelens.sources.tables import ROW
from tablelens.sources.uploads import encoding_report, upload_cells, upload_manifest

# An odd run of quotes between other characters of plain text, as in 5" pipe. Quoted fields never hold one.
LOOSE_QUOTE = r'[^,"]("")*"[^,"\r]'


def read_files(spark: SparkSession, paths: str | Sequence[str], sheet_name: str | None = None) -> DataFrame:
    """Files under ``paths`` as rows of bytes with a stable id (the path's
    position in sorted order) and their base name."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.format("binaryFile").load(paths)
    # Ids come from the path list alone (one small row per file); the bytes
    # stay where they were read.
    ids = raw.select("path").withColumn("file_id", F.row_number().over(Window.orderBy("path")).cast("bigint"))
    return raw.select("path", "content").join(F.broadcast(ids), "path").select(
        "file_id", F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.lit(sheet_name).cast("string").alias("sheet_name"), "content", "path")


def file_manifest(spark: SparkSession, paths: str | Sequence[str], sheet_name: str | None = None) -> DataFrame:
    """Name, type, size, status and shape of every file under ``paths``.
    Spark's file listing skips zero-byte files, so those do not appear;
    uploads held as bytes report them as 'empty'."""
    files = read_files(spark, paths, sheet_name)
    return upload_manifest(files).join(files.select("file_id", "path"), "file_id")


def file_encodings(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Per comma-separated file under ``paths``: UTF-8 or Latin-1, whether it
    starts with a byte-order mark, and whether it holds non-ASCII bytes."""
    files = read_files(spark, paths)
    return encoding_report(files).join(files.select("file_id", "file_name", "path"), "file_id")


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Type per text column after token nulling: bigint if every value is a
    whole number within 64 bits, else double if every value is a decimal
    number, else boolean for True/False spellings, else string; a column
    with no values is double. One aggregate."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.regexp_replace(F.col(f"`{c}`"), r"^ +| +$", "")
        aggs += [F.count(v).alias(f"n{i}"),
                 F.count_if(v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull()).alias(f"i{i}"),
                 F.count_if(v.rlike(DECIMAL_PATTERN)).alias(f"d{i}"),
                 F.count_if(F.col(f"`{c}`").isin("True", "False", "TRUE", "FALSE", "true", "false")).alias(f"b{i}")]
    row = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(columns):
        n = row[f"n{i}"]
        out[c] = ("double" if n == 0 else "bigint" if row[f"i{i}"] == n else "double" if row[f"d{i}"] == n
                  else "boolean" if row[f"b{i}"] == n else "string")
    return out


def _typed(df: DataFrame, types: dict[str, str]) -> DataFrame:
    cols = []
    for c in df.columns:
        if c == ROW or c not in types:
            cols.append(F.col(f"`{c}`"))
            continue
        v = F.regexp_replace(F.col(f"`{c}`"), r"^ +| +$", "")
        t = types[c]
        if t == "boolean":
            cols.append((F.lower(F.col(f"`{c}`")) == "true").alias(c))
        elif t == "string":
            cols.append(F.col(f"`{c}`"))
        else:
            cols.append(v.try_cast(t).alias(c))
    return df.select(*cols)


def unused_name(name: str, taken: set[str]) -> str:
    """``name``, with as many leading underscores as it takes to differ from the lower-case names in ``taken``."""
    while name in taken:
        name = f"_{name}"
    return name


def read_csv_table(spark: SparkSession, paths: str | Sequence[str], tokens: Sequence[str] = FIELD_TOKENS,
                   types: dict[str, str] | None = None) -> DataFrame:
    """Comma-separated files with a header as one typed table with ``_row``.

    Many tasks share the reading of a file, even if its quoted fields span lines. Only one that does
    so and also has a quote amid the plain text of a line, or an odd number of quotes in all, is read by one
    task. ``_row`` counts rows over files in path order. Header names are trimmed; a repeated one gets .1, .2
    and so on. ``types`` gives columns their Spark types, and values that don't fit are null; without it, the
    values of each column decide."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    # One scan of the text gives the number of every file's first line (lines are
    # numbered in read order) and its encoding: UTF-8 when every line is valid UTF-8,
    # else Latin-1, which reads any bytes. A second one picks the first lines; a text
    # among the totals would make every task sort its lines.
    lines = spark.read.text(paths).select(F.col("_metadata.file_path").alias("path"), "value",
                                          F.monotonically_increasing_id().alias("_id"))
    quotes = F.length(F.regexp_replace("value", '[^"]', ""))
    totals = lines.groupBy("path").agg(
        F.min("_id").alias("_id"),
        F.bool_and(F.is_valid_utf8("value")).alias("utf8"),
        # A field that goes on in the next line leaves an odd number of quotes.
        F.bool_or(quotes % 2 == 1).alias("spans"),
        (F.bool_or(F.col("value").rlike(LOOSE_QUOTE)) | (F.sum(quotes) % 2 == 1)).alias("loose"))
    firsts = (lines.select("_id", F.col("value").cast("binary").alias("line")).join(F.broadcast(totals), "_id")
              .drop("_id").collect())
    groups: dict[tuple[tuple[str, ...], str, bool, bool], list[str]] = {}
    for r in sorted(firsts, key=lambda r: r.path):
        encoding = "UTF-8" if r.utf8 else "ISO-8859-1"
        text = bytes(r.line or b"").decode("utf-8" if r.utf8 else "latin-1").lstrip("\ufeff")
        header = next(csv.reader([text]), [])
        groups.setdefault((tuple(unique_names(header)), encoding, r.spans, r.loose), []).append(r.path)
    taken = {c.lower() for header, *_ in groups for c in header}
    path, block, place = (unused_name(c, taken) for c in ("_path", "_block", "_place"))
    frames = []
    for (header, encoding, spans, loose), files in groups.items():
        if spans and not loose:
            records = quoted_records(spark, files, encoding).where("split > 0 or place > 0")
            frames.append(records.select(*[F.nullif(F.get("fields", F.lit(i)), F.lit("")) for i in range(len(header))],
                                         "path", "split", "place").toDF(*header, path, block, place))
            continue
        part = (spark.read.option("header", True).option("multiLine", spans).option("escape", '"')
                .option("mode", "PERMISSIVE").option("encoding", encoding).csv(files))
        frames.append(part.select("*", "_metadata.file_path", "_metadata.file_block_start",
                                  F.monotonically_increasing_id()).toDF(*header, path, block, place))
    table = frames[0]
    for other in frames[1:]:
        table = table.unionByName(other, allowMissingColumns=True)
    cols = [c for c in table.columns if c not in (path, block, place)]
    cleaned = table.select(*[null_tokens(F.col(f"`{c}`"), tokens).alias(c) for c in cols], path, block, place)
    count, first, offset = (unused_name(c, taken) for c in ("_count", "_first", "_offset"))
    blocks = cleaned.groupBy(path, block).agg(F.count(F.lit(1)).alias(count), F.min(place).alias(first))
    offsets = blocks.select(path, block, first, F.coalesce(F.sum(count).over(
        Window.orderBy(path, block).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(offset))
    # One row per split of a file goes to the records, which stay where they were read.
    positioned = (cleaned.join(F.broadcast(offsets), [path, block])
                  .select(*[F.col(f"`{c}`") for c in cols],
                          (F.col(offset) + F.col(place) - F.col(first)).alias(ROW)))
    return _typed(positioned, types or infer_types(positioned, cols))


def read_workbook_table(spark: SparkSession, paths: str | Sequence[str], sheet_name: str | None = None,
                        tokens: Sequence[str] = FIELD_TOKENS) -> DataFrame:
    """One sheet (the named one, else the first) of the workbooks under
    ``paths`` as a typed table with ``_row``; columns are the header cells."""
    files = read_files(spark, paths, sheet_name)
    cells = upload_cells(files).withColumn("value", null_tokens(F.col("value"), tokens))
    names = [r.column_key for r in cells.select("position", "column_key").distinct().orderBy("position").collect()]
    wide = cells.groupBy("file_id", "row_number").pivot("column_key", names).agg(F.first("value"))
    per_file = wide.groupBy("file_id").agg(F.max("row_number").alias("_n"))
    offsets = per_file.select("file_id", F.coalesce(F.sum("_n").over(
        Window.orderBy("file_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    wide = (wide.join(F.broadcast(offsets), "file_id")
            .withColumn(ROW, F.col("_offset") + F.col("row_number") - 1)
            .drop("file_id", "row_number", "_offset"))
    return _typed(wide, infer_types(wide, names))

"""Jobs over uploaded files: manifest, encodings, workbook sheets, typed
columns of comma-separated files, and the per-upload audit."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens import config
from tablelens.config import FIELD_TOKENS
from tablelens.functions.dates import parse_datetime
from tablelens.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from tablelens.functions.text import null_tokens, standardize
from tablelens.plans.common import UPLOADS
from tablelens.operators.cell_findings import PLACE, cell_anomalies, column_facts, numerical_cells, table_findings
from tablelens.operators.quantiles import exact_quantiles
from tablelens.operators.summary import quality_score_expr
from tablelens.session import cut_lineage, warehouse_dir, write_and_reread
from tablelens.sources import uploads as U
from tablelens.sources.tables import ROW, read_table

SHEET_BITS = 16


def _uploads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, UPLOADS, position=False)


def upload_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every upload with type, size, readability and table shape."""
    m = U.upload_manifest(_uploads(spark, root))
    return m.select("file_id", "file_name", "extension", "size_bytes", "status", "sheet_read", "row_count",
                    "column_count", "column_names")


def upload_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Text encoding, byte-order mark and non-ASCII bytes per CSV upload."""
    return U.encoding_report(_uploads(spark, root))


def workbook_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Sheet names of every readable uploaded workbook, in workbook order."""
    up = _uploads(spark, root).where(U.is_xlsx(F.col("file_name")))
    m = U.upload_manifest(up).where(F.size("sheets") > 0)
    req = up.select("file_id", F.col("sheet_name").alias("_req"))
    return (m.join(req, "file_id").select("file_id", "_req", F.posexplode("sheets").alias("p", "sheet_name"))
            .select("file_id", (F.col("p") + 1).cast("int").alias("position"), "sheet_name",
                    F.coalesce(F.col("sheet_name") == F.col("_req"), F.lit(False)).alias("requested")))


def workbook_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """The chosen sheet of every uploaded workbook as long rows."""
    up = _uploads(spark, root).where(U.is_xlsx(F.col("file_name")))
    cells = U.upload_cells(up)
    return cells.select("file_id", "sheet_read", "row_number", "column_name",
                        null_tokens(F.col("value"), FIELD_TOKENS).alias("value"))


def csv_column_types(spark: SparkSession, root: str) -> DataFrame:
    """Inferred type and null count of each column of every CSV upload."""
    up = _uploads(spark, root).where(U.is_csv(F.col("file_name")))
    cells = U.upload_cells(up).withColumn("v", null_tokens(F.col("value"), U.CSV_TOKENS))
    spaced = F.regexp_replace(F.col("v"), r"^ +| +$", "")
    is_int = spaced.rlike(INTEGER_PATTERN) & spaced.try_cast("bigint").isNotNull()
    is_dec = spaced.rlike(DECIMAL_PATTERN)
    is_bool = F.col("v").isin("True", "False", "TRUE", "FALSE", "true", "false")
    per = cells.groupBy("file_id", "position").agg(
        F.first("column_key").alias("column_name"),
        F.count_if(F.col("v").isNull()).alias("null_count"), F.count("v").alias("_n"),
        F.count_if(is_int).alias("_i"), F.count_if(is_dec).alias("_d"), F.count_if(is_bool).alias("_b"))
    kind = (F.when(F.col("_n") == 0, "double").when(F.col("_i") == F.col("_n"), "bigint")
            .when(F.col("_d") == F.col("_n"), "double").when(F.col("_b") == F.col("_n"), "boolean")
            .otherwise("string"))
    return per.select("file_id", F.col("position").cast("int"), "column_name", "null_count",
                      kind.alias("inferred_type")).orderBy("file_id", "position")


def cleaned_cells(cells: DataFrame) -> DataFrame:
    """Per-file cleaning of long cells: trim, null missing tokens, then
    convert each column to numbers, else timestamps, when more than 80% of
    its non-null values parse. The converted value is kept as canonical
    text so that rows of any column types compare."""
    # Cells may come from files, which are so decoded once.
    std = write_and_reread(cells.withColumn("v", standardize(F.col("value"))))
    rates = std.groupBy("file_id", "position").agg(
        F.count("v").alias("_n"), F.count_if(F.col("v").rlike(DECIMAL_PATTERN)).alias("_d"),
        F.count(parse_datetime(F.col("v"))).alias("_t"))
    target = rates.select("file_id", "position",
                          F.when(F.col("_d") > F.col("_n") * config.CONVERSION_RATE, "number")
                          .when(F.col("_t") > F.col("_n") * config.CONVERSION_RATE, "timestamp")
                          .alias("target"))
    joined = std.join(target, ["file_id", "position"])
    canonical = (F.when(F.col("target") == "number",
                        F.when(F.col("v").rlike(DECIMAL_PATTERN), F.col("v").try_cast("double").cast("string")))
                 .when(F.col("target") == "timestamp", parse_datetime(F.col("v")).cast("string"))
                 .otherwise(F.col("v")))
    return joined.withColumn("clean", canonical)


def distinct_rows(clean: DataFrame) -> DataFrame:
    """The first of the rows of each file that are equal after cleaning, and the number of its ``copies``, itself included
    (``clean`` is the output of ``cleaned_cells``)."""
    rows = clean.groupBy("file_id", "row_number").agg(
        F.to_json(F.array_sort(F.collect_list(F.struct("position", "clean")))).alias("_sig"))
    return write_and_reread(rows.groupBy("file_id", "_sig").agg(F.min("row_number").alias("row_number"), F.count(F.lit(1)).alias("copies"))
                            .drop("_sig"))


def upload_duplicates(rows: DataFrame) -> DataFrame:
    """Number of rows equal to an earlier row of the same file, from its ``distinct_rows``."""
    return rows.groupBy("file_id").agg(F.sum(F.col("copies") - 1).cast("bigint").alias("duplicate_rows"))


def filled_cells(clean: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """The cleaned tables of all files as long cells: rows repeating an earlier
    row (after cleaning) are dropped, numeric gaps take the column median,
    text gaps the mode, or 'Unknown' in an empty column; gaps in timestamps
    stay. ``gap`` marks what was missing. ``clean`` is the output of ``cleaned_cells``;
    ``rows`` may pass in its ``distinct_rows``."""
    rows = rows if rows is not None else distinct_rows(clean)
    kept = cut_lineage(clean.join(rows, ["file_id", "row_number"], "left_semi"))
    place = ["file_id", "position"]
    nums = kept.where(F.col("target") == "number").select(*place, F.col("clean").cast("double").alias("v"))
    medians = exact_quantiles(nums, place, "v", [0.5], ["median"], many_groups=True).select(*place, "median")
    texts = kept.where(F.col("target").isNull() & F.col("clean").isNotNull()).groupBy(*place, "clean").count()
    modes = texts.groupBy(*place).agg(F.min_by("clean", F.struct(-F.col("count"), "clean")).alias("mode"))
    number = F.when(F.col("target") == "number", F.coalesce(F.col("clean").cast("double"), "median"))
    return write_and_reread(
        kept.join(medians, place, "left").join(modes, place, "left").select(
            *place, F.col("column_key").alias("column_name"), F.col("row_number").alias(ROW), "target",
            F.col("clean").isNull().alias("gap"),
            number.alias("number"),
            F.when(F.col("target") == "number", number.cast("string")).when(F.col("target") == "timestamp", F.col("clean"))
            .otherwise(F.coalesce("clean", "mode", F.lit("Unknown"))).alias("value")))


def upload_scores(filled: DataFrame, items: DataFrame) -> DataFrame:
    """What the quality score of each upload rests on: its rows and columns, the
    cells that were missing before the fills, and its anomaly items (the first IQR and z-score
    hits of each numeric column in row order)."""
    shape = filled.groupBy("file_id").agg(
        F.count_distinct(ROW).alias("rows_after"), F.count_distinct("position").alias("columns"),
        F.count_if("gap").alias("missing"))
    hits = items.groupBy("file_id").agg(F.count(F.lit(1)).alias("anomalies"))
    return shape.join(hits, "file_id", "left").withColumn("anomalies", F.coalesce("anomalies", F.lit(0)))


def append_new(rows: DataFrame, path: str, key: str, *partition: str) -> None:
    """Append the rows whose key the table at ``path`` doesn't hold yet."""
    try:
        rows = rows.join(rows.sparkSession.read.parquet(path).select(key).distinct(), key, "left_anti")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    rows.write.mode("append").partitionBy(*partition).parquet(path)


def source_name(root: str) -> str:
    """A short name of a source folder. Each has a history of its own, so resuming never mixes two."""
    return hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]


def audit_uploads(spark: SparkSession, root: str, history_root: str | None = None) -> DataFrame:
    """Audit every upload as the service does per upload: read and check it, clean and write each readable
    table, and record one run per file with its ranked findings of every kind."""
    hist = history_root or f"{warehouse_dir(spark)}/upload_history/{source_name(root)}"
    done = record_audits(_uploads(spark, root), hist.rstrip("/"), source_name(root))
    of_ok = lambda c: F.when(F.col("status") == "ok", F.col(c)).alias(c)
    return done.select("file_id", "status", "file_type", "sheet_read", of_ok("rows_read"), of_ok("column_count"),
                       "duplicate_rows", "run_code").orderBy("file_id")


def upload_findings(spark: SparkSession, root: str) -> DataFrame:
    """Per readable upload its ranked findings of every kind, as its recorded run holds them, and their number by type."""
    audit_uploads(spark, root)
    hist = f"{warehouse_dir(spark)}/upload_history/{source_name(root)}"
    found = spark.read.parquet(f"{hist}/findings").select(
        "run_id", F.struct("rank", "finding_type", "severity", "title", "source_columns").alias("f"))
    of_type = lambda kind, name: F.count_if(F.col("f.finding_type") == kind).alias(name)
    ranked = F.transform(F.array_sort(F.collect_list("f")), lambda f: F.struct(
        *[f[c].alias(c) for c in ("finding_type", "severity", "title", "source_columns")]))
    return (_processed(spark, hist).where("status = 'ok'").join(found, "run_id", "left").groupBy("file_id").agg(
        of_type("DOMINANT_CATEGORY", "dominant_columns"), of_type("DISTRIBUTION", "rare_columns"),
        of_type("CORRELATION", "correlated_pairs"), of_type("ANOMALY", "outlier_columns"),
        of_type("DATA_QUALITY", "quality_issues"), ranked.alias("findings")))


def audit_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Audit every sheet of every readable workbook like an upload of its own, record a run for each, and return its
    scorecard. A sheet without data rows, or a damaged one, has no figures."""
    up = _uploads(spark, root).where(U.is_xlsx(F.col("file_name")))
    books = cut_lineage(U.upload_manifest(up).where(F.size("sheets") > 0).select("file_id", F.posexplode("sheets").alias("place", "sheet")))
    # A file has fewer than 2^16 sheets, so a number can stand for file and sheet.
    sheets = (up.join(books, "file_id").withColumn("sheet_name", F.col("sheet"))
              .withColumn("file_id", F.shiftleft("file_id", SHEET_BITS) + F.col("place")))
    hist = f"{warehouse_dir(spark)}/sheet_history/{source_name(root)}"
    done = record_audits(sheets, hist, f"{source_name(root)}/sheets")
    return done.select(
        F.shiftright("file_id", SHEET_BITS).alias("file_id"), F.col("sheet_read").alias("sheet_name"),
        (F.pmod("file_id", F.lit(1 << SHEET_BITS)) + 1).cast("int").alias("sheet_position"), "column_count", "rows_read",
        "duplicate_rows", "missing", "anomalies", "data_quality_score").withColumnRenamed("data_quality_score", "quality_score")


def record_audits(up: DataFrame, hist: str, source_key: str) -> DataFrame:
    """Audit uploads and record one run per readable table under ``hist``. Tables already recorded there
    are not audited again. A run's id follows from its source and file, and every
    table takes a run once, so a job stopped between two writes resumes
    without repeating any."""
    spark = up.sparkSession
    done = _processed(spark, hist)
    todo = up.join(done.select("file_id"), "file_id", "left_anti")
    # Decoding runs Python over file bytes; keep the manifest once.
    manifest = cut_lineage(U.upload_manifest(todo))
    cells = U.upload_cells(todo.join(manifest.where(F.col("status") == "ok").select("file_id"), "file_id",
                                     "left_semi"))
    clean_all = cut_lineage(cleaned_cells(cells))
    rows = distinct_rows(clean_all)
    dups = upload_duplicates(rows)
    domains = todo.select("file_id", F.coalesce("domain", F.lit("")).alias("domain"))
    tables = write_and_reread(filled_cells(clean_all, rows).join(domains, "file_id"))
    facts = column_facts(tables)
    items = write_and_reread(cell_anomalies(numerical_cells(tables, facts[1])))
    scores = upload_scores(tables, items)
    score = quality_score_expr(
        F.col("missing"), F.col("rows_after") * F.col("columns"), F.coalesce("duplicate_rows", F.lit(0)),
        F.col("row_count"), F.col("anomalies"))
    per_file = (manifest.join(dups, "file_id", "left").join(scores, "file_id", "left")
                .join(todo.select("file_id", "username", "domain"), "file_id")
                .withColumn("data_quality_score", F.when(F.col("status") == "ok", score))
                .withColumn("ok", F.col("status") == "ok")
                .withColumn("run_id", F.when(F.col("ok"), F.regexp_replace(
                    F.md5(F.concat(F.lit(f"{source_key}/"), F.col("file_id").cast("string"))),
                    "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")))
                .withColumn("run_code", F.when(F.col("ok"), F.upper(F.substring(F.md5(F.col("run_id")), 1, 6)))))
    per_file = cut_lineage(per_file)
    ok = per_file.where("ok")

    # Cleaned tables, written long (file, row, column, cleaned text).
    clean = clean_all.select("file_id", "row_number", "position", "column_key", F.col("clean").alias("value"))
    append_new(clean, f"{hist}/cleaned_cells", "file_id")

    # Like all findings, those on missing values speak of the cleaned table, where only times have gaps.
    missing = tables.groupBy(*PLACE).agg(F.count_if(F.col("value").isNull()).alias("missing"), F.count(F.lit(1)).alias("rows"))
    findings = (table_findings(tables, items, missing, facts).join(ok.select("file_id", "run_id"), "file_id")
                .select(F.expr("uuid()").alias("record_id"), "run_id", "rank", "finding_id", "finding_type", "title",
                        "severity", "confidence", "category", "description", "evidence", "source_columns",
                        "supporting_values", F.localtimestamp().cast("timestamp_ntz").alias("created_at")))
    append_new(findings, f"{hist}/findings", "run_id")
    summaries = ok.select(
        F.expr("uuid()").alias("record_id"), "run_id", F.lit("DETERMINISTIC").alias("summary_type"),
        F.format_string("%s: %d rows, %d columns, %d duplicate rows removed.", "file_name", "row_count",
                        "column_count", F.coalesce("duplicate_rows", F.lit(0))).alias("content"),
        F.lit(None).cast("string").alias("model_name"), F.localtimestamp().cast("timestamp_ntz").alias("created_at"))
    append_new(summaries, f"{hist}/summaries", "run_id")
    runs = ok.select(
        "run_id", "run_code", "username", "file_name", F.upper(F.expr("substring(extension, 2)")).alias("file_type"),
        F.col("sheet_read").alias("sheet_name"), "domain", F.col("rows_after").alias("row_count"),
        F.col("column_count").cast("int").alias("column_count"), F.col("data_quality_score").cast("double"),
        F.lit("COMPLETED").alias("status"),
        F.to_json(F.struct("file_id", "size_bytes", "duplicate_rows")).alias("metadata_json"),
        F.localtimestamp().cast("timestamp_ntz").alias("created_at"))
    append_new(runs.withColumn("created_date", F.to_date("created_at")), f"{hist}/runs", "run_id", "created_date")
    # The processed list is written last: a file counts as audited only once
    # its run row has landed.
    per_file.select("file_id", "status", F.upper(F.expr("substring(extension, 2)")).alias("file_type"),
                    "sheet_read", F.col("row_count").alias("rows_read"), "column_count",
                    F.when(F.col("ok"), F.coalesce("duplicate_rows", F.lit(0))).cast("bigint").alias("duplicate_rows"),
                    "run_code", "run_id", "missing", "anomalies", F.col("data_quality_score").cast("double")).write.mode("append").parquet(f"{hist}/processed")
    return _processed(spark, hist)


def _processed(spark: SparkSession, hist: str) -> DataFrame:
    schema = ("file_id bigint, status string, file_type string, sheet_read string, rows_read bigint, "
              "column_count int, duplicate_rows bigint, run_code string, run_id string, missing bigint, anomalies bigint, data_quality_score double")
    try:
        return spark.read.schema(schema).parquet(f"{hist}/processed")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def streamed_upload_rows(spark: SparkSession, root: str) -> DataFrame:
    """Land every record of each readable CSV upload through a stream."""
    from tablelens.streaming.upload_landing import land_uploads

    return land_uploads(spark, root, f"{warehouse_dir(spark)}/streams/upload_rows/{uuid.uuid4().hex}")

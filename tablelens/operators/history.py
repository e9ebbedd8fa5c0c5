"""Run history: append-only tables of audit runs, their ranked findings and
summaries, and the queries the history page runs over them.

Layout under a history root (Parquet, append only):

* ``findings``  - one row per saved finding (``run_findings`` schema)
* ``summaries`` - one row per saved summary (``run_summaries`` schema)
* ``runs``      - one row per run (``audit_runs`` schema), partitioned by
  creation date

A run's findings and summary are written first and its run row last, so a
run row marks a complete run; readers join children to runs and ignore
children whose run row has not landed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.config import HISTORY_PAGE_SIZE
from tablelens.functions.numbers import round_half_up
from tablelens.operators.sequence import consecutive_pairs
from tablelens.session import write_and_reread

RUN_SCHEMA = ("run_id string, run_code string, username string, file_name string, file_type string, "
              "sheet_name string, domain string, row_count bigint, column_count int, "
              "data_quality_score double, status string, metadata_json string, created_at timestamp_ntz")
FINDING_SCHEMA = ("record_id string, run_id string, rank int, finding_id string, finding_type string, "
                  "title string, severity string, confidence double, category string, description string, "
                  "evidence string, source_columns array<string>, supporting_values string, "
                  "created_at timestamp_ntz")
SUMMARY_SCHEMA = ("record_id string, run_id string, summary_type string, content string, model_name string, "
                  "created_at timestamp_ntz")


@dataclass
class RunRecord:
    run_id: str
    run_code: str
    username: str | None
    file_name: str
    file_type: str
    sheet_name: str | None
    domain: str
    row_count: int
    column_count: int
    data_quality_score: float
    status: str
    metadata_json: str | None
    created_at: dt.datetime


def record_run(spark: SparkSession, root: str, run: RunRecord, findings: DataFrame,
               summary: str | None, summary_type: str = "DETERMINISTIC") -> None:
    """Append one finished run: its ranked findings (``rank`` ... columns of
    the finding schema), its summary, and then its run row."""
    root = root.rstrip("/")
    created = run.created_at
    (findings.select(
        F.expr("uuid()").alias("record_id"), F.lit(run.run_id).alias("run_id"),
        F.col("rank").cast("int"), "finding_id", "finding_type", "title", "severity",
        F.col("confidence").cast("double"), "category", "description", "evidence", "source_columns",
        "supporting_values", F.lit(created).cast("timestamp_ntz").alias("created_at"))
     .write.mode("append").parquet(f"{root}/findings"))
    summaries = [] if summary is None else [(str(uuid.uuid4()), run.run_id, summary_type, summary, None, created)]
    spark.createDataFrame(summaries, SUMMARY_SCHEMA).write.mode("append").parquet(f"{root}/summaries")
    row = spark.createDataFrame([(run.run_id, run.run_code, run.username, run.file_name, run.file_type,
                                  run.sheet_name, run.domain, int(run.row_count), int(run.column_count),
                                  float(run.data_quality_score), run.status, run.metadata_json, created)],
                                RUN_SCHEMA)
    row.withColumn("created_date", F.to_date("created_at")).write.mode("append") \
        .partitionBy("created_date").parquet(f"{root}/runs")


def read_history(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The runs, findings and summaries tables of a history root."""
    root = root.rstrip("/")
    runs = spark.read.parquet(f"{root}/runs").drop("created_date")
    findings = spark.read.parquet(f"{root}/findings")
    summaries = spark.read.parquet(f"{root}/summaries")
    return runs, findings, summaries


def list_recent_runs(runs: DataFrame, findings: DataFrame, summaries: DataFrame,
                     limit: int = HISTORY_PAGE_SIZE) -> DataFrame:
    """Newest runs first (ties by run id) with their finding count and latest
    summary. Only the page's runs are joined: children are filtered by a
    semi-join against the ``limit`` run ids before any aggregation."""
    page = runs.orderBy(F.col("created_at").desc(), F.col("run_id").asc()).limit(limit)
    ids = F.broadcast(page.select("run_id"))
    counts = findings.join(ids, "run_id", "left_semi").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("finding_count"))
    latest = summaries.join(ids, "run_id", "left_semi").groupBy("run_id").agg(
        F.max_by("content", F.struct("created_at", "record_id")).alias("summary"))
    w = Window.orderBy(F.col("created_at").desc(), F.col("run_id").asc())
    return (page.join(counts, "run_id", "left").join(latest, "run_id", "left")
            .select(F.row_number().over(w).cast("int").alias("position"), "run_id", "run_code", "username",
                    "file_name", "domain", "status", "data_quality_score", "created_at",
                    F.coalesce("finding_count", F.lit(0)).cast("bigint").alias("finding_count"), "summary")
            .orderBy("position"))


def default_run_ref(runs: DataFrame) -> str | None:
    """The code of the earliest run (ties by smallest run id)."""
    row = runs.agg(F.min_by("run_code", F.struct("created_at", "run_id")).alias("c")).first()
    return row["c"] if row else None


def get_run(runs: DataFrame, findings: DataFrame, run_ref: str) -> DataFrame:
    """One run matched exactly by id or code, with its findings in rank
    order (one row with null finding columns when it has none). A reference
    that matches no run is an error."""
    match = runs.where((F.col("run_id") == run_ref) | (F.col("run_code") == run_ref))
    if match.limit(1).count() == 0:
        raise LookupError(f"no audit run has id or code {run_ref!r}")
    children = findings.join(F.broadcast(match.select("run_id")), "run_id", "left_semi")
    out = match.join(children.select("run_id", "rank", "finding_id", "finding_type", "title", "severity",
                                     "confidence", "category", "description", "record_id"), "run_id", "left")
    return out.orderBy(F.col("rank").asc_nulls_last(), "record_id").select(
        "run_id", "run_code", "username", "file_name", "domain", "status", "data_quality_score",
        "metadata_json", "created_at", "rank", "finding_id", "finding_type", "title", "severity",
        "confidence", "category", "description")


def run_documents(runs: DataFrame, findings: DataFrame, summaries: DataFrame) -> DataFrame:
    """One JSON document per run: its fields, its parsed metadata (null when
    missing or not a JSON object), its findings by rank and its summaries by
    time. Children are grouped per run before the join, so each run's
    arrays are built from its own rows only."""
    f = (findings.groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct(
        "rank", "record_id", "finding_id", "finding_type", "title", "severity", "confidence", "category",
        "description", "evidence", "source_columns", "supporting_values"))).alias("_f")))
    s = (summaries.groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct(
        "created_at", "record_id", "summary_type", "content", "model_name"))).alias("_s")))
    joined = runs.join(f, "run_id", "left").join(s, "run_id", "left")
    head = F.to_json(F.struct(
        "run_id", "run_code", "username", "file_name", "file_type", "sheet_name", "domain", "row_count",
        "column_count", "data_quality_score", "status",
        F.when(F.date_format("created_at", "SSSSSS") == "000000",
               F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss"))
        .otherwise(F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")).alias("created_at")),
        {"ignoreNullFields": "false"})
    # Parsed strictly and written anew, so that whatever is stored can't break the document.
    # The parser stops behind the first value; inside brackets it also sees what follows.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("metadata_json"), F.lit("]")))
    parsed = F.to_json(F.try_variant_get(listed, "$[0]", "variant"))
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull()
    meta = F.when(alone & parsed.startswith("{"), parsed).otherwise(F.lit("null"))
    find_json = F.to_json(F.transform(F.coalesce("_f", F.array()), lambda x: F.struct(
        x["finding_id"].alias("finding_id"), x["finding_type"].alias("finding_type"), x["title"].alias("title"),
        x["severity"].alias("severity"), x["confidence"].alias("confidence"), x["category"].alias("category"),
        x["description"].alias("description"), x["evidence"].alias("evidence"),
        x["source_columns"].alias("source_columns"), x["supporting_values"].alias("supporting_values"))),
        {"ignoreNullFields": "false"})
    sum_json = F.to_json(F.transform(F.coalesce("_s", F.array()), lambda x: F.struct(
        x["summary_type"].alias("summary_type"), x["content"].alias("content"),
        x["model_name"].alias("model_name"))), {"ignoreNullFields": "false"})
    doc = F.concat(F.expr("substring(_head, 1, length(_head) - 1)"), F.lit(',"metadata":'), meta,
                   F.lit(',"findings":'), F.coalesce(find_json, F.lit("[]")),
                   F.lit(',"summaries":'), F.coalesce(sum_json, F.lit("[]")), F.lit("}"))
    return joined.withColumn("_head", head).select("run_id", doc.alias("document"))


def quality_score_trend(runs: DataFrame) -> DataFrame:
    """Monthly score statistics per domain over completed runs."""
    done = runs.where(F.col("status") == "COMPLETED")
    return (done.groupBy("domain", F.trunc(F.col("created_at").cast("date"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 round_half_up(F.avg("data_quality_score"), 2).alias("avg_score"),
                 F.min("data_quality_score").alias("min_score"),
                 F.max("data_quality_score").alias("max_score"),
                 F.count_if(F.col("data_quality_score") == 100.0).alias("constant_100"))
            .orderBy("domain", "month"))


def finding_type_counts(runs: DataFrame, findings: DataFrame) -> DataFrame:
    """Findings and runs per finding type and severity, over saved runs."""
    total_runs = runs.agg(F.count(F.lit(1)).alias("_total"))
    kept = findings.join(runs.select("run_id"), "run_id", "left_semi")
    per = kept.groupBy("finding_type", "severity").agg(
        F.count(F.lit(1)).alias("findings"), F.count_distinct("run_id").alias("runs"),
        round_half_up(F.avg("confidence"), 4).alias("avg_confidence"))
    return per.crossJoin(total_runs).select(
        "finding_type", "severity", "findings", "runs",
        round_half_up(F.lit(100.0) * F.col("runs") / F.col("_total"), 2).alias("share_of_runs"),
        "avg_confidence").orderBy("finding_type", "severity")


def user_run_activity(users: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs, failures, last run, average score and domains per user, with
    one extra row (null username) for runs of no known user."""
    names = users.select("username").distinct()
    tagged = runs.join(names.withColumn("_known", F.lit(True)), "username", "left").select(
        F.when(F.col("_known"), F.col("username")).alias("_user"), "status", "created_at",
        "data_quality_score", "domain")
    per = tagged.groupBy("_user").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.max("created_at").alias("last_run_at"),
        round_half_up(F.avg("data_quality_score"), 2).alias("avg_score"),
        F.array_sort(F.collect_set("domain")).alias("domains"))
    known = users.select("username").join(per, users["username"] == per["_user"], "left").select(
        "username", "runs", "failed", "last_run_at", "avg_score", "domains")
    unknown = per.where(F.col("_user").isNull()).select(
        F.lit(None).cast("string").alias("username"), "runs", "failed", "last_run_at", "avg_score", "domains")
    spark = runs.sparkSession
    empty_unknown = spark.createDataFrame(
        [(None, 0, 0, None, None, [])],
        "username string, runs bigint, failed bigint, last_run_at timestamp_ntz, avg_score double, "
        "domains array<string>")
    unknown_row = unknown.unionByName(empty_unknown).groupBy("username").agg(
        F.max("runs").alias("runs"), F.max("failed").alias("failed"), F.max("last_run_at").alias("last_run_at"),
        F.max("avg_score").alias("avg_score"), F.max_by("domains", "runs").alias("domains"))
    return known.unionByName(unknown_row).select(
        "username", F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"), "last_run_at", "avg_score",
        F.coalesce("domains", F.array().cast("array<string>")).alias("domains"))


def landed_per_run(runs: DataFrame, findings: DataFrame, summaries: DataFrame) -> DataFrame:
    """Per run: how many findings and summaries have landed, the highest
    rank, and whether it is complete (has a summary)."""
    fc = findings.groupBy("run_id").agg(F.count(F.lit(1)).alias("finding_count"),
                                        F.max("rank").cast("int").alias("max_rank"))
    sc = summaries.groupBy("run_id").agg(F.count(F.lit(1)).alias("summary_count"))
    return (runs.select("run_id", "run_code", "status").join(fc, "run_id", "left").join(sc, "run_id", "left")
            .select("run_id", "run_code", "status",
                    F.coalesce("finding_count", F.lit(0)).cast("bigint").alias("finding_count"),
                    F.coalesce("summary_count", F.lit(0)).cast("bigint").alias("summary_count"),
                    "max_rank", (F.coalesce("summary_count", F.lit(0)) > 0).alias("complete")))


def finding_changes(runs: DataFrame, findings: DataFrame) -> DataFrame:
    """What each audit of a file found anew, still or no longer, against the audit of it before.

    Audits are completed runs of the same file and sheet (no sheet counts as one), in order of time and then id. A
    finding is known by its type and its ``subject``, the columns it is about; of several with the same ones in a run,
    the one of best rank speaks. ``change`` is ``new``, ``kept`` or ``resolved``; severities are null where a run
    lacks the finding. The first audit of a file has nothing to compare."""
    done = runs.where("status = 'COMPLETED'").select(
        "run_id", "file_name", F.col("sheet_name").isNull().alias("no_sheet"), F.coalesce("sheet_name", F.lit("")).alias("sheet"),
        "created_at")
    same_file = ["file_name", "no_sheet", "sheet"]
    pairs = write_and_reread(
        consecutive_pairs(done, [*same_file, "created_at", "run_id"], [*same_file, "run_id"])
        .where(" and ".join(f"{c} = prev_{c}" for c in same_file))
        .select("run_id", F.col("prev_run_id").alias("previous_run_id")))
    subject = F.coalesce(F.array_join("source_columns", ", "), F.lit(""))
    known = (findings.withColumn("subject", subject).groupBy("run_id", "finding_type", "subject")
             .agg(F.min_by("severity", F.struct("rank", "record_id")).alias("severity")))
    now = pairs.join(known, "run_id").withColumns({"found": F.lit(1), "was": F.lit(0)})
    before = (pairs.join(known.withColumnRenamed("run_id", "previous_run_id"), "previous_run_id")
              .withColumns({"found": F.lit(0), "was": F.lit(1)}))
    both = now.unionByName(before).groupBy("run_id", "previous_run_id", "finding_type", "subject").agg(
        F.max("found").alias("found"), F.max("was").alias("was"),
        F.max(F.when(F.col("found") == 1, F.col("severity"))).alias("severity"),
        F.max(F.when(F.col("was") == 1, F.col("severity"))).alias("previous_severity"))
    change = F.when(F.col("was") == 0, "new").when(F.col("found") == 0, "resolved").otherwise("kept")
    return both.select("run_id", "previous_run_id", "finding_type", "subject", change.alias("change"), "severity",
                       "previous_severity")

"""Run-history jobs over the stored audit runs, findings and summaries."""

from __future__ import annotations

import uuid
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import history as H
from tablelens.plans.common import FINDINGS, RUNS, SUMMARIES, USERS
from tablelens.session import warehouse_dir
from tablelens.sources.sinks import write_json_documents
from tablelens.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name, position=False)


def monthly_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Monthly average stored score per domain over completed runs."""
    return H.quality_score_trend(_t(spark, root, RUNS))


def finding_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each finding type and severity appears across runs."""
    return H.finding_type_counts(_t(spark, root, RUNS), _t(spark, root, FINDINGS))


def user_run_activity(spark: SparkSession, root: str) -> DataFrame:
    """Runs, failures, last run and average score per user of the service."""
    return H.user_run_activity(_t(spark, root, USERS), _t(spark, root, RUNS))


def recent_runs(spark: SparkSession, root: str) -> DataFrame:
    """The history page: the 50 newest runs with finding count and summary."""
    return H.list_recent_runs(_t(spark, root, RUNS), _t(spark, root, FINDINGS), _t(spark, root, SUMMARIES))


def changed_findings(spark: SparkSession, root: str) -> DataFrame:
    """New, kept and resolved findings of every audit of a file against the one before."""
    return H.finding_changes(_t(spark, root, RUNS), _t(spark, root, FINDINGS))


CHANGED_FINDINGS_SQL = """
WITH pairs AS (
  SELECT * FROM (
    SELECT run_id, lag(run_id) OVER (PARTITION BY file_name, sheet_name ORDER BY created_at, run_id) AS previous_run_id
    FROM audit_runs WHERE status = 'COMPLETED')
  WHERE previous_run_id IS NOT NULL),
known AS (
  SELECT run_id, finding_type, coalesce(array_to_string(source_columns, ', '), '') AS subject,
         arg_min(severity, (rank, record_id)) AS severity
  FROM run_findings GROUP BY ALL),
now AS (SELECT p.*, k.finding_type, k.subject, k.severity FROM pairs p JOIN known k ON k.run_id = p.run_id),
was AS (SELECT p.*, k.finding_type, k.subject, k.severity FROM pairs p JOIN known k ON k.run_id = p.previous_run_id)
SELECT run_id, previous_run_id, finding_type, subject,
       CASE WHEN was.severity IS NULL THEN 'new' WHEN now.severity IS NULL THEN 'resolved' ELSE 'kept' END AS change,
       now.severity AS severity, was.severity AS previous_severity
FROM now FULL JOIN was USING (run_id, previous_run_id, finding_type, subject)
"""


def run_detail(spark: SparkSession, root: str, run_ref: str | None = None) -> DataFrame:
    """One run by id or code (default: the earliest run) with its findings."""
    runs = _t(spark, root, RUNS)
    ref = run_ref if run_ref is not None else H.default_run_ref(runs)
    return H.get_run(runs, _t(spark, root, FINDINGS), ref)


def run_json_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One JSON document per stored run, also written to a folder."""
    docs = H.run_documents(_t(spark, root, RUNS), _t(spark, root, FINDINGS), _t(spark, root, SUMMARIES))
    target = out or f"{warehouse_dir(spark)}/exports/run_documents"
    write_json_documents(docs, "document", target)
    return docs


def append_finished_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append the newest completed audit, with its ranked findings and latest summary, to an append-only
    history folder, then read it back and report what landed. No row if no audit was completed."""
    target = (out or f"{warehouse_dir(spark)}/appended_audits/{uuid.uuid4().hex}").rstrip("/")
    runs, findings, summaries = _t(spark, root, RUNS), _t(spark, root, FINDINGS), _t(spark, root, SUMMARIES)
    newest = runs.where("status = 'COMPLETED'").orderBy(F.desc("created_at"), "run_id").limit(1).collect()
    if not newest:
        return H.landed_per_run(*(t.limit(0) for t in (runs, findings, summaries)))
    run = H.RunRecord(**{f.name: newest[0][f.name] for f in fields(H.RunRecord)})
    summary = (summaries.where(F.col("run_id") == run.run_id)
               .agg(F.max_by(F.struct("content", "summary_type"), F.struct("created_at", "record_id"))).first()[0])
    H.record_run(spark, target, run, findings.where(F.col("run_id") == run.run_id),
                 summary and summary["content"], summary["summary_type"] if summary else "DETERMINISTIC")
    landed = H.read_history(spark, target)
    return H.landed_per_run(*landed).where(F.col("run_id") == run.run_id)


def streamed_history(spark: SparkSession, root: str) -> DataFrame:
    """Land runs, findings and summaries through streams; report per run."""
    from tablelens.streaming.history_landing import land_history

    return land_history(spark, root, f"{warehouse_dir(spark)}/streams/run_history/{uuid.uuid4().hex}")


# Reference SQL (DuckDB) for the jobs above whose result SQL can state.

MONTHLY_QUALITY_SCORES_SQL = """
SELECT domain, CAST(date_trunc('month', created_at) AS DATE) AS month, CAST(count(*) AS BIGINT) AS runs,
       round(avg(data_quality_score), 2) AS avg_score, min(data_quality_score) AS min_score,
       max(data_quality_score) AS max_score,
       CAST(count(*) FILTER (WHERE data_quality_score = 100.0) AS BIGINT) AS constant_100
FROM audit_runs WHERE status = 'COMPLETED' GROUP BY 1, 2
"""

FINDING_TYPE_COUNTS_SQL = """
SELECT finding_type, severity, CAST(count(*) AS BIGINT) AS findings, CAST(count(DISTINCT run_id) AS BIGINT) AS runs,
       round(100.0 * count(DISTINCT run_id) / (SELECT count(*) FROM audit_runs), 2) AS share_of_runs,
       round(avg(confidence), 4) AS avg_confidence
FROM run_findings WHERE run_id IN (SELECT run_id FROM audit_runs) GROUP BY 1, 2
"""

USER_RUN_ACTIVITY_SQL = """
WITH r AS (SELECT CASE WHEN username IN (SELECT username FROM app_users) THEN username END AS u, *
           FROM audit_runs),
g AS (SELECT u, count(*) AS runs, count(*) FILTER (WHERE status = 'FAILED') AS failed,
             max(created_at) AS last_run_at, round(avg(data_quality_score), 2) AS avg_score,
             list_sort(list_distinct(list(domain))) AS domains
      FROM r GROUP BY u)
SELECT a.username, CAST(coalesce(g.runs, 0) AS BIGINT) AS runs, CAST(coalesce(g.failed, 0) AS BIGINT) AS failed,
       g.last_run_at, g.avg_score, coalesce(g.domains, []) AS domains
FROM app_users a LEFT JOIN g ON g.u = a.username
UNION ALL
SELECT NULL, CAST(coalesce(max(runs), 0) AS BIGINT), CAST(coalesce(max(failed), 0) AS BIGINT), max(last_run_at),
       max(avg_score), coalesce(max(domains), []) FROM g WHERE u IS NULL
"""

RECENT_RUNS_SQL = """
WITH page AS (SELECT * FROM audit_runs ORDER BY created_at DESC, run_id ASC LIMIT 50),
f AS (SELECT run_id, count(*) AS n FROM run_findings GROUP BY run_id),
s AS (SELECT run_id, arg_max(content, (created_at, record_id)) AS summary FROM run_summaries GROUP BY run_id)
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, page.run_id ASC) AS INTEGER) AS position, page.run_id,
       run_code, username, file_name, domain, status, data_quality_score, created_at,
       CAST(coalesce(f.n, 0) AS BIGINT) AS finding_count, s.summary
FROM page LEFT JOIN f USING (run_id) LEFT JOIN s USING (run_id)
"""

STREAMED_HISTORY_SQL = """
SELECT r.run_id, r.run_code, r.status,
       CAST((SELECT count(*) FROM run_findings f WHERE f.run_id = r.run_id) AS BIGINT) AS finding_count,
       CAST((SELECT count(*) FROM run_summaries s WHERE s.run_id = r.run_id) AS BIGINT) AS summary_count,
       (SELECT max(rank) FROM run_findings f WHERE f.run_id = r.run_id) AS max_rank,
       (SELECT count(*) FROM run_summaries s WHERE s.run_id = r.run_id) > 0 AS complete
FROM audit_runs r
"""

EARLIEST_RUN_DETAIL_SQL = """
WITH ref AS (SELECT run_code AS ref FROM audit_runs ORDER BY created_at, run_id LIMIT 1),
m AS (SELECT * FROM audit_runs WHERE run_id = (SELECT ref FROM ref) OR run_code = (SELECT ref FROM ref))
SELECT m.run_id, m.run_code, m.username, m.file_name, m.domain, m.status, m.data_quality_score, m.metadata_json,
       m.created_at, f.rank, f.finding_id, f.finding_type, f.title, f.severity, f.confidence, f.category,
       f.description
FROM m LEFT JOIN run_findings f ON f.run_id = m.run_id
"""

"""The whole audit of one table: profile the raw table, clean it, profile
the cleaned table, detect anomalies, compute statistics and ranked findings,
score it, and record the run.

Everything after cleaning reads the cleaned table: its de-duplicated base, written
once to the checkpoint folder, with the gaps filled on the way. Each step so reads
only its columns, and no task memory goes to a copy of the table. Only
small per-column results (column classes, capped anomaly items, issues,
ranked findings) are collected; the table itself never leaves the cluster.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablelens import config
from tablelens.operators import anomalies as N
from tablelens.operators import clean as C
from tablelens.operators import findings as FND
from tablelens.operators import history as H
from tablelens.operators import profile as P
from tablelens.operators import stats as A
from tablelens.operators.digest import digest_lines
from tablelens.operators.summary import quality_score_value
from tablelens.plans.charts import chart_choices
from tablelens.session import new_run_code, warehouse_dir
from tablelens.sources.sinks import write_json_documents, write_parquet
from tablelens.sources.tables import data_columns

ITEM_COLUMNS = ["method", "column_name", "source_row", "value", "score", "anomaly_type", "hit_order",
                "severity"]


@dataclass
class ColumnChoice:
    """The columns the statistics use by default."""

    group: str | None = None
    metric: str | None = None
    time: str | None = None
    trend_metric: str | None = None


@dataclass
class AuditResult:
    table_name: str
    domain: str
    run_id: str
    run_code: str
    rows_read: int
    raw_profile: dict
    cleaning: C.CleaningResult
    classes: dict[str, str]
    roles: list[Row]
    choice: ColumnChoice
    items: list[Row]
    issues: list[Row]
    findings: list[Row]
    missing_after: int
    score: float
    outlier_rows: int
    digest: list[tuple[str, int, str]] = field(default_factory=list)
    cleaned: DataFrame | None = None
    measures: list[Row] = field(default_factory=list)
    timings: dict[str, float] = field(default_factory=dict)

    @property
    def anomalies(self) -> int:
        return len(self.items)

    def summary_row(self) -> tuple:
        c = self.cleaning
        return (self.table_name, self.domain, self.rows_read, c.duplicates_removed, c.rows_after,
                c.columns_before, self.raw_profile.get("missing_cells") or 0, len(self.findings), self.score, self.run_code)


SUMMARY_SCHEMA = ("table_name string, domain string, rows_read bigint, duplicate_rows bigint, "
                  "rows_cleaned bigint, column_count int, missing_cells_raw bigint, findings_count bigint, "
                  "data_quality_score double, run_code string")


def choose_columns(roles: list[Row], domain: config.Domain) -> ColumnChoice:
    """Default group, metric and time columns: the first groupable text
    column whose name holds a group keyword (else the first groupable one,
    else the first text column); the metric likewise among numerical
    columns; the first datetime column."""
    def norm(c: str) -> str:
        return config.normalise_name(c)

    cats = [r.column_name for r in roles if r.inferred_class == "categorical"]
    nums = [r.column_name for r in roles if r.inferred_class == "numerical"]
    times = [r.column_name for r in roles if r.inferred_class == "datetime"]
    groupable = [r.column_name for r in roles if r.inferred_class == "categorical" and r.can_group] or cats
    measurable = [r.column_name for r in roles if r.inferred_class == "numerical" and r.can_measure] or nums
    choice = ColumnChoice()
    if groupable and measurable:
        choice.group = next((c for c in groupable if any(k in norm(c) for k in domain.group_keywords)),
                            groupable[0])
        choice.metric = next((c for c in measurable if any(k in norm(c) for k in domain.metric_keywords)),
                             measurable[0])
    if times and nums:
        choice.time = times[0]
        choice.trend_metric = choice.metric or nums[0]
    return choice


def _rows_frame(spark: SparkSession, rows: list[Row], schema: str) -> DataFrame:
    return spark.createDataFrame([tuple(r) for r in rows], schema)


def analyse_cleaned(cleaned: DataFrame, domain_name: str, roles: list[Row], *, forest: bool = False,
                    counts: DataFrame | None = None, stats: DataFrame | None = None,
                    rows: int | None = None, missing: list[Row] | None = None
                    ) -> tuple[ColumnChoice, list[Row], list[Row], list[DataFrame]]:
    """Anomaly items, quality issues and the finding frames of a cleaned
    table whose column roles are known. ``counts`` (value counts) and
    ``stats`` (numeric statistics) are shared inputs when already computed."""
    spark = cleaned.sparkSession
    dom = config.domain_for(domain_name)
    cols = data_columns(cleaned)
    cls = {r.column_name: r.inferred_class for r in roles}
    numerical = [c for c in cols if cls.get(c) == "numerical"]
    categorical = [c for c in cols if cls.get(c) == "categorical"]
    boolean = [c for c in cols if cls.get(c) == "boolean"]
    choice = choose_columns(roles, dom)
    rows = rows if rows is not None else cleaned.count()
    if stats is None and numerical:
        stats = shared_statistics(cleaned, numerical, rows)

    items = N.anomaly_items(cleaned, numerical, stats=stats).select(*ITEM_COLUMNS).collect() \
        if numerical and rows > 1 else []
    if forest and len(numerical) >= 2:
        from tablelens.operators.forest import forest_items

        items += forest_items(cleaned, numerical).select(*ITEM_COLUMNS).collect()
    item_df = _rows_frame(spark, items, "method string, column_name string, source_row bigint, value double, "
                                        "score double, anomaly_type string, hit_order int, severity string")
    missing_df = spark.createDataFrame(missing, "column_name string, position int, missing_count bigint, "
                                               "missing_pct double") if missing is not None else None
    issues = N.quality_issues(cleaned, numerical, categorical, stats=stats, counts=counts, rows=rows,
                              missing=missing_df).collect()
    issue_df = _rows_frame(spark, issues, "issue_type string, column_name string, severity string, "
                                          "measure double, position int")

    frames: list[DataFrame] = []
    if choice.time and choice.trend_metric:
        frames.append(FND.trend_findings(A.trend_summary(cleaned, choice.time, choice.trend_metric),
                                         choice.time, choice.trend_metric))
        frames.append(FND.spike_drop_findings(A.step_changes(cleaned, choice.time, choice.trend_metric),
                                              choice.time, choice.trend_metric))
    if choice.group and choice.metric:
        ext_frame = A.group_extremes(cleaned, choice.group, choice.metric)
        ext = spark.createDataFrame(ext_frame.collect(), ext_frame.schema)
        frames.append(FND.outperformer_findings(ext, choice.group, choice.metric))
        frames.append(FND.disparity_findings(ext, choice.group, choice.metric))
    cat_cols = categorical + boolean
    if cat_cols:
        ordered = [c for c in cols if c in cat_cols]
        frames.append(FND.dominance_findings(A.category_frequencies(cleaned, ordered, counts=counts), ordered))
        frames.append(FND.rarity_findings(A.rare_categories(cleaned, ordered, counts=counts), ordered))
    if len(numerical) >= 2:
        frames.append(FND.correlation_findings(A.correlation_matrix(cleaned, numerical), numerical))
    frames.append(FND.anomaly_findings(item_df, cols))
    frames.append(FND.quality_findings(issue_df))
    return choice, items, issues, frames


def collect_side_by_side(frames: list[DataFrame]) -> list[DataFrame]:
    """Run independent small result frames as concurrent Spark jobs and
    return each as a local frame of its rows (same schema). Each frame is a
    handful of rows: one per finding, issue or column."""
    from concurrent.futures import ThreadPoolExecutor

    if not frames:
        return []
    spark = frames[0].sparkSession
    with ThreadPoolExecutor(max_workers=min(8, len(frames))) as pool:
        rows = list(pool.map(lambda f: f.collect(), frames))
    return [spark.createDataFrame(r, f.schema) for r, f in zip(rows, frames)]


def shared_statistics(df: DataFrame, columns: list[str], rows: int | None = None) -> DataFrame:
    """Moments and exact quartiles per numeric column, computed once and
    kept as a small frame (one row per column) for every later step."""
    frame = P.numeric_statistics(df, columns)
    return df.sparkSession.createDataFrame(frame.collect(), frame.schema)


def audit_table(df: DataFrame, table_name: str, domain: str, *, forest: bool = False,
                history_root: str | None = None, output_root: str | None = None,
                username: str | None = None, file_type: str = "parquet", sheet_name: str | None = None,
                record: bool = True) -> AuditResult:
    """Audit a table that carries ``_row`` and, if ``record``, write the
    cleaned table, append the run to the history and export its JSON. The
    profile of the raw table is part of that record."""
    spark = df.sparkSession
    run_id, run_code = new_run_code()
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    timings: dict[str, float] = {}
    clock = [time.perf_counter()]

    def lap(name: str) -> None:
        now = time.perf_counter()
        timings[name] = round(now - clock[0], 3)
        clock[0] = now

    raw_profile = P.dataset_profile(df, domain).first().asDict() if record else {}
    lap("raw_profile")

    result = C.clean_table(df)
    lap("clean")
    cleaned = result.cleaned
    counts = P.value_counts(cleaned).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        roles = P.column_roles(cleaned, domain, counts=counts).collect()
        lap("cleaned_profile")
        c_cols = data_columns(cleaned)
        cls = {r.column_name: r.inferred_class for r in roles}
        nums = [c for c in c_cols if cls.get(c) == "numerical"]
        checked = C.outlier_fence_columns(cleaned)
        missing_rows = P.missing_profile(cleaned).collect()
        stat_cols = nums + [c for c in checked if c not in nums]
        stats = shared_statistics(cleaned, stat_cols, result.rows_after) if stat_cols else None
        lap("statistics")
        choice, items, issues, frames = analyse_cleaned(cleaned, domain, roles, forest=forest, counts=counts,
                                                        stats=stats, rows=result.rows_after,
                                                        missing=missing_rows)
        lap("anomalies_and_issues")
        findings = FND.rank_findings(collect_side_by_side(frames), domain).collect()
        lap("findings")
        cells = result.rows_after * len(c_cols)
        score = quality_score_value(result.missing_handled, cells, result.duplicates_removed, result.rows_before,
                                    len(items))
        fences = {} if stats is None else {
            r.column_name: (r.q25 - config.IQR_FACTOR * r.iqr, r.q75 + config.IQR_FACTOR * r.iqr)
            for r in stats.collect() if r.column_name in checked and r.iqr is not None and r.iqr > 0}
        outlier_rows = C.flag_outlier_rows(cleaned, fences=fences).where("is_outlier").count()
        digest = digest_lines(
            cls, {"duplicate rows removed": result.duplicates_removed,
                  "missing cells handled": result.missing_handled,
                  "columns converted": len(result.conversions.targets),
                  "rows flagged as outliers": outlier_rows, "quality issues": len(issues)},
            findings, items, facts=[] if findings else plain_facts(cleaned, choice))
        measures = A.numeric_summary(cleaned, nums[:4], stats=stats.where(F.col("column_name").isin(nums[:4]))
                                     ).collect() if nums else []
        lap("score_and_digest")
        audit = AuditResult(table_name=table_name, domain=domain, run_id=run_id, run_code=run_code,
                            rows_read=result.rows_before, raw_profile=raw_profile, cleaning=result,
                            classes=cls, roles=roles, choice=choice, items=items, issues=issues,
                            findings=findings, score=score,
                            missing_after=int(sum(r.missing_count for r in missing_rows)),
                            outlier_rows=outlier_rows, digest=digest, cleaned=cleaned, measures=measures,
                            timings=timings)
        if record:
            base = output_root or warehouse_dir(spark)
            write_parquet(cleaned, f"{base}/cleaned/{table_name}/{run_code}")
            record_audit(spark, audit, history_root or f"{base}/history", username=username,
                         file_type=file_type, sheet_name=sheet_name, created=started)
            export_run(spark, history_root or f"{base}/history", run_id, f"{base}/exports/runs/{run_code}")
            lap("record")
        return audit
    finally:
        counts.unpersist()


def plain_facts(cleaned: DataFrame, choice: ColumnChoice) -> list[str]:
    """The leading group and the overall trend in words, for tables in which nothing stands out."""
    facts = []
    if choice.group and choice.metric:
        top = A.group_extremes(cleaned, choice.group, choice.metric).first()
        if top and top.top_mean is not None:
            facts.append(f"highest mean {choice.metric}: {top.top_group} ({top.top_mean:,.2f})")
    if choice.time and choice.trend_metric:
        trend = A.trend_summary(cleaned, choice.time, choice.trend_metric).first()
        if trend and trend.change_pct is not None:
            facts.append(f"{choice.trend_metric} changed by {trend.change_pct:.2f}% over {choice.time}")
    return facts


def record_audit(spark: SparkSession, audit: AuditResult, root: str, *, username: str | None,
                 file_type: str, sheet_name: str | None, created: dt.datetime) -> None:
    """Append the run, its ranked findings and its digest to the history."""
    findings = spark.createDataFrame(
        [(r["rank"], r.finding_id, r.finding_type, r.title, r.severity, float(r.confidence), r.category,
          r.description, r.evidence, list(r.source_columns or []), r.supporting_values) for r in audit.findings],
        "rank int, finding_id string, finding_type string, title string, severity string, confidence double, "
        "category string, description string, evidence string, source_columns array<string>, "
        "supporting_values string")
    meta = json.dumps({"table": audit.table_name, "raw_profile": audit.raw_profile,
                       "choice": audit.choice.__dict__,
                       "conversions": audit.cleaning.conversions.targets,
                       "steps": audit.cleaning.steps}, sort_keys=True)
    run = H.RunRecord(run_id=audit.run_id, run_code=audit.run_code, username=username,
                      file_name=audit.table_name, file_type=file_type, sheet_name=sheet_name,
                      domain=audit.domain, row_count=audit.cleaning.rows_after,
                      column_count=audit.cleaning.columns_after, data_quality_score=audit.score,
                      status="COMPLETED", metadata_json=meta, created_at=created)
    text = "\n".join(t for _, _, t in audit.digest)
    H.record_run(spark, root, run, findings, text)


def export_run(spark: SparkSession, root: str, run_id: str, path: str) -> None:
    """Write the JSON document of one saved run."""
    runs, findings, summaries = H.read_history(spark, root)
    mine = runs.where(F.col("run_id") == run_id)
    docs = H.run_documents(mine, findings.where(F.col("run_id") == run_id),
                           summaries.where(F.col("run_id") == run_id))
    write_json_documents(docs.coalesce(1), "document", path)


def scorecard_row(audit: AuditResult) -> tuple:
    """Size, score, main measure statistics, top findings, anomaly count and
    suggested charts of one audited table."""
    charts = [takeaway for *_, takeaway in chart_choices(audit.roles, audit.domain)]
    measures = [(m.column_name, m.mean, m.median, m.min, m.max, m.std) for m in audit.measures]
    top = [f.title for f in audit.findings[:5]]
    return (audit.table_name, audit.domain, audit.cleaning.rows_after, audit.cleaning.columns_after,
            audit.score, measures, top, audit.anomalies, charts)


SCORECARD_SCHEMA = (
    "table_name string, domain string, rows bigint, columns int, data_quality_score double, "
    "measures array<struct<column_name:string, mean:double, median:double, min:double, max:double, std:double>>, "
    "top_findings array<string>, anomaly_count bigint, suggested_charts array<string>")


def audit_summary_frame(spark: SparkSession, audits: list[AuditResult]) -> DataFrame:
    return spark.createDataFrame([a.summary_row() for a in audits], SUMMARY_SCHEMA)


__all__ = ["AuditResult", "ColumnChoice", "analyse_cleaned", "audit_summary_frame", "audit_table",
           "choose_columns", "export_run", "record_audit"]

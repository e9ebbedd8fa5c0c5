"""Finding, score and whole-audit jobs over the business tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import anomalies as N
from tablelens.operators import clean as C
from tablelens.operators import findings as FND
from tablelens.operators import stats as A
from tablelens.operators.summary import quality_score_value
from tablelens.plans.audit import audit_summary_frame, audit_table
from tablelens.plans.common import (
    ACCOUNT_MEASURES,
    ACCOUNTS,
    ADMISSIONS,
    BUSINESS_TABLES,
    CLINICAL_MEASURES,
    DOMAIN_OF,
    EMPLOYEES,
    LEDGER,
    SALES,
    SALES_MEASURES,
    raw,
    standardized,
)
from tablelens.plans.sqltext import std
from tablelens.plans.statistics import (
    ADMISSION_CATEGORIES,
    ADMISSIONS_RARE_CATEGORIES_SQL,
    LEDGER_AMOUNT_TREND_SQL,
    SALARY_STEP_CHANGES_SQL,
    _staff_salary,
)
from tablelens.sources.tables import data_columns

FINDING_OUT = ["finding_type", "severity", "category", "confidence", "source_columns", "title", "description"]


def ledger_trend_finding(spark: SparkSession, root: str) -> DataFrame:
    """The first-to-last trend of ledger amounts as a temporal finding."""
    trend = A.trend_summary(raw(spark, root, LEDGER), "posted_at", "amount")
    return FND.trend_findings(trend, "posted_at", "amount").select("change_pct", *FINDING_OUT)


def salary_spike_drop_findings(spark: SparkSession, root: str) -> DataFrame:
    """Largest salary jump and fall between consecutive hires, past 20%."""
    steps = A.step_changes(raw(spark, root, EMPLOYEES), "join_date", "salary")
    return FND.spike_drop_findings(steps, "join_date", "salary").select("kind", "change_pct", *FINDING_OUT)


def salary_outperformer_finding(spark: SparkSession, root: str) -> DataFrame:
    """The top-paid department when it beats the overall mean by 25%."""
    ext = A.group_extremes(_staff_salary(spark, root), "department", "salary")
    return FND.outperformer_findings(ext, "department", "salary").select("group_value", "pct_above", *FINDING_OUT)


def salary_disparity_finding(spark: SparkSession, root: str) -> DataFrame:
    """A wide pay gap between the highest- and lowest-paid departments."""
    ext = A.group_extremes(_staff_salary(spark, root), "department", "salary")
    return FND.disparity_findings(ext, "department", "salary").select(
        "top_group", "bottom_group", "ratio", *FINDING_OUT)


SALES_CATEGORIES = ["region", "category", "channel"]


def sales_dominance_findings(spark: SparkSession, root: str) -> DataFrame:
    """Sales category columns where one value holds 40% of rows or more."""
    freq = A.category_frequencies(standardized(spark, root, SALES), SALES_CATEGORIES)
    return FND.dominance_findings(freq, SALES_CATEGORIES).select("column_name", "top_value", "pct", *FINDING_OUT)


def admissions_rarity_findings(spark: SparkSession, root: str) -> DataFrame:
    """Admissions columns with rare categories, naming up to three."""
    rare = A.rare_categories(standardized(spark, root, ADMISSIONS), ADMISSION_CATEGORIES)
    return FND.rarity_findings(rare, ADMISSION_CATEGORIES).select(
        "column_name", "rare_count", "examples", *FINDING_OUT)


def admissions_correlation_findings(spark: SparkSession, root: str) -> DataFrame:
    """Strong and moderate correlations between clinical measures."""
    cols = list(CLINICAL_MEASURES)
    matrix = A.correlation_matrix(raw(spark, root, ADMISSIONS), cols)
    return FND.correlation_findings(matrix, cols).select(
        "col_a", "col_b", "r", "strength", "direction", *FINDING_OUT)


def sales_anomaly_findings(spark: SparkSession, root: str) -> DataFrame:
    """One risk finding per numeric sales column with capped outliers."""
    df = raw(spark, root, SALES)
    items = N.anomaly_items(df, list(SALES_MEASURES))
    return FND.anomaly_findings(items, data_columns(df)).select(
        "column_name", "item_count", "top_score", "top_row", "finding_type", "severity", "category",
        "confidence", "source_columns", "title", "description")


def accounts_quality_findings(spark: SparkSession, root: str) -> DataFrame:
    """Missing, constant and all-unique issues of the account summary."""
    df = standardized(spark, root, ACCOUNTS)
    texts = [c for c in C.string_columns(df) if c != "account_no"]
    issues = N.quality_issues(df, list(ACCOUNT_MEASURES), texts)
    return FND.quality_findings(issues).select("issue_type", "column_name", "position", *FINDING_OUT)


def sales_ranked_findings(spark: SparkSession, root: str) -> DataFrame:
    """All findings of the sales audit with ids, priorities and ranks."""
    audit = audit_table(raw(spark, root, SALES), SALES, DOMAIN_OF[SALES], record=False)
    return spark.createDataFrame(
        [tuple(r) for r in audit.findings],
        "rank int, finding_id string, finding_type string, title string, description string, severity string, "
        "source_columns array<string>, supporting_values string, confidence double, category string, "
        "evidence string, priority int")


def employee_quality_score(spark: SparkSession, root: str) -> DataFrame:
    """The 10-to-100 quality score of the staff export. Missing cells are those that cleaning met before it filled any."""
    result = C.clean_table(raw(spark, root, EMPLOYEES))
    cleaned = result.cleaned
    cols = data_columns(cleaned)
    missing = result.missing_handled
    numeric = C.numeric_columns(cleaned)
    anomalies = N.anomaly_items(cleaned, numeric).count() if result.rows_after > 1 else 0
    cells = result.rows_after * len(cols)
    score = quality_score_value(missing, cells, result.duplicates_removed, result.rows_before, anomalies)
    return spark.createDataFrame(
        [(missing, cells, result.duplicates_removed, result.rows_before, anomalies, score)],
        "missing bigint, cells bigint, duplicates bigint, rows_before bigint, anomalies bigint, score double")


def business_scorecards(spark: SparkSession, root: str) -> DataFrame:
    """One scorecard row per audited business table."""
    from concurrent.futures import ThreadPoolExecutor

    from tablelens.plans.audit import SCORECARD_SCHEMA, scorecard_row

    def one(name: str) -> tuple:
        return scorecard_row(audit_table(raw(spark, root, name), name, DOMAIN_OF[name], record=False))

    # The audits are independent, so their jobs are submitted side by side
    # and share the cluster's cores.
    with ThreadPoolExecutor(max_workers=len(BUSINESS_TABLES)) as pool:
        rows = list(pool.map(one, BUSINESS_TABLES))
    return spark.createDataFrame(rows, SCORECARD_SCHEMA)


def sales_run_digest(spark: SparkSession, root: str) -> DataFrame:
    """The sectioned plain-text digest of a sales audit run."""
    audit = audit_table(raw(spark, root, SALES), SALES, DOMAIN_OF[SALES], record=False)
    return spark.createDataFrame(audit.digest, "section string, position int, text string")


def _audit_job(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        audit = audit_table(raw(spark, root, name), name, DOMAIN_OF[name])
        return audit_summary_frame(spark, [audit])

    job.__name__ = f"audit_{name}"
    job.__doc__ = f"Audit {name} end to end and record the run."
    return job


audit_sales = _audit_job(SALES)
audit_admissions = _audit_job(ADMISSIONS)
audit_employees = _audit_job(EMPLOYEES)
audit_ledger = _audit_job(LEDGER)
audit_accounts = _audit_job(ACCOUNTS)


__all__ = ["BUSINESS_TABLES", "audit_accounts", "audit_admissions", "audit_employees", "audit_ledger",
           "audit_sales"]


# Reference SQL (DuckDB) for the jobs above whose result SQL can state
# (the wording of titles and descriptions is left out of the comparison).

_STAFF_EXTREMES = f"""
WITH t AS (SELECT {std("department")} AS department, CAST(salary AS DOUBLE) AS salary FROM employees),
g AS (SELECT department, avg(salary) AS mean FROM t WHERE department IS NOT NULL GROUP BY department
      HAVING count(salary) > 0),
e AS (SELECT (SELECT department FROM g ORDER BY mean DESC, department LIMIT 1) AS top_group,
             (SELECT round(mean, 2) FROM g ORDER BY mean DESC, department LIMIT 1) AS top_mean,
             (SELECT department FROM g ORDER BY mean ASC, department LIMIT 1) AS bottom_group,
             (SELECT round(mean, 2) FROM g ORDER BY mean ASC, department LIMIT 1) AS bottom_mean,
             (SELECT round(avg(salary), 2) FROM t) AS overall_mean)"""

SALARY_OUTPERFORMER_SQL = _STAFF_EXTREMES + """
SELECT top_group AS group_value, round(100.0 * (top_mean - overall_mean) / overall_mean, 1) AS pct_above,
       'COMPARISON' AS finding_type,
       CASE WHEN round(100.0 * (top_mean - overall_mean) / overall_mean, 1) >= 50 THEN 'High' ELSE 'Medium' END
         AS severity, 'Performance' AS category, CAST(0.92 AS DOUBLE) AS confidence, ['department', 'salary'] AS source_columns
FROM e WHERE top_mean > 0 AND overall_mean > 0 AND round(100.0 * (top_mean - overall_mean) / overall_mean, 1) >= 25
"""

SALARY_DISPARITY_SQL = _STAFF_EXTREMES + """
SELECT top_group, bottom_group, round(top_mean / bottom_mean, 2) AS ratio, 'COMPARISON' AS finding_type,
       CASE WHEN round(top_mean / bottom_mean, 2) >= 2.5 THEN 'High' ELSE 'Medium' END AS severity,
       'Performance' AS category, CAST(0.95 AS DOUBLE) AS confidence, ['department', 'salary'] AS source_columns
FROM e WHERE bottom_mean > 0 AND round(top_mean / bottom_mean, 2) >= 1.5
"""

SALES_DOMINANCE_SQL = "WITH cells AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {std(c)} AS value FROM sales_txn" for c in SALES_CATEGORIES) + """),
counts AS (SELECT column_name, value, count(*) AS n FROM cells GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS LAST) AS rk,
                  sum(n) OVER (PARTITION BY column_name) AS rows FROM counts)
SELECT column_name, value AS top_value, round(100.0 * n / rows, 2) AS pct, 'DOMINANT_CATEGORY' AS finding_type,
       CASE WHEN round(100.0 * n / rows, 2) >= 60 THEN 'Medium' ELSE 'Info' END AS severity,
       'Distribution' AS category, CAST(0.98 AS DOUBLE) AS confidence, [column_name] AS source_columns
FROM ranked WHERE rk = 1 AND round(100.0 * n / rows, 2) >= 40
"""

LEDGER_TREND_FINDING_SQL = f"""
WITH t AS ({LEDGER_AMOUNT_TREND_SQL})
SELECT change_pct, CASE WHEN abs(change_pct) < 25 THEN 'TREND' ELSE 'SIGNIFICANT_CHANGE' END AS finding_type,
       CASE WHEN abs(change_pct) >= 30 THEN 'High' WHEN abs(change_pct) >= 15 THEN 'Medium' ELSE 'Info' END
         AS severity,
       'Temporal' AS category, CAST(0.95 AS DOUBLE) AS confidence, ['posted_at', 'amount'] AS source_columns
FROM t
"""

SALARY_SPIKE_DROP_SQL = f"""
WITH s AS ({SALARY_STEP_CHANGES_SQL})
SELECT 'spike' AS kind, rise_pct AS change_pct, 'SIGNIFICANT_CHANGE' AS finding_type, 'Medium' AS severity,
       'Temporal' AS category, CAST(0.9 AS DOUBLE) AS confidence, ['join_date', 'salary'] AS source_columns
FROM s WHERE rise_pct >= 20
UNION ALL
SELECT 'drop', fall_pct, 'SIGNIFICANT_CHANGE', 'High', 'Temporal', CAST(0.9 AS DOUBLE), ['join_date', 'salary']
FROM s WHERE fall_pct <= -20
"""

ADMISSIONS_RARITY_SQL = f"""
WITH r AS ({ADMISSIONS_RARE_CATEGORIES_SQL})
SELECT column_name, CAST(count(*) AS INTEGER) AS rare_count,
       array_to_string(list(coalesce(value, 'NULL') ORDER BY rank)[1:3], ', ') AS examples,
       'DISTRIBUTION' AS finding_type, 'Info' AS severity, 'Distribution' AS category,
       CAST(0.9 AS DOUBLE) AS confidence, [column_name] AS source_columns
FROM r GROUP BY column_name
"""

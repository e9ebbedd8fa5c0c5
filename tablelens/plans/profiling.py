"""Profiling jobs over the business tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tablelens.operators import profile as P
from tablelens.operators.references import references
from tablelens.plans.common import (
    ACCOUNTS_COLUMNS,
    ADMISSIONS,
    ADMISSIONS_COLUMNS,
    BUSINESS_TABLES,
    CLINICAL_MEASURES,
    EMPLOYEES,
    EMPLOYEES_COLUMNS,
    FINDINGS,
    LEDGER,
    LEDGER_COLUMNS,
    RUNS,
    SALES,
    SALES_COLUMNS,
    SALES_MEASURES,
    SUMMARIES,
    UPLOADS,
    USERS,
    raw,
)
from tablelens.plans.sqltext import missing_expr, num
from tablelens.session import warehouse_dir
from tablelens.sources.tables import read_table
from tablelens.streaming.growing_profile import growing_profile


def sales_missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing cells per column of the raw point-of-sale feed."""
    return P.missing_profile(raw(spark, root, SALES))


def admissions_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct values per raw admissions column, banded."""
    return P.cardinality_profile(raw(spark, root, ADMISSIONS))


def ledger_quick_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct estimates for the large ledger table."""
    return P.approx_cardinality_profile(raw(spark, root, LEDGER))


def employee_sample_values(spark: SparkSession, root: str) -> DataFrame:
    """First five non-null values of each staff column, in row order."""
    return P.sample_values(raw(spark, root, EMPLOYEES))


def admissions_numeric_profile(spark: SparkSession, root: str) -> DataFrame:
    """Descriptive statistics of the clinical measures."""
    return P.numeric_profile(raw(spark, root, ADMISSIONS), list(CLINICAL_MEASURES))


def sales_temporal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Ranges of the sales time columns and the parse rate of the date text."""
    return P.temporal_profile(raw(spark, root, SALES))


def table_references(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the business and history tables that refer to a key of a table, and the references that lead nowhere."""
    names = (*BUSINESS_TABLES, UPLOADS, RUNS, FINDINGS, SUMMARIES, USERS)
    return references({name: read_table(spark, root, name, position=False) for name in names})


def growing_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of the sales feed as of the end of each load month, kept up to date by a stream."""
    out = f"{warehouse_dir(spark)}/streams/sales_profile/{uuid.uuid4().hex}"
    return growing_profile(spark, root, SALES, "loaded_at", SALES_MEASURES, out)


def employee_column_classes(spark: SparkSession, root: str) -> DataFrame:
    """Semantic class of every raw staff column."""
    return P.classify_columns(raw(spark, root, EMPLOYEES), "Human Resources (HR)")


def admissions_column_roles(spark: SparkSession, root: str) -> DataFrame:
    """Role and suitability of every admissions column, healthcare keywords."""
    df = raw(spark, root, ADMISSIONS)
    return P.column_roles(df, "Healthcare").select(
        "column_name", "inferred_class", "role", "can_group", "can_measure", "can_time")


def ledger_duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows that repeat an earlier row in every column."""
    return P.duplicate_count(raw(spark, root, LEDGER))


def employee_dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-row overview of the raw staff export."""
    return P.dataset_profile(raw(spark, root, EMPLOYEES), "Human Resources (HR)")


def business_tables_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, missing and distinct counts of every column of the five business
    tables, computed in one job."""
    tables = {name: spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet") for name in BUSINESS_TABLES}
    return P.profile_tables(tables)


def admissions_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first 25 admissions rows as stored."""
    return P.preview_rows(raw(spark, root, ADMISSIONS), 25)



# Reference SQL (DuckDB) for the jobs above whose result SQL can state.

SALES_MISSING_PROFILE_SQL = "SELECT column_name, position, missing_count, " \
    "CASE WHEN rows = 0 THEN 0.0 ELSE round(100.0 * missing_count / rows, 2) END AS missing_pct FROM (\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, "
        f"CAST(count(*) FILTER (WHERE {missing_expr(c, t)}) AS BIGINT) AS missing_count, "
        "count(*) AS rows FROM sales_txn" for i, (c, t) in enumerate(SALES_COLUMNS)) + "\n)"

ADMISSIONS_CARDINALITY_SQL = "SELECT column_name, distinct_count, CASE WHEN distinct_count <= 10 THEN 'low' " \
    "WHEN distinct_count <= 100 THEN 'medium' ELSE 'high' END AS cardinality FROM (\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) FILTER (WHERE NOT {missing_expr(c, t)}) "
        "AS BIGINT) AS distinct_count FROM admissions" for c, t in ADMISSIONS_COLUMNS) + "\n)"

LEDGER_DUPLICATE_COUNT_SQL = """
SELECT CAST((SELECT count(*) FROM ledger_entries) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM ledger_entries)
            - (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger_entries)) AS BIGINT) AS duplicate_rows
"""

ADMISSIONS_NUMERIC_PROFILE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, count(v) AS count, round(min(v), 4) AS min, round(max(v), 4) AS max,
       round(avg(v), 4) AS mean, round(quantile_cont(v, 0.5), 4) AS median,
       round(CASE WHEN count(v) = 1 THEN 0 ELSE stddev_samp(v) END, 4) AS std,
       round(CASE WHEN count(v) = 1 THEN 0 ELSE var_samp(v) END, 4) AS variance,
       round(quantile_cont(v, 0.25), 4) AS q25, round(quantile_cont(v, 0.75), 4) AS q75,
       round(quantile_cont(v, 0.75) - quantile_cont(v, 0.25), 4) AS iqr,
       CASE WHEN avg(v) IS NULL THEN NULL WHEN avg(v) = 0 THEN 0.0
            ELSE round(100.0 * stddev_samp(v) / avg(v), 2) END AS cv_pct,
       CAST(count(*) FILTER (WHERE v = 0) AS BIGINT) AS zero_count,
       CAST(count(*) FILTER (WHERE v < 0) AS BIGINT) AS negative_count
FROM (SELECT {num(c, t == "d")} AS v FROM admissions)""" for c, t in ADMISSIONS_COLUMNS if c in CLINICAL_MEASURES)

_TYPE_NAMES = {"s": "string", "b": "bigint", "d": "double", "t": "timestamp", "D": "date"}

BUSINESS_TABLES_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{c}' AS column_name, '{_TYPE_NAMES[t]}' AS data_type, "
    f"CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE {missing_expr(c, t)}) AS BIGINT) AS missing_count, "
    f"CAST(count(DISTINCT {c}) FILTER (WHERE NOT {missing_expr(c, t)}) AS BIGINT) AS distinct_count, "
    f"CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * count(*) FILTER (WHERE {missing_expr(c, t)}) "
    f"/ count(*), 2) END AS missing_pct FROM {name}"
    for name, cols in (("sales_txn", SALES_COLUMNS), ("admissions", ADMISSIONS_COLUMNS),
                       ("employees", EMPLOYEES_COLUMNS), ("ledger_entries", LEDGER_COLUMNS),
                       ("accounts", ACCOUNTS_COLUMNS))
    for c, t in cols)

ADMISSIONS_PREVIEW_SQL = """
SELECT * FROM (SELECT CAST(row_number() OVER () - 1 AS BIGINT) AS source_row, * FROM admissions)
WHERE source_row < 25
"""

"""Cleaning jobs."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import clean as C
from tablelens.operators import profile as P
from tablelens.operators.labels import label_spellings, unite_labels
from tablelens.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from tablelens.plans.common import (
    ACCOUNTS,
    ADMISSIONS,
    EMPLOYEE_MEASURES,
    EMPLOYEES,
    EMPLOYEES_COLUMNS,
    LEDGER,
    LEDGER_COLUMNS,
    SALES,
    SALES_COLUMNS,
    cleaned,
    raw,
    standardized,
)
from tablelens.plans.sqltext import num, std
from tablelens.session import warehouse_dir, write_and_reread
from tablelens.sources.sinks import write_csv, write_parquet
from tablelens.sources.tables import ROW, data_columns


def admissions_standardized(spark: SparkSession, root: str) -> DataFrame:
    """Admissions with every text column trimmed and missing tokens null."""
    df = raw(spark, root, ADMISSIONS)
    return C.standardize_text(df).select(*[P.q(c) for c in data_columns(df)])


def sales_numeric_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Which text columns of the sales feed are numbers, by parse share."""
    df = C.standardize_text(raw(spark, root, SALES))
    return C.numeric_decision(C.conversion_rates(df))


def admissions_datetime_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Which remaining text columns of admissions hold dates, and their range."""
    df = C.standardize_text(raw(spark, root, ADMISSIONS))
    numeric = set(C.plan_conversions(df).numeric)
    remaining = [c for c in C.string_columns(df) if c not in numeric]
    return C.datetime_decision(C.conversion_rates(df, remaining))


def ledger_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines with whole-row duplicates removed, first kept."""
    df = raw(spark, root, LEDGER)
    cols = data_columns(df)
    return C.drop_duplicates(df, cols).select(F.col(ROW).alias("source_row"), *[P.q(c) for c in cols])


def _deduplicated_staff(spark: SparkSession, root: str) -> DataFrame:
    return C.drop_duplicates(standardized(spark, root, EMPLOYEES))


def employee_median_fills(spark: SparkSession, root: str) -> DataFrame:
    """Median fill values of the staff export's numeric columns."""
    return C.median_fill_report(_deduplicated_staff(spark, root), list(EMPLOYEE_MEASURES))


def employee_mode_fills(spark: SparkSession, root: str) -> DataFrame:
    """Mode fill values of the staff export's text columns."""
    df = _deduplicated_staff(spark, root)
    return C.mode_fill_report(df, C.string_columns(df))


def sales_missing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per sales column after conversion and de-duplication."""
    return C.missing_audit(cleaned(spark, root, SALES))


def employee_outlier_rows(spark: SparkSession, root: str) -> DataFrame:
    """Staff rows outside the IQR fences of any numeric column after cleaning."""
    result = cleaned(spark, root, EMPLOYEES)
    return C.flag_outlier_rows(result.cleaned).select("emp_id", "is_outlier", "outlier_columns")


def admissions_cleaning_report(spark: SparkSession, root: str) -> DataFrame:
    """One-row report of what cleaning did to admissions."""
    return C.cleaning_report(cleaned(spark, root, ADMISSIONS))


def sales_clean_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean the sales feed and write it as UTF-8 CSV with a header. Beside it go two reports as JSON lines:
    rows before and after, and the values filled per column."""
    result = cleaned(spark, root, SALES)
    target = out or f"{warehouse_dir(spark)}/exports/sales_txn_clean"
    frame = result.cleaned.select(*[P.q(c) for c in data_columns(result.cleaned)])
    write_csv(result.cleaned, target)
    C.cleaning_report(result).write.mode("overwrite").json(f"{target}_report")
    C.missing_audit(result).write.mode("overwrite").json(f"{target}_filled")
    return frame


def admissions_cleaned_preview(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned admission in source order beside the same row as stored (``raw_`` columns)."""
    before = raw(spark, root, ADMISSIONS)
    after = C.clean_table(before).cleaned
    stored = before.select(ROW, *[P.q(c).alias(f"raw_{c}") for c in data_columns(before)])
    columns = [P.q(c) for c in data_columns(after)]
    return (after.join(stored, ROW).orderBy(ROW)
            .select(F.col(ROW).alias("source_row"), *columns, *[c for c in stored.columns if c != ROW]))


LABEL_COLUMNS = {
    SALES: ["region", "category", "channel"],
    ADMISSIONS: ["department", "diagnosis", "doctor", "ward", "gender"],
    EMPLOYEES: ["department", "job_title", "location", "education", "gender", "attrition_risk"],
    LEDGER: ["txn_type", "currency", "status", "branch", "channel"],
    ACCOUNTS: ["segment", "branch", "risk_level", "account_status"],
}


def united_labels(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Unite the spellings of category labels in every business table, write the tables with their labels united, and return
    each spelling with its label."""
    out = out or f"{warehouse_dir(spark)}/united_labels/{uuid.uuid4().hex}"
    found = []
    for name, columns in LABEL_COLUMNS.items():
        table = raw(spark, root, name)
        spellings = write_and_reread(label_spellings(table, columns))
        write_parquet(unite_labels(table, spellings, columns), f"{out}/{name}.parquet")
        found.append(spellings.select(F.lit(name).alias("table_name"), *spellings.columns))
    return reduce(DataFrame.unionByName, found)


def sales_profile_diff(spark: SparkSession, root: str) -> DataFrame:
    """Raw against cleaned profile of the sales feed, column by column."""
    df = raw(spark, root, SALES)
    result = C.clean_table(df)
    return profile_diff(df, result.cleaned)


def profile_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    cols = data_columns(before)
    rows_b, rows_a = before.count(), after.count()

    def side(df: DataFrame, tag: str, rows: int) -> DataFrame:
        types = df.sparkSession.createDataFrame(
            [(c, P.type_name(df.schema[c].dataType)) for c in cols], f"column_name string, {tag}_type string")
        miss = P.missing_profile(df, cols).select("column_name", F.col("missing_count").alias(f"{tag}_missing"))
        dist = P.distinct_counts(df, cols).select("column_name", F.col("distinct_count").alias(f"{tag}_distinct"))
        return types.join(miss, "column_name").join(dist, "column_name").withColumn(
            f"{tag}_rows", F.lit(rows).cast("bigint"))

    order = before.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)],
                                                "column_name string, _pos int")
    return (side(before, "raw", rows_b).join(side(after, "clean", rows_a), "column_name").join(order, "column_name")
            .orderBy("_pos")
            .select("column_name", "raw_type", "clean_type", "raw_missing", "clean_missing",
                    "raw_distinct", "clean_distinct", "raw_rows", "clean_rows"))


# Reference SQL (DuckDB) for the jobs above whose result SQL can state.

SALES_NUMERIC_CONVERSION_SQL = "SELECT column_name, non_null, numeric_count, " \
    "CASE WHEN non_null = 0 THEN 0.0 ELSE round(100.0 * numeric_count / non_null, 2) END AS numeric_pct, " \
    "numeric_count > 0.8 * non_null AS converted, " \
    "CASE WHEN numeric_count > 0.8 * non_null AND integer_count = numeric_count THEN 'bigint' " \
    "WHEN numeric_count > 0.8 * non_null THEN 'double' END AS target_type FROM (\n" + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST(count(v) AS BIGINT) AS non_null, "
        f"CAST(count(*) FILTER (WHERE regexp_full_match(v, '{DECIMAL_PATTERN.strip('^$')}')) AS BIGINT) "
        "AS numeric_count, "
        f"count(*) FILTER (WHERE regexp_full_match(v, '{INTEGER_PATTERN.strip('^$')}') "
        "AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS integer_count "
        f"FROM (SELECT {std(c)} AS v FROM sales_txn)" for c, t in SALES_COLUMNS if t == "s") + "\n)"

_STAFF_DEDUPED = "SELECT DISTINCT " + ", ".join(
    (f"{std(c)} AS {c}" if t == "s" else (f"{num(c, True)} AS {c}" if t == "d" else c))
    for c, t in EMPLOYEES_COLUMNS) + " FROM employees"

EMPLOYEE_MEDIAN_FILLS_SQL = f"WITH d AS ({_STAFF_DEDUPED})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS missing_count, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.5) AS fill_value, "
    f"CAST(CASE WHEN quantile_cont(CAST({c} AS DOUBLE), 0.5) IS NULL THEN 0 "
    f"ELSE count(*) FILTER (WHERE {c} IS NULL) END AS BIGINT) AS filled_count FROM d"
    for c in EMPLOYEE_MEASURES)

EMPLOYEE_MODE_FILLS_SQL = f"WITH d AS ({_STAFF_DEDUPED})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS missing_count, "
    f"coalesce((SELECT {c} FROM d WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} ASC LIMIT 1), "
    f"'Unknown') AS fill_value, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS filled_count FROM d"
    for c, t in EMPLOYEES_COLUMNS if t == "s")
LEDGER_DEDUPLICATED_SQL = "SELECT CAST(min(source_row) AS BIGINT) AS source_row, " + ", ".join(
    c for c, _ in LEDGER_COLUMNS) + " FROM (SELECT row_number() OVER () - 1 AS source_row, * FROM ledger_entries) " \
    "GROUP BY " + ", ".join(c for c, _ in LEDGER_COLUMNS)

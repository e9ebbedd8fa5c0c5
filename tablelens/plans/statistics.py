"""Statistics and outlier jobs over the business tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.dates import parse_datetime
from tablelens.functions.numbers import PLAIN_AMOUNT_PATTERN
from tablelens.functions.text import standardize, trim_unicode
from tablelens.operators import anomalies as N
from tablelens.operators import stats as A
from tablelens.operators.series import series_correlations
from tablelens.plans.common import (
    ACCOUNT_MEASURES,
    ACCOUNTS,
    ACCOUNTS_COLUMNS,
    ADMISSIONS,
    ADMISSIONS_COLUMNS,
    CLINICAL_MEASURES,
    EMPLOYEES,
    LEDGER,
    SALES,
    SALES_COLUMNS,
    SALES_MEASURES,
    raw,
    standardized,
)
from tablelens.plans.sqltext import missing_expr, num, std
from tablelens.sources.tables import ROW


def accounts_numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of the account summary's numeric columns."""
    return A.numeric_summary(raw(spark, root, ACCOUNTS), list(ACCOUNT_MEASURES))


def sales_category_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Top five values with shares for region, category and channel."""
    df = standardized(spark, root, SALES)
    return A.category_frequencies(df, ["region", "category", "channel"])


ADMISSION_CATEGORIES = ["department", "diagnosis", "doctor", "ward", "gender"]


def admissions_rare_categories(spark: SparkSession, root: str) -> DataFrame:
    """Values under 5% of admissions rows per category column."""
    return A.rare_categories(standardized(spark, root, ADMISSIONS), ADMISSION_CATEGORIES)


def sales_amount_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Sale amount per region, the ten regions with the highest mean. The
    amount text counts only when it is a plain decimal number."""
    df = raw(spark, root, SALES)
    amount = F.trim(standardize(F.col("sales_amount")))
    frame = df.select(standardize(F.col("region")).alias("region"),
                      F.when(amount.rlike(PLAIN_AMOUNT_PATTERN), amount.try_cast("double")).alias("sales_amount"))
    return A.group_summary(frame, "region", "sales_amount", 10)


def store_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Which stores sell in step: correlation of the daily units of every two stores."""
    sales = raw(spark, root, SALES).select(
        "store_code", parse_datetime(trim_unicode("txn_date")).cast("date").alias("day"), "units_sold")
    return (series_correlations(sales, "store_code", "day", "units_sold")
            .withColumnsRenamed({"name_a": "store_a", "name_b": "store_b"}))


def _staff_salary(spark: SparkSession, root: str) -> DataFrame:
    df = raw(spark, root, EMPLOYEES)
    return df.select(standardize(F.col("department")).alias("department"), "salary", "join_date", ROW)


def salary_department_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Highest- and lowest-paying department against the overall mean."""
    return A.group_extremes(_staff_salary(spark, root), "department", "salary")


def admissions_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson matrix of the clinical measures."""
    return A.correlation_matrix(raw(spark, root, ADMISSIONS), list(CLINICAL_MEASURES))


def ledger_amount_trend(spark: SparkSession, root: str) -> DataFrame:
    """First against last ledger amount in time."""
    return A.trend_summary(raw(spark, root, LEDGER), "posted_at", "amount")


def salary_step_changes(spark: SparkSession, root: str) -> DataFrame:
    """Largest salary rise and fall between consecutive hires."""
    return A.step_changes(raw(spark, root, EMPLOYEES), "join_date", "salary")


def sales_quick_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based quartiles of the sales measures."""
    return A.approx_quantile_profile(raw(spark, root, SALES), list(SALES_MEASURES))


def sales_missing_issues(spark: SparkSession, root: str) -> DataFrame:
    """Quality issue per sales column with missing values."""
    return N.missing_value_issues(standardized(spark, root, SALES)).drop("position")


def accounts_constant_columns(spark: SparkSession, root: str) -> DataFrame:
    """Numeric account columns that never vary."""
    return N.constant_column_issues(raw(spark, root, ACCOUNTS), list(ACCOUNT_MEASURES)).drop("position")


def accounts_unique_text_columns(spark: SparkSession, root: str) -> DataFrame:
    """Text account columns whose every value differs (useless for grouping)."""
    df = raw(spark, root, ACCOUNTS)
    texts = [f.name for f in df.schema.fields
             if f.dataType.simpleString() == "string" and f.name != "account_no"]
    return N.unique_text_issues(df, texts).drop("position")


def ledger_amount_iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Every ledger amount outside the IQR fences, with evidence."""
    hits = N.iqr_outliers(raw(spark, root, LEDGER), ["amount"], keep=["entry_id"])
    return hits.select("source_row", "entry_id", "value", "score", "anomaly_type", "q25", "q75",
                       "lower", "upper", "median", "deviation_pct")


def sales_iqr_outliers_capped(spark: SparkSession, root: str) -> DataFrame:
    """The first ten IQR outliers per numeric sales column in row order."""
    hits = N.iqr_outliers(raw(spark, root, SALES), list(SALES_MEASURES), limit=10)
    return hits.select("column_name", "hit_order", "source_row", "value", "score", "anomaly_type")


def admissions_zscore_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Clinical measurements more than three standard deviations out."""
    hits = N.zscore_outliers(raw(spark, root, ADMISSIONS), list(CLINICAL_MEASURES), keep=["admission_id"])
    return hits.select("column_name", "source_row", "admission_id", "value", "z", "score", "mean",
                       "std", "anomaly_type")


def sales_anomaly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Outlier counts per method and column, capped and in full."""
    return N.anomaly_summary(raw(spark, root, SALES), list(SALES_MEASURES))


def accounts_forest_outliers(spark: SparkSession, root: str) -> DataFrame:
    """The five most isolated accounts by an isolation forest over the
    numeric columns, with the number flagged at the contamination share."""
    from tablelens.operators.forest import isolation_forest_outliers

    df = raw(spark, root, ACCOUNTS)
    return isolation_forest_outliers(df, list(ACCOUNT_MEASURES), keep=["account_no"], limit=5)


def sales_load_quality_stream(spark: SparkSession, root: str) -> DataFrame:
    """Watch the sales feed load: per load day rows, bad amounts, missing
    regions and repeated rows, through a checkpointed stream."""
    import uuid

    from tablelens.session import warehouse_dir
    from tablelens.streaming.sales_monitor import sales_load_quality

    return sales_load_quality(spark, root, f"{warehouse_dir(spark)}/streams/sales_load_quality/{uuid.uuid4().hex}")


# Reference SQL (DuckDB) for the jobs above whose result SQL can state.

ACCOUNTS_NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, count(v) AS count, round(sum(v), 4) AS sum, round(avg(v), 4) AS mean,
       round(quantile_cont(v, 0.5), 4) AS median, round(min(v), 4) AS min, round(max(v), 4) AS max,
       round(max(v) - min(v), 4) AS range,
       round(CASE WHEN count(v) = 1 THEN 0 ELSE stddev_samp(v) END, 4) AS std,
       round(CASE WHEN count(v) = 1 THEN 0 ELSE var_samp(v) END, 4) AS variance,
       round(quantile_cont(v, 0.25), 4) AS q25, round(quantile_cont(v, 0.5), 4) AS q50,
       round(quantile_cont(v, 0.75), 4) AS q75,
       round(quantile_cont(v, 0.75) - quantile_cont(v, 0.25), 4) AS iqr,
       CASE WHEN avg(v) = 0 THEN 0.0 ELSE round(100.0 * stddev_samp(v) / avg(v), 2) END AS cv_pct
FROM (SELECT {num(c, t == "d")} AS v FROM accounts) HAVING count(v) > 0""" for c, t in ACCOUNTS_COLUMNS
    if c in ACCOUNT_MEASURES)

_SALES_CATEGORY_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {std(c)} AS value FROM sales_txn" for c in ("region", "category", "channel"))

SALES_CATEGORY_FREQUENCIES_SQL = f"""
WITH cells AS ({_SALES_CATEGORY_COUNTS}),
counts AS (SELECT column_name, value, count(*) AS count FROM cells GROUP BY column_name, value),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC NULLS LAST) AS rank,
         sum(count) OVER (PARTITION BY column_name) AS rows,
         count(*) OVER (PARTITION BY column_name) AS distinct_count
  FROM counts)
SELECT r.column_name, CAST(r.rank AS INTEGER) AS rank, r.value, CAST(r.count AS BIGINT) AS count,
       round(100.0 * r.count / r.rows, 2) AS pct, CAST(r.distinct_count AS BIGINT) AS distinct_count,
       t.value AS top_value
FROM ranked r JOIN ranked t ON t.column_name = r.column_name AND t.rank = 1
WHERE r.rank <= 5
"""

_ADMISSION_CELLS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {std(c)} AS value FROM admissions" for c in ADMISSION_CATEGORIES)

ADMISSIONS_RARE_CATEGORIES_SQL = f"""
WITH cells AS ({_ADMISSION_CELLS}),
counts AS (SELECT column_name, value, count(*) AS count FROM cells GROUP BY column_name, value),
stats AS (SELECT column_name, sum(count) AS rows, count(*) AS n_values FROM counts GROUP BY column_name),
rare AS (
  SELECT c.*, s.rows FROM counts c JOIN stats s USING (column_name)
  WHERE s.n_values > 2 AND c.count * 100.0 / s.rows < 5),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC NULLS LAST)
                     AS rank FROM rare)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, CAST(count AS BIGINT) AS count,
       round(100.0 * count / rows, 2) AS pct
FROM ranked WHERE rank <= 5
"""

SALES_AMOUNT_BY_REGION_SQL = f"""
WITH t AS (
  SELECT {std("region")} AS region, {std("sales_amount")} AS amount_text FROM sales_txn),
v AS (
  SELECT region, CASE WHEN regexp_full_match(amount_text, '{PLAIN_AMOUNT_PATTERN.strip("^$")}')
                      THEN TRY_CAST(amount_text AS DOUBLE) END AS amount
  FROM t WHERE region IS NOT NULL),
g AS (SELECT region, avg(amount) AS mean, sum(amount) AS sum, count(amount) AS count, min(amount) AS min,
             max(amount) AS max FROM v GROUP BY region HAVING count(amount) > 0)
SELECT CAST(row_number() OVER (ORDER BY mean DESC, region ASC) AS INTEGER) AS rank, region, mean, sum,
       CAST(count AS BIGINT) AS count, min, max
FROM g ORDER BY mean DESC, region ASC LIMIT 10
"""

SALARY_DEPARTMENT_EXTREMES_SQL = f"""
WITH t AS (SELECT {std("department")} AS department, CAST(salary AS DOUBLE) AS salary FROM employees),
g AS (SELECT department, sum(salary) AS sum, avg(salary) AS mean, count(salary) AS count
      FROM t WHERE department IS NOT NULL GROUP BY department HAVING count(salary) > 0),
top AS (SELECT * FROM g ORDER BY mean DESC, department ASC LIMIT 1),
bottom AS (SELECT * FROM g ORDER BY mean ASC, department ASC LIMIT 1)
SELECT top.department AS top_group, round(top.sum, 2) AS top_sum, round(top.mean, 2) AS top_mean,
       CAST(top.count AS BIGINT) AS top_count, bottom.department AS bottom_group,
       round(bottom.sum, 2) AS bottom_sum, round(bottom.mean, 2) AS bottom_mean,
       CAST(bottom.count AS BIGINT) AS bottom_count,
       (SELECT round(avg(salary), 2) FROM t) AS overall_mean
FROM top CROSS JOIN bottom
"""

_CLINICAL = [(c, t) for c, t in ADMISSIONS_COLUMNS if c in CLINICAL_MEASURES]

ADMISSIONS_CORRELATIONS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n_pairs,
       CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) < 2
              OR var_pop(x) FILTER (WHERE y IS NOT NULL) = 0
              OR var_pop(y) FILTER (WHERE x IS NOT NULL) = 0 THEN NULL
            ELSE round(greatest(-1.0, least(1.0, corr(y, x))), 4) END AS r
FROM (SELECT {num(a, ta == "d")} AS x, {num(b, tb == "d")} AS y FROM admissions)"""
    for a, ta in _CLINICAL for b, tb in _CLINICAL)

LEDGER_AMOUNT_TREND_SQL = """
WITH p AS (SELECT row_number() OVER () - 1 AS r, posted_at, amount FROM ledger_entries),
t AS (SELECT r, posted_at, amount FROM p
      WHERE posted_at IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)),
f AS (SELECT posted_at, amount FROM t ORDER BY posted_at ASC, r ASC LIMIT 1),
l AS (SELECT posted_at, amount FROM t ORDER BY posted_at DESC, r DESC LIMIT 1),
r AS (SELECT (SELECT count(*) FROM t) AS points, f.posted_at AS first_time, f.amount AS first_value,
             l.posted_at AS last_time, l.amount AS last_value,
             CASE WHEN f.amount = 0 THEN 0.0 ELSE round(100.0 * (l.amount - f.amount) / f.amount, 2) END
               AS change_pct
      FROM f CROSS JOIN l)
SELECT CAST(points AS BIGINT) AS points, first_time, first_value, last_time, last_value, change_pct,
       CASE WHEN change_pct > 2 THEN 'Increasing' WHEN change_pct < -2 THEN 'Decreasing' ELSE 'Stable' END
         AS direction
FROM r WHERE points >= 2
"""

SALES_MISSING_ISSUES_SQL = "SELECT column_name, missing_count, missing_pct, " \
    "CASE WHEN missing_pct > 20 THEN 'High' ELSE 'Medium' END AS severity, 'MISSING_VALUES' AS issue_type " \
    "FROM (\n" + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE "
        f"{(std(c) + ' IS NULL') if t == 's' else missing_expr(c, t)}) AS BIGINT) AS missing_count, "
        f"round(100.0 * count(*) FILTER (WHERE {(std(c) + ' IS NULL') if t == 's' else missing_expr(c, t)}) "
        "/ count(*), 2) AS missing_pct FROM sales_txn" for c, t in SALES_COLUMNS) + "\n) WHERE missing_count > 0"

ACCOUNTS_CONSTANT_COLUMNS_SQL = "SELECT column_name, value, 'Low' AS severity, 'CONSTANT_COLUMN' AS issue_type " \
    "FROM (\n" + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, min(v) AS value, count(v) AS n, stddev_samp(v) AS sd "
        f"FROM (SELECT {num(c, t == 'd')} AS v FROM accounts)" for c, t in ACCOUNTS_COLUMNS
        if c in ACCOUNT_MEASURES) + \
    "\n) WHERE n >= 2 AND round(sd, 4) = 0 AND (SELECT count(*) FROM accounts) > 1"

ACCOUNTS_UNIQUE_TEXT_SQL = "SELECT column_name, distinct_count, rows, 'Low' AS severity, " \
    "'ALL_UNIQUE_TEXT' AS issue_type FROM (\n" + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count, "
        "CAST(count(*) AS BIGINT) AS rows FROM accounts" for c, t in ACCOUNTS_COLUMNS
        if t == "s" and c != "account_no") + "\n) WHERE distinct_count = rows AND rows > 10"

SALES_LOAD_QUALITY_SQL = f"""
WITH t AS (SELECT * FROM sales_txn),
d AS (SELECT CAST(loaded_at AS DATE) AS load_day, count(*) AS rows,
             count(*) FILTER (WHERE {std("sales_amount")} IS NULL
                              OR NOT regexp_full_match({std("sales_amount")}, '{PLAIN_AMOUNT_PATTERN.strip("^$")}'))
               AS bad_amount,
             count(*) FILTER (WHERE {std("region")} IS NULL) AS missing_region
      FROM t GROUP BY 1),
u AS (SELECT CAST(loaded_at AS DATE) AS load_day, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM t) GROUP BY 1)
SELECT d.load_day, CAST(rows AS BIGINT) AS rows, CAST(bad_amount AS BIGINT) AS bad_amount,
       CAST(missing_region AS BIGINT) AS missing_region, CAST(rows - distinct_rows AS BIGINT) AS repeats
FROM d JOIN u USING (load_day)
"""

LEDGER_AMOUNT_IQR_OUTLIERS_SQL = """
WITH t AS (SELECT row_number() OVER () - 1 AS source_row, entry_id,
                  CASE WHEN isnan(amount) THEN NULL ELSE amount END AS v FROM ledger_entries),
s AS (SELECT count(v) AS n, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS med,
             quantile_cont(v, 0.75) AS q75 FROM t),
f AS (SELECT *, q75 - q25 AS iqr, q25 - 1.5 * (q75 - q25) AS lo, q75 + 1.5 * (q75 - q25) AS hi
      FROM s WHERE n >= 3 AND q75 - q25 > 0)
SELECT CAST(source_row AS BIGINT) AS source_row, entry_id, v AS value, round(abs(v - med) / iqr, 2) AS score,
       CASE WHEN round(abs(v - med) / iqr, 2) >= 2 THEN 'Statistical Anomaly' ELSE 'Unusual Observation' END
         AS anomaly_type,
       round(q25, 4) AS q25, round(q75, 4) AS q75, round(lo, 4) AS lower, round(hi, 4) AS upper,
       round(med, 4) AS median,
       CASE WHEN med = 0 THEN 0.0 ELSE round(100.0 * abs(v - med) / med, 1) END AS deviation_pct
FROM t CROSS JOIN f WHERE v < lo OR v > hi
"""

_SALES_CELLS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, source_row, {num(c, t == 'd')} AS v FROM t"
    for c, t in SALES_COLUMNS if c in SALES_MEASURES)

SALES_IQR_OUTLIERS_CAPPED_SQL = f"""
WITH t AS (SELECT row_number() OVER () - 1 AS source_row, * FROM sales_txn),
cells AS ({_SALES_CELLS}),
s AS (SELECT column_name, count(v) AS n, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS med,
             quantile_cont(v, 0.75) AS q75 FROM cells GROUP BY column_name),
f AS (SELECT *, q75 - q25 AS iqr FROM s WHERE n >= 3 AND q75 - q25 > 0),
hits AS (SELECT c.column_name, c.source_row, c.v, round(abs(c.v - f.med) / f.iqr, 2) AS score,
                row_number() OVER (PARTITION BY c.column_name ORDER BY c.source_row) AS hit_order
         FROM cells c JOIN f USING (column_name)
         WHERE c.v < f.q25 - 1.5 * f.iqr OR c.v > f.q75 + 1.5 * f.iqr)
SELECT column_name, CAST(hit_order AS INTEGER) AS hit_order, CAST(source_row AS BIGINT) AS source_row, v AS value,
       score, CASE WHEN score >= 2 THEN 'Statistical Anomaly' ELSE 'Unusual Observation' END AS anomaly_type
FROM hits WHERE hit_order <= 10
"""

_CLINICAL_CELLS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, source_row, admission_id, {num(c, t == 'd')} AS v FROM t"
    for c, t in ADMISSIONS_COLUMNS if c in CLINICAL_MEASURES)

ADMISSIONS_ZSCORE_OUTLIERS_SQL = f"""
WITH t AS (SELECT row_number() OVER () - 1 AS source_row, * FROM admissions),
cells AS ({_CLINICAL_CELLS}),
s AS (SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd FROM cells GROUP BY column_name),
z AS (SELECT c.*, (c.v - s.mean) / s.sd AS z, s.mean, s.sd FROM cells c JOIN s USING (column_name)
      WHERE s.n >= 3 AND s.sd > 0)
SELECT column_name, CAST(source_row AS BIGINT) AS source_row, admission_id, v AS value, round(z, 2) AS z,
       round(abs(z), 2) AS score, round(mean, 4) AS mean, round(sd, 4) AS std,
       'Statistical Anomaly' AS anomaly_type
FROM z WHERE abs(z) > 3
"""

SALARY_STEP_CHANGES_SQL = """
WITH t AS (SELECT row_number() OVER () - 1 AS r, join_date, salary FROM employees),
e AS (SELECT * FROM t WHERE join_date IS NOT NULL AND salary IS NOT NULL),
p AS (SELECT join_date, salary, r, lag(join_date) OVER w AS pt, lag(salary) OVER w AS pv, lag(r) OVER w AS pr
      FROM e WINDOW w AS (ORDER BY join_date, r)),
c AS (SELECT *, round(100.0 * (salary - pv) / pv, 2) AS chg FROM p WHERE pv IS NOT NULL AND pv <> 0),
rise AS (SELECT * FROM c WHERE chg > 0 ORDER BY chg DESC, pt, pr LIMIT 1),
fall AS (SELECT * FROM c WHERE chg < 0 ORDER BY chg ASC, pt, pr LIMIT 1)
SELECT coalesce((SELECT chg FROM rise), 0.0) AS rise_pct, (SELECT pt FROM rise) AS rise_from_time,
       (SELECT join_date FROM rise) AS rise_to_time, (SELECT pv FROM rise) AS rise_from_value,
       (SELECT salary FROM rise) AS rise_to_value, coalesce((SELECT chg FROM fall), 0.0) AS fall_pct,
       (SELECT pt FROM fall) AS fall_from_time, (SELECT join_date FROM fall) AS fall_to_time,
       (SELECT pv FROM fall) AS fall_from_value, (SELECT salary FROM fall) AS fall_to_value
WHERE (SELECT count(*) FROM e) >= 3
"""

"""Chart-data jobs, including the automatic chart set of a table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablelens import config
from tablelens.functions.text import standardize
from tablelens.operators import charts as V
from tablelens.operators import clean as C
from tablelens.operators import profile as P
from tablelens.plans.common import (
    ACCOUNT_MEASURES,
    ACCOUNTS,
    ACCOUNTS_COLUMNS,
    ADMISSIONS,
    DOMAIN_OF,
    EMPLOYEES,
    LEDGER,
    SALES,
    raw,
)
from tablelens.plans.sqltext import num, std
from tablelens.sources.tables import ROW, data_columns


def sales_sample(spark: SparkSession, root: str) -> DataFrame:
    """The reproducible 5,000-row sample of the sales feed."""
    df = raw(spark, root, SALES)
    return V.sample_rows(df).select(F.col(ROW).alias("source_row"), *[P.q(c) for c in data_columns(df)])


def ledger_amount_line(spark: SparkSession, root: str) -> DataFrame:
    """Sampled points of ledger amount over posting time, by channel."""
    return V.line_series(raw(spark, root, LEDGER), "posted_at", "amount", "channel")


def units_by_category_bars(spark: SparkSession, root: str) -> DataFrame:
    """Mean units sold per category, top fifteen."""
    df = raw(spark, root, SALES).select(standardize(F.col("category")).alias("category"), "units_sold")
    return V.bar_means(df, "category", "units_sold", 15)


def units_by_region_channel_bars(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per region and channel, first 35 bars in key order."""
    df = raw(spark, root, SALES).select(standardize(F.col("region")).alias("region"),
                                        standardize(F.col("channel")).alias("channel"), "units_sold")
    return V.bar_sums(df, "region", "units_sold", "channel", 35)


def patient_age_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Thirty equal-width bins of patient age."""
    return V.histogram(raw(spark, root, ADMISSIONS), "age", 30)


def salary_box_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot figures of salary per department."""
    df = raw(spark, root, EMPLOYEES).select(standardize(F.col("department")).alias("department"), "salary")
    return V.box_stats(df, "salary", "department")


def pressure_cholesterol_scatter(spark: SparkSession, root: str) -> DataFrame:
    """Sampled systolic pressure against cholesterol, coloured by department."""
    df = raw(spark, root, ADMISSIONS).select(
        ROW, "systolic_bp", "cholesterol", standardize(F.col("department")).alias("department"))
    return V.scatter_points(df, "systolic_bp", "cholesterol", "department")


def accounts_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Correlation cells among the account summary's numeric columns."""
    return V.correlation_heatmap(raw(spark, root, ACCOUNTS), list(ACCOUNT_MEASURES))


def ledger_type_pie(spark: SparkSession, root: str) -> DataFrame:
    """The ten most common transaction types and their shares."""
    df = raw(spark, root, LEDGER).select(standardize(F.col("txn_type")).alias("txn_type"))
    return V.pie_shares(df, "txn_type")


def chart_choices(roles: list[Row], domain: str) -> list[tuple]:
    """The automatic charts that the column classes of a table allow, as rows of the chart catalogue: a trend
    line (time and measure), group bars (category and measure), a histogram of the measure, a scatter of the
    first two measures and a correlation heatmap."""
    keywords = config.domain_for(domain)
    nums, cats, times = ([r.column_name for r in roles if r.inferred_class == kind]
                         for kind in ("numerical", "categorical", "datetime"))

    def preferred(columns: list[str], words) -> str | None:
        return next((c for c in columns if any(k in config.normalise_name(c) for k in words)),
                    columns[0] if columns else None)

    metric, group = preferred(nums, keywords.metric_keywords), preferred(cats, keywords.group_keywords)
    choices = []
    if times and metric:
        choices.append(("trend_line", "line", times[0], metric, None, f"{metric} over {times[0]}"))
    if group and metric:
        choices.append(("group_bars", "bar", group, metric, None, f"mean {metric} by {group}"))
    if metric:
        choices.append(("distribution", "histogram", metric, None, None, f"distribution of {metric}"))
    if len(nums) >= 2:
        choices.append(("scatter", "scatter", nums[0], nums[1], group, f"{nums[1]} against {nums[0]}"))
    if len(nums) >= 3:
        choices.append(("heatmap", "heatmap", None, None, None, f"correlations among {min(len(nums), 8)} measures"))
    return choices


def auto_charts(df: DataFrame, domain: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The automatic charts of a cleaned table: a catalogue and the chart tables by id. A chart with nothing to
    draw is left out of both."""
    roles = P.column_roles(df, domain).collect()
    draw = {
        "trend_line": lambda x, y, group: V.line_series(df, x, y),
        "group_bars": lambda x, y, group: V.bar_means(df, x, y, 15),
        "distribution": lambda x, y, group: V.histogram(df, x, 30),
        "scatter": lambda x, y, group: V.scatter_points(df, x, y, group),
        "heatmap": lambda x, y, group: V.correlation_heatmap(
            df, [r.column_name for r in roles if r.inferred_class == "numerical"]),
    }
    charts, catalogue = {}, []
    for choice in chart_choices(roles, domain):
        try:
            charts[choice[0]] = draw[choice[0]](*choice[2:5])
        except V.ChartError:
            continue
        catalogue.append(choice)
    return df.sparkSession.createDataFrame(
        catalogue, "chart_id string, chart_type string, x string, y string, grp string, takeaway string"), charts


def sales_custom_chart(spark: SparkSession, root: str, chart_type: str = "Box Plot", x: str | None = "category",
                       y: str | None = "sales_amount", group: str | None = "channel") -> DataFrame:
    """The data table of a chart that a user configures over the cleaned sales feed."""
    chart = V.custom_chart(C.clean_table(raw(spark, root, SALES)).cleaned, chart_type, x, y, group)
    if "lower_whisker" not in chart.columns:
        return chart
    grp = F.col("grp") if "grp" in chart.columns else F.lit(None).cast("string").alias("grp")
    return chart.select("x", grp, "count", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outlier_count")


def sales_auto_charts(spark: SparkSession, root: str) -> DataFrame:
    """The automatic charts of the cleaned sales feed: every row of each chart table as JSON (``point``), beside
    the chart's entry in the catalogue."""
    catalogue, charts = auto_charts(C.clean_table(raw(spark, root, SALES)).cleaned, DOMAIN_OF[SALES])
    points = [table.select(F.lit(chart_id).alias("chart_id"), F.to_json(F.struct(*table.columns)).alias("point"))
              for chart_id, table in charts.items()]
    empty = spark.createDataFrame([], "chart_id string, point string")
    return catalogue.join(reduce(DataFrame.union, points, empty), "chart_id", "left")


# Reference SQL (DuckDB) for the jobs above whose result SQL can state.

UNITS_BY_CATEGORY_BARS_SQL = f"""
WITH g AS (SELECT {std("category")} AS x, avg(CAST(units_sold AS DOUBLE)) AS mean_y, count(units_sold) AS count_y
           FROM sales_txn GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY mean_y DESC, x ASC) AS INTEGER) AS rank, x, mean_y,
       CAST(count_y AS BIGINT) AS count_y
FROM g WHERE x IS NOT NULL AND count_y > 0 ORDER BY mean_y DESC, x ASC LIMIT 15
"""

UNITS_BY_REGION_CHANNEL_BARS_SQL = f"""
WITH t AS (SELECT {std("region")} AS x, {std("channel")} AS grp, units_sold FROM sales_txn)
SELECT x, grp, CAST(sum(coalesce(units_sold, 0)) AS BIGINT) AS sum_y
FROM t WHERE x IS NOT NULL AND grp IS NOT NULL GROUP BY x, grp ORDER BY x, grp LIMIT 35
"""

PATIENT_AGE_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(age AS DOUBLE) AS v FROM admissions WHERE age IS NOT NULL),
r AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS n FROM v),
b AS (SELECT least(CAST(floor((v - lo) / ((hi - lo) / 30)) AS INTEGER) + 1, 30) AS bin, count(*) AS c
      FROM v CROSS JOIN r WHERE hi > lo GROUP BY 1),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 31) t(i))
SELECT bins.bin, lo + (bins.bin - 1) * ((hi - lo) / 30) AS lower, lo + bins.bin * ((hi - lo) / 30) AS upper,
       CAST(coalesce(c, 0) AS BIGINT) AS count
FROM bins CROSS JOIN r LEFT JOIN b USING (bin) WHERE hi > lo
UNION ALL
SELECT 1, lo, lo, CAST(n AS BIGINT) FROM r WHERE hi = lo AND n > 0
"""

SALARY_BOX_BY_DEPARTMENT_SQL = f"""
WITH v AS (SELECT {std("department")} AS x, CAST(salary AS DOUBLE) AS v FROM employees),
q AS (SELECT x, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v WHERE x IS NOT NULL AND v IS NOT NULL GROUP BY x)
SELECT q.x, CAST(n AS BIGINT) AS count, q1, median, q3, q3 - q1 AS iqr,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       CAST(count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS BIGINT)
         AS outlier_count
FROM q JOIN v ON v.x = q.x AND v.v IS NOT NULL
GROUP BY q.x, n, q1, median, q3
"""

_ACCOUNT_NUMERIC = [(c, t) for c, t in ACCOUNTS_COLUMNS if c in ACCOUNT_MEASURES]

ACCOUNTS_HEATMAP_SQL = "\nUNION ALL\n".join(f"""
SELECT '{a}' AS row_col, '{b}' AS col_col,
       CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) < 2
              OR var_pop(x) FILTER (WHERE y IS NOT NULL) = 0
              OR var_pop(y) FILTER (WHERE x IS NOT NULL) = 0 THEN NULL
            ELSE round(greatest(-1.0, least(1.0, corr(y, x))), 4) END AS r
FROM (SELECT {num(a, ta == "d")} AS x, {num(b, tb == "d")} AS y FROM accounts)"""
    for a, ta in _ACCOUNT_NUMERIC for b, tb in _ACCOUNT_NUMERIC)

LEDGER_TYPE_PIE_SQL = f"""
WITH c AS (SELECT {std("txn_type")} AS slice, count(*) AS count FROM ledger_entries GROUP BY 1),
k AS (SELECT * FROM c WHERE slice IS NOT NULL ORDER BY count DESC, slice ASC LIMIT 10)
SELECT slice, CAST(count AS BIGINT) AS count, round(100.0 * count / sum(count) OVER (), 2) AS share_pct FROM k
"""

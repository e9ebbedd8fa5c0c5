"""Findings of many tables at once, from their cells in long form.

Uploads differ in their columns, so their cells share one frame: ``file_id``,
``domain`` (not null), ``position``, ``column_name``, ``_row``, ``target``
('number', 'timestamp' or null for text), ``value`` (text) and ``number``.
Every statistic is grouped by file, so the number of Spark jobs doesn't
grow with the number of files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens import config
from tablelens.functions.numbers import round_half_up
from tablelens.operators import findings as FND
from tablelens.operators import stats as A
from tablelens.operators.anomalies import severity_of_score
from tablelens.operators.quantiles import exact_quantiles
from tablelens.session import write_and_reread
from tablelens.sources.tables import ROW

TABLE = ["file_id", "domain"]
PLACE = [*TABLE, "position", "column_name"]


def _in_domain(rule: Callable[[config.Domain], Column]) -> Column:
    """A rule by the keywords of each row's domain; false in an unknown one."""
    return F.coalesce(*[F.when(F.col("domain") == d.name, rule(d)) for d in config.DOMAINS.values()], F.lit(False))


def _holds_any(name: Column, parts: tuple[str, ...]) -> Column:
    return F.exists(F.array(*map(F.lit, parts)), lambda part: F.contains(name, part)) if parts else F.lit(False)


def column_classes(counts: DataFrame) -> DataFrame:
    """The semantic class of every column and how well it serves as a default group or metric (0 is best),
    from value counts."""
    name = F.regexp_replace(F.lower("column_name"), "[_ -]", "")
    n, u = F.col("rows"), F.col("distinct")
    unique = (u >= F.greatest(F.lit(1), F.floor(n * 0.8))) | ((n <= 15) & (u >= n - 2))
    named_id = _holds_any(name, config.IDENTIFIER_NAME_PARTS) | _in_domain(lambda d: name.isin(*d.id_keywords))
    kind = (F.when(named_id & unique, "identifier")
            .when((u <= 2) & F.col("all_bool"), "boolean").when(F.col("target") == "number", "numerical")
            .when(F.col("target") == "timestamp", "datetime").otherwise("categorical"))
    facts = counts.groupBy(*PLACE, "target").agg(
        F.sum("count").alias("rows"), F.count("value").alias("distinct"),
        F.coalesce(F.bool_and(F.lower("value").isin(*config.BOOLEAN_TOKENS)), F.lit(True)).alias("all_bool"))
    return facts.select(
        *PLACE, "rows", "distinct", kind.alias("kind"),
        F.when(_in_domain(lambda d: _holds_any(name, d.group_keywords)), 0)
        .when(u <= config.GROUPABLE_CARDINALITY, 1).otherwise(2).alias("as_group"),
        F.when(_in_domain(lambda d: _holds_any(name, d.metric_keywords)), 0).otherwise(1).alias("as_metric"))


def column_facts(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How often each value of each column occurs, and the column's class."""
    counts = write_and_reread(cells.groupBy(*PLACE, "target", "value").count())
    return counts, write_and_reread(column_classes(counts))


def numerical_cells(cells: DataFrame, columns: DataFrame) -> DataFrame:
    """Cells of measures; numbers that serve as identifiers or switches are none."""
    return cells.join(columns.where("kind = 'numerical'").select(*PLACE), PLACE)


def cell_anomalies(cells: DataFrame) -> DataFrame:
    """The first IQR and z-score hits of every numeric column in row order."""
    numbers = cells.where(F.col("number").isNotNull()).select(*PLACE, ROW, F.col("number").alias("value"))
    quartiles = exact_quantiles(numbers, PLACE, "value", [0.25, 0.5, 0.75], ["q25", "median", "q75"], many_groups=True)
    moments = numbers.groupBy(*PLACE).agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"))
    v, iqr = F.col("value"), F.col("q75") - F.col("q25")
    outside = (iqr > 0) & ((v < F.col("q25") - config.IQR_FACTOR * iqr) | (v > F.col("q75") + config.IQR_FACTOR * iqr))
    z = F.when(F.col("std") > 0, F.abs(v - F.col("mean")) / F.col("std"))
    found = F.array(F.when(outside, F.struct(F.lit("iqr").alias("method"),
                                             round_half_up(F.abs(v - F.col("median")) / iqr, 2).alias("score"))),
                    F.when(z > config.ZSCORE_THRESHOLD, F.struct(F.lit("zscore").alias("method"),
                                                                 round_half_up(z, 2).alias("score"))))
    hits = (numbers.join(quartiles.where(F.col("n") >= 3), PLACE).join(moments, PLACE)
            .select(*PLACE, F.col(ROW).alias("source_row"), "value", F.explode(F.array_compact(found)).alias("hit"))
            .select(*PLACE, "source_row", "value", "hit.method", "hit.score"))
    limit = F.when(F.col("method") == "iqr", config.IQR_ITEM_LIMIT).otherwise(config.ZSCORE_ITEM_LIMIT)
    order = Window.partitionBy(*PLACE, "method").orderBy("source_row")
    return (hits.withColumn("hit_order", F.row_number().over(order)).where(F.col("hit_order") <= limit)
            .withColumn("severity", severity_of_score(F.col("score"))))


def cell_correlations(numbers: DataFrame) -> DataFrame:
    """Pearson r of every two numeric columns of a table, null if either is constant over their shared rows."""
    row = numbers.groupBy(*TABLE, ROW).agg(
        F.array_sort(F.collect_list(F.struct("position", "column_name", "number"))).alias("cells"))
    later = lambda a: F.transform(F.filter("cells", lambda b: b["position"] > a["position"]),
                                  lambda b: F.struct(a.alias("a"), b.alias("b")))
    pairs = row.select(*TABLE, F.explode(F.flatten(F.transform("cells", later))).alias("pair"))
    x, y = F.col("pair.a.number"), F.col("pair.b.number")
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return (pairs.groupBy(*TABLE, F.col("pair.a.position").alias("pos_a"), F.col("pair.a.column_name").alias("col_a"),
                          F.col("pair.b.position").alias("pos_b"), F.col("pair.b.column_name").alias("col_b"))
            .agg(F.when((F.min(x) < F.max(x)) & (F.min(y) < F.max(y)), round_half_up(r, 4)).alias("r")))


def quality_issues(columns: DataFrame, numbers: DataFrame, missing: DataFrame) -> DataFrame:
    """Columns with missing values, constant numeric columns, and text columns without a repeated value."""
    pct = round_half_up(F.lit(100.0) * F.col("missing") / F.col("rows"), 2)
    gaps = missing.where("missing > 0").select(
        *PLACE, F.lit("MISSING_VALUES").alias("issue_type"), pct.alias("measure"),
        F.when(pct > config.MISSING_HIGH_PCT, "High").otherwise("Medium").alias("severity"))
    constant = (numbers.groupBy(*PLACE).agg(F.min("number").alias("measure"), F.stddev_samp("number").alias("std"))
                .where(round_half_up(F.col("std"), 4) == 0)
                .select(*PLACE, F.lit("CONSTANT_COLUMN").alias("issue_type"), "measure", F.lit("Low").alias("severity")))
    unique = columns.where("kind = 'categorical' and distinct = rows and rows > 10").select(
        *PLACE, F.lit("ALL_UNIQUE_TEXT").alias("issue_type"), F.col("distinct").cast("double").alias("measure"),
        F.lit("Low").alias("severity"))
    return gaps.unionByName(constant).unionByName(unique)


def table_findings(cells: DataFrame, items: DataFrame, missing: DataFrame,
                   facts: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Ranked findings of every kind for every table. ``items`` are its anomaly items; ``missing`` counts the
    missing cells and rows of each column, and ``facts`` may pass in what ``column_facts`` gives. Identifier columns
    only count for quality issues."""
    counts, columns = facts or column_facts(cells)
    numerical = columns.where("kind = 'numerical'").select(*PLACE)
    numbers = numerical_cells(cells, columns).where(F.col("number").isNotNull())

    # Default columns of each table, then their values side by side.
    best = lambda kind, *order: F.min_by(F.struct("position", "column_name"),
                                         F.when(F.col("kind") == kind, F.struct(*order, "position")))
    chosen = (columns.groupBy(*TABLE)
              .agg(best("categorical", "as_group").alias("g"), best("numerical", "as_metric").alias("m"),
                   best("datetime").alias("t"), best("numerical").alias("first"))
              .withColumn("v", F.when(F.col("g").isNull(), F.col("first")).otherwise(F.col("m"))))
    names = chosen.select(*TABLE, *[F.col(f"{c}.column_name").alias(f"{c}_name") for c in "gmtv"])
    at = lambda c, value: F.max(F.when(F.col("position") == F.col(f"{c}_at"), value)).alias(c)
    rows = write_and_reread(
        cells.join(chosen.select(*TABLE, *[F.col(f"{c}.position").alias(f"{c}_at") for c in "gmtv"]), TABLE)
        .groupBy(*TABLE, ROW)
        .agg(at("g", F.col("value")), at("m", F.col("number")), at("t", F.col("value").try_cast("timestamp_ntz")),
             at("v", F.col("number"))))
    named = lambda frame: frame.join(names, TABLE)
    extremes = named(A.group_extremes(rows, "g", "m", TABLE))
    group, metric, time, trend = (F.col(f"{c}_name") for c in "gmtv")

    rank = F.row_number().over(Window.partitionBy(*PLACE).orderBy(F.col("count").desc(), "value"))
    shares = (counts.join(columns.where("kind in ('categorical', 'boolean')").select(*PLACE, "rows", "distinct"), PLACE)
              .withColumn("pct", round_half_up(F.lit(100.0) * F.col("count") / F.col("rows"), 2)))
    rare = (shares.where((F.col("distinct") > 2) & (F.col("count") * 100.0 / F.col("rows") < config.RARE_CATEGORY_PCT))
            .withColumn("rank", rank).where("rank <= 5"))
    column = [*TABLE, "position"]
    return FND.rank_findings([
        FND.trend_findings(named(A.trend_summary(rows, "t", "v", TABLE)), time, trend, TABLE),
        FND.spike_drop_findings(named(A.step_changes(rows, "t", "v", TABLE)), time, trend, TABLE),
        FND.outperformer_findings(extremes, group, metric, TABLE),
        FND.disparity_findings(extremes, group, metric, TABLE),
        FND.dominance_findings(shares.withColumn("rank", rank), by=TABLE),
        FND.rarity_findings(rare, by=column),
        FND.correlation_findings(cell_correlations(numbers), by=TABLE),
        FND.anomaly_findings(items.join(numerical, PLACE), by=column),
        FND.quality_findings(quality_issues(columns, numbers, missing), by=TABLE),
    ], F.col("domain"), TABLE)

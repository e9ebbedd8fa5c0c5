"""Findings: short, ranked statements derived from the statistics.

Each finding operator is a filter and projection on one small upstream
aggregate (a trend row, group extremes, category counts, correlations,
anomaly items, quality issues), giving rows of one shared schema. The
ranking step numbers them in a fixed order of kinds and scores each by
severity and by how many of its source columns match the domain's metric
and group keywords.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens import config
from tablelens.functions.numbers import round_half_up

FINDING_COLUMNS = ["finding_type", "title", "description", "severity", "source_columns",
                   "supporting_values", "confidence", "category", "evidence", "prefix", "_seq", "_sub"]

# Order in which kinds are numbered, and their id prefixes.
SEQ_TREND, SEQ_SPIKE, SEQ_DROP, SEQ_OUTPERFORM, SEQ_DISPARITY = 1, 2, 3, 4, 5
SEQ_DISTRIBUTION, SEQ_CORRELATION, SEQ_ANOMALY, SEQ_QUALITY = 6, 7, 8, 9


def _finding(df: DataFrame, *, finding_type: Column, title: Column, description: Column,
             severity: Column, source_columns: Column, supporting: Column, confidence: Column,
             category: str, evidence: Column, prefix: str, seq: int, sub: Column, keep=()) -> DataFrame:
    return df.select(*keep,
                     finding_type.alias("finding_type"), title.alias("title"),
                     description.alias("description"), severity.alias("severity"),
                     source_columns.alias("source_columns"), supporting.alias("supporting_values"),
                     confidence.cast("double").alias("confidence"), F.lit(category).alias("category"),
                     evidence.alias("evidence"), F.lit(prefix).alias("prefix"),
                     F.lit(seq).alias("_seq"), sub.cast("string").alias("_sub"))


def _name(name: str | Column) -> Column:
    """A column name as a value; frames that cover many tables hold theirs in a column."""
    return F.lit(name) if isinstance(name, str) else name


def _names(*cols: str | Column) -> Column:
    return F.array(*map(_name, cols))


def _position(order: Sequence[str] | None) -> Column:
    """Place of ``column_name`` in its table: by the given order, else from the frame's own ``position``."""
    return F.col("position") if order is None else F.array_position(F.array(*map(F.lit, order)), F.col("column_name"))


def trend_findings(trend: DataFrame, time: str | Column, metric: str | Column,
                   by: Sequence[str] = ()) -> DataFrame:
    """A temporal finding from the first-to-last trend, when it exists."""
    chg = F.col("change_pct")
    big = F.abs(chg)
    return _finding(
        trend,
        finding_type=F.when(big < config.GROUP_DIFFERENCE_PCT, "TREND").otherwise("SIGNIFICANT_CHANGE"),
        title=F.format_string("%s is %s over time (%.2f%%)", _name(metric), F.lower("direction"), chg),
        description=F.format_string(
            "%s moved from %s to %s between the first and last record by %s, a change of %.2f%%.", _name(metric),
            F.col("first_value").cast("string"), F.col("last_value").cast("string"), _name(time), chg),
        severity=F.when(big >= 30, "High").when(big >= config.SIGNIFICANT_CHANGE_PCT, "Medium").otherwise("Info"),
        source_columns=_names(time, metric),
        supporting=F.to_json(F.struct("change_pct", "direction", "first_value", "last_value", "points")),
        confidence=F.lit(0.95), category="Temporal",
        evidence=F.format_string("change_pct=%.2f", chg), prefix="TRN", seq=SEQ_TREND, sub=F.lit(0),
        keep=[*by, "change_pct"])


def spike_drop_findings(steps: DataFrame, time: str | Column, metric: str | Column,
                        by: Sequence[str] = ()) -> DataFrame:
    """A finding for the largest rise when it reaches 20% and for the
    largest fall when it reaches -20%."""
    own = [*by, *(c for c in (time, metric) if isinstance(c, Column))]
    spike = steps.where(F.col("rise_pct") >= config.SPIKE_PCT).select(
        *own, F.lit("spike").alias("kind"), F.col("rise_pct").alias("change_pct"),
        F.col("rise_from_time").alias("t0"), F.col("rise_to_time").alias("t1"),
        F.col("rise_from_value").cast("string").alias("v0"), F.col("rise_to_value").cast("string").alias("v1"))
    drop = steps.where(F.col("fall_pct") <= -config.SPIKE_PCT).select(
        *own, F.lit("drop").alias("kind"), F.col("fall_pct").alias("change_pct"),
        F.col("fall_from_time").alias("t0"), F.col("fall_to_time").alias("t1"),
        F.col("fall_from_value").cast("string").alias("v0"), F.col("fall_to_value").cast("string").alias("v1"))
    both = spike.unionByName(drop)
    is_spike = F.col("kind") == "spike"
    return _finding(
        both, finding_type=F.lit("SIGNIFICANT_CHANGE"),
        title=F.format_string("Largest %s in %s: %.2f%%", F.col("kind"), _name(metric), F.col("change_pct")),
        description=F.format_string("%s went from %s to %s between %s and %s (%.2f%%).", _name(metric),
                                    "v0", "v1", F.col("t0").cast("string"), F.col("t1").cast("string"),
                                    F.col("change_pct")),
        severity=F.when(is_spike, "Medium").otherwise("High"), source_columns=_names(time, metric),
        supporting=F.to_json(F.struct("kind", "change_pct", "v0", "v1")), confidence=F.lit(0.90),
        category="Temporal", evidence=F.format_string("change_pct=%.2f", F.col("change_pct")),
        prefix="SPK", seq=SEQ_SPIKE,
        sub=F.when(is_spike, 0).otherwise(1), keep=[*by, "kind", "change_pct"]
    ).withColumn("prefix", F.when(F.col("kind") == "spike", "SPK").otherwise("DRP")).withColumn(
        "_seq", F.when(F.col("kind") == "spike", SEQ_SPIKE).otherwise(SEQ_DROP))


def outperformer_findings(extremes: DataFrame, group: str | Column, metric: str | Column,
                          by: Sequence[str] = ()) -> DataFrame:
    """The top group when its mean beats the overall mean by 25% or more."""
    pct = round_half_up(F.lit(100.0) * (F.col("top_mean") - F.col("overall_mean")) / F.col("overall_mean"), 1)
    rows = extremes.where((F.col("top_mean") > 0) & (F.col("overall_mean") > 0)).withColumn("pct_above", pct) \
        .where(F.col("pct_above") >= config.GROUP_DIFFERENCE_PCT)
    return _finding(
        rows, finding_type=F.lit("COMPARISON"),
        title=F.format_string("%s leads on %s", F.col("top_group"), _name(metric)),
        description=F.format_string("Mean %s of %s is %.2f, %.1f%% above the overall mean of %.2f.", _name(metric),
                                    "top_group", F.col("top_mean"), F.col("pct_above"), F.col("overall_mean")),
        severity=F.when(F.col("pct_above") >= 50, "High").otherwise("Medium"),
        source_columns=_names(group, metric),
        supporting=F.to_json(F.struct("top_group", "top_mean", "overall_mean", "pct_above")),
        confidence=F.lit(0.92), category="Performance",
        evidence=F.format_string("pct_above=%.1f", F.col("pct_above")), prefix="CMP", seq=SEQ_OUTPERFORM,
        sub=F.lit(0), keep=[*by, F.col("top_group").alias("group_value"), "pct_above"])


def disparity_findings(extremes: DataFrame, group: str | Column, metric: str | Column,
                       by: Sequence[str] = ()) -> DataFrame:
    """A wide gap between the top and bottom groups (ratio of 1.5 or more)."""
    ratio = round_half_up(F.col("top_mean") / F.col("bottom_mean"), 2)
    rows = extremes.where(F.col("bottom_mean") > 0).withColumn("ratio", ratio) \
        .where(F.col("ratio") >= 1.5)
    return _finding(
        rows, finding_type=F.lit("COMPARISON"),
        title=F.format_string("Wide gap in %s across %s", _name(metric), _name(group)),
        description=F.format_string("Mean %s of %s (%.2f) is %.2f times that of %s (%.2f).", _name(metric),
                                    "top_group", F.col("top_mean"), F.col("ratio"), "bottom_group",
                                    F.col("bottom_mean")),
        severity=F.when(F.col("ratio") >= 2.5, "High").otherwise("Medium"),
        source_columns=_names(group, metric),
        supporting=F.to_json(F.struct("top_group", "top_mean", "bottom_group", "bottom_mean", "ratio")),
        confidence=F.lit(0.95), category="Performance",
        evidence=F.format_string("ratio=%.2f", F.col("ratio")), prefix="DSP", seq=SEQ_DISPARITY,
        sub=F.lit(0), keep=[*by, "top_group", "bottom_group", "ratio"])


def dominance_findings(frequencies: DataFrame, column_order: Sequence[str] | None = None,
                       by: Sequence[str] = ()) -> DataFrame:
    """Columns whose leading value holds 40% of rows or more."""
    pos = _position(column_order)
    rows = frequencies.where((F.col("rank") == 1) & (F.col("pct") >= config.DOMINANT_CATEGORY_PCT))
    return _finding(
        rows, finding_type=F.lit("DOMINANT_CATEGORY"),
        title=F.format_string("%s is dominated by one value", "column_name"),
        description=F.format_string("%s holds %.2f%% of rows in %s.",
                                    F.coalesce(F.col("value"), F.lit("NULL")), F.col("pct"), F.col("column_name")),
        severity=F.when(F.col("pct") >= 60, "Medium").otherwise("Info"),
        source_columns=F.array("column_name"),
        supporting=F.to_json(F.struct(F.col("value").alias("top_value"), "pct", "count")),
        confidence=F.lit(0.98), category="Distribution",
        evidence=F.format_string("pct=%.2f", F.col("pct")), prefix="DOM", seq=SEQ_DISTRIBUTION,
        sub=F.format_string("%05d-0", pos),
        keep=[*by, "column_name", F.col("value").alias("top_value"), "pct"])


def rarity_findings(rare: DataFrame, column_order: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Columns with rare values, naming up to three of them."""
    pos = _position(column_order)
    per_col = rare.groupBy(*by, "column_name").agg(
        F.count(F.lit(1)).cast("int").alias("rare_count"),
        F.array_join(F.slice(F.transform(F.array_sort(F.collect_list(F.struct("rank", "value"))),
                                         lambda s: F.coalesce(s["value"], F.lit("NULL"))), 1, 3), ", ")
        .alias("examples"))
    return _finding(
        per_col, finding_type=F.lit("DISTRIBUTION"),
        title=F.format_string("%s has rare categories", "column_name"),
        description=F.format_string("%d values of %s each cover under 5%% of rows, such as %s.",
                                    "rare_count", "column_name", "examples"),
        severity=F.lit("Info"), source_columns=F.array("column_name"),
        supporting=F.to_json(F.struct("rare_count", "examples")), confidence=F.lit(0.90),
        category="Distribution", evidence=F.format_string("rare_count=%d", F.col("rare_count")),
        prefix="RAR", seq=SEQ_DISTRIBUTION, sub=F.format_string("%05d-1", pos),
        keep=[*by, "column_name", "rare_count", "examples"])


def correlation_findings(matrix: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Strong (|r| >= 0.70) and moderate (>= 0.40) pairs, once per pair. Columns are in the given order, else
    in that of the frame's own ``pos_a`` and ``pos_b``."""
    if columns is None:
        pos_a, pos_b = F.col("pos_a"), F.col("pos_b")
    else:
        idx = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
        pos_a, pos_b = idx[F.col("col_a")], idx[F.col("col_b")]
    pairs = matrix.where((pos_a < pos_b) & F.col("r").isNotNull()
                         & (F.abs(F.col("r")) >= config.MODERATE_CORRELATION))
    strong = F.abs(F.col("r")) >= config.STRONG_CORRELATION
    rows = pairs.withColumn("strength", F.when(strong, "strong").otherwise("moderate")) \
        .withColumn("direction", F.when(F.col("r") > 0, "positive").otherwise("negative"))
    return _finding(
        rows, finding_type=F.lit("CORRELATION"),
        title=F.format_string("%s %s correlation between %s and %s", F.initcap("strength"), F.col("direction"),
                              "col_a", "col_b"),
        description=F.format_string("Pearson r between %s and %s is %.4f.", "col_a", "col_b", F.col("r")),
        severity=F.when(F.abs(F.col("r")) >= config.VERY_STRONG_CORRELATION, "High")
        .when(strong, "Medium").otherwise("Info"),
        source_columns=F.array("col_a", "col_b"),
        supporting=F.to_json(F.struct("col_a", "col_b", "r")),
        confidence=F.when(strong, 0.95).otherwise(0.88), category="Relationship",
        evidence=F.format_string("r=%.4f", F.col("r")), prefix="COR", seq=SEQ_CORRELATION,
        sub=F.format_string("%05d-%05d", pos_a, pos_b),
        keep=[*by, "col_a", "col_b", "r", "strength", "direction"])


def anomaly_findings(items: DataFrame, column_order: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """One risk finding per column with anomaly items, led by its
    top-scoring item (the first to reach the top score, IQR before z)."""
    method_order = F.when(F.col("method") == "iqr", 0).when(F.col("method") == "zscore", 1).otherwise(2)
    key = F.struct(F.col("score"), (-method_order).alias("m"), (-F.col("hit_order")).alias("h"))
    per_col = items.groupBy(*by, "column_name").agg(
        F.count(F.lit(1)).alias("item_count"), F.max("score").alias("top_score"),
        F.max_by(F.col("source_row"), key).alias("top_row"),
        F.max_by(F.col("value"), key).alias("top_value"))
    pos = _position(column_order)
    return _finding(
        per_col, finding_type=F.lit("ANOMALY"),
        title=F.format_string("%d unusual values in %s", "item_count", "column_name"),
        description=F.format_string("%s has %d flagged values; the most extreme is %s at row %d (score %.2f).",
                                    "column_name", "item_count", F.col("top_value").cast("string"),
                                    "top_row", F.col("top_score")),
        severity=F.when(F.col("top_score") >= 3, "High").otherwise("Medium"),
        source_columns=F.array("column_name"),
        supporting=F.to_json(F.struct("item_count", "top_score", "top_row", "top_value")),
        confidence=F.lit(0.92), category="Risk",
        evidence=F.format_string("top_score=%.2f", F.col("top_score")), prefix="ANM", seq=SEQ_ANOMALY,
        sub=F.format_string("%05d", pos), keep=[*by, "column_name", "item_count", "top_score", "top_row"])


def quality_findings(issues: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One data-quality finding per issue, in issue order."""
    return _finding(
        issues, finding_type=F.lit("DATA_QUALITY"),
        title=F.format_string("%s in %s", F.lower(F.regexp_replace("issue_type", "_", " ")), "column_name"),
        description=F.when(F.col("issue_type") == "MISSING_VALUES",
                           F.format_string("%s has %.2f%% missing values.", "column_name", F.col("measure")))
        .when(F.col("issue_type") == "CONSTANT_COLUMN",
              F.format_string("%s holds the single value %s.", "column_name", F.col("measure").cast("string")))
        .otherwise(F.format_string("Every value of %s is different.", "column_name")),
        severity=F.col("severity"), source_columns=F.array("column_name"),
        supporting=F.to_json(F.struct("issue_type", "measure")), confidence=F.lit(1.0), category="Quality",
        evidence=F.col("issue_type"), prefix="DQL", seq=SEQ_QUALITY,
        sub=F.format_string("%05d-%s", F.col("position"), F.col("issue_type")),
        keep=[*by, "issue_type", "column_name", "position"])


def keyword_points(domain: config.Domain) -> Column:
    """Priority added by source columns matching the domain's keywords."""
    def points(c: Column) -> Column:
        norm = F.regexp_replace(F.lower(c), "[_ -]", "")
        metric = F.lit(False)
        for k in domain.metric_keywords:
            metric = metric | norm.contains(k)
        group = F.lit(False)
        for k in domain.group_keywords:
            group = group | norm.contains(k)
        return F.when(metric, config.METRIC_KEYWORD_POINTS).otherwise(0) + \
            F.when(group, config.GROUP_KEYWORD_POINTS).otherwise(0)

    return F.aggregate(F.coalesce(F.col("source_columns"), F.array().cast("array<string>")),
                       F.lit(0), lambda acc, c: acc + points(c))


def rank_findings(findings: Sequence[DataFrame], domain: str | Column | None, by: Sequence[str] = ()) -> DataFrame:
    """Number every finding in kind order (``FND_<prefix>_<nnn>``) and rank
    by priority: severity points plus keyword points, ties in id order. One
    table has few findings (some per column), so a window over them is cheap.
    Findings of many tables are ranked per table: ``by`` names its key
    columns, and ``domain`` is the one of them that holds its domain."""
    if isinstance(domain, Column):
        points = F.coalesce(*[F.when(domain == d.name, keyword_points(d)) for d in config.DOMAINS.values()], F.lit(0))
    else:
        points = keyword_points(config.domain_for(domain))
    union = None
    for f in findings:
        part = f.select(*by, *FINDING_COLUMNS)
        union = part if union is None else union.unionByName(part)
    numbered = union.withColumn("_n", F.row_number().over(Window.partitionBy(*by).orderBy("_seq", "_sub")))
    sev = F.create_map(*[x for k, v in config.SEVERITY_POINTS.items() for x in (F.lit(k), F.lit(v))])
    scored = (numbered
              .withColumn("finding_id", F.format_string("FND_%s_%03d", F.col("prefix"), F.col("_n")))
              .withColumn("priority", F.coalesce(sev[F.col("severity")], F.lit(0)) + points))
    ranked = scored.withColumn("rank", F.row_number().over(
        Window.partitionBy(*by).orderBy(F.col("priority").desc(), F.col("_n").asc())).cast("int"))
    return ranked.select(*by, "rank", "finding_id", "finding_type", "title", "description", "severity",
                         "source_columns", "supporting_values", "confidence", "category", "evidence",
                         F.col("priority").cast("int").alias("priority")).orderBy(*by, "rank")

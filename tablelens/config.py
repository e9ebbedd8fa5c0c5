"""Rules and thresholds shared by every operator.

The values here decide what the library reports, so they are kept together
in one place and in plain form.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Text values that mean "missing" after trimming (case-sensitive). A single
# space trims to the empty string, so the empty string covers it.
MISSING_TOKENS: tuple[str, ...] = (
    "NA", "N/A", "na", "n/a", "NULL", "null", "None", "none", "NaN", "nan",
    "-", "--", "?", "missing", "Missing", " ", "",
)

# Tokens for raw fields that are not trimmed first: an empty field is
# missing, a lone space is a value.
FIELD_TOKENS: tuple[str, ...] = tuple(t for t in MISSING_TOKENS if t != " ")

# Extra tokens a CSV reader also treats as missing in uploaded files.
CSV_EXTRA_MISSING_TOKENS: tuple[str, ...] = ("#N/A", "<NA>")

# Whole fields of a comma-separated export that stand for a missing value.
EXPORT_MISSING_TOKENS: tuple[str, ...] = (
    "", " ", "NA", "N/A", "na", "n/a", "NULL", "null", "None", "none", "NaN", "nan", "-", "--", "?", "missing", "Missing",
    "#N/A", "#N/A N/A", "#NA", "<NA>", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Lower-cased values that make a two-valued text column boolean.
BOOLEAN_TOKENS: tuple[str, ...] = (
    "true", "false", "0", "1", "t", "f", "y", "n", "yes", "no",
)

# Name fragments (normalised names) that mark identifiers, time columns, and
# the suffixes that keep a column out of the cleaning outlier check.
IDENTIFIER_NAME_PARTS: tuple[str, ...] = (
    "id", "uuid", "code", "key", "pk", "number", "accountno",
)
TIME_NAME_PARTS: tuple[str, ...] = ("date", "time", "month", "year", "day")
OUTLIER_SKIP_SUFFIXES: tuple[str, ...] = ("id", "pk", "code", "number")

# Thresholds.
IQR_FACTOR = 1.5
ZSCORE_THRESHOLD = 3.0
STRONG_CORRELATION = 0.70
MODERATE_CORRELATION = 0.40
VERY_STRONG_CORRELATION = 0.85
SIGNIFICANT_CHANGE_PCT = 15.0
GROUP_DIFFERENCE_PCT = 25.0
DOMINANT_CATEGORY_PCT = 40.0
RARE_CATEGORY_PCT = 5.0
SPIKE_PCT = 20.0
TREND_STABLE_PCT = 2.0
CONVERSION_RATE = 0.8
DATE_NAME_PARSE_RATE = 0.75
DATE_SAMPLE_SIZE = 50
MISSING_HIGH_PCT = 20.0
MISSING_WARNING_PCT = 50.0
LOW_CARDINALITY = 10
MEDIUM_CARDINALITY = 100
GROUPABLE_CARDINALITY = 50
NUMERIC_GROUPABLE_CARDINALITY = 8
IQR_ITEM_LIMIT = 10
ZSCORE_ITEM_LIMIT = 10
FOREST_ITEM_LIMIT = 5
CHART_SAMPLE_ROWS = 5000
CHART_SEED = 42
HISTORY_PAGE_SIZE = 50

# Finding priority: base points per severity, and points added per source
# column that matches a metric keyword or a group keyword of the domain.
SEVERITY_POINTS = {"High": 100, "Medium": 50, "Low": 20, "Info": 0}
METRIC_KEYWORD_POINTS = 80
GROUP_KEYWORD_POINTS = 40


@dataclass(frozen=True)
class Domain:
    """Keyword lists of one business context (normalised substrings)."""

    name: str
    metric_keywords: tuple[str, ...] = ()
    group_keywords: tuple[str, ...] = ()
    time_keywords: tuple[str, ...] = field(default=())
    id_keywords: tuple[str, ...] = field(default=())


# The four business contexts and their keyword lists. Keywords that contain
# another keyword of the same list are left out, as they never change a
# substring match; the time and id lists keep only the exact names they add
# to the generic rules.
DOMAINS: dict[str, Domain] = {
    "Sales & Retail": Domain(
        "Sales & Retail",
        metric_keywords=("sales", "revenue", "profit", "amount", "units", "quantity", "price",
                         "discount", "margin", "cost", "rating", "order"),
        group_keywords=("category", "region", "product", "customer", "channel", "store",
                        "segment", "brand", "item", "state", "city", "country"),
        time_keywords=("quarter", "week"),
        id_keywords=("sku",),
    ),
    "Finance & Banking": Domain(
        "Finance & Banking",
        metric_keywords=("amount", "balance", "creditscore", "income", "expense", "interest",
                         "loan", "debt", "risk", "rate", "fee", "principal", "payment"),
        group_keywords=("type", "status", "branch", "category", "risklevel", "rating",
                        "segment"),
        time_keywords=("quarter",),
    ),
    "Healthcare": Domain(
        "Healthcare",
        metric_keywords=("bp", "bloodpressure", "cholesterol", "cost", "age", "bmi", "glucose",
                         "heartrate", "stayduration", "days"),
        group_keywords=("department", "diagnosis", "doctor", "hospital", "ward", "gender",
                        "discharged", "status", "district", "region", "condition"),
        id_keywords=("mrn",),
    ),
    "Human Resources (HR)": Domain(
        "Human Resources (HR)",
        metric_keywords=("salary", "performancescore", "experience", "age", "tenure", "bonus",
                         "compensation", "rating", "hours", "overtime", "leaves"),
        group_keywords=("department", "attritionrisk", "position", "role", "jobtitle", "level",
                        "location", "gender", "education", "status", "performance"),
    ),
}


def domain_for(name: str | None) -> Domain:
    """The keyword set of a business context; an unknown name has no keywords."""
    if name is None:
        return Domain("General")
    return DOMAINS.get(name, Domain(name))


def normalise_name(name: str) -> str:
    """Lower-case a column name and drop underscores, spaces and hyphens."""
    return name.lower().replace("_", "").replace(" ", "").replace("-", "")

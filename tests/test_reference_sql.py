"""Each job against the reference SQL that states its result, at sf0.01."""

from __future__ import annotations

import pytest

from tablelens.plans import charts, cleaning, findings, history, profiling, statistics

from helpers import rows_match

CASES = [
    (profiling.sales_missing_profile, profiling.SALES_MISSING_PROFILE_SQL),
    (profiling.admissions_cardinality, profiling.ADMISSIONS_CARDINALITY_SQL),
    (profiling.ledger_duplicate_count, profiling.LEDGER_DUPLICATE_COUNT_SQL),
    (profiling.admissions_numeric_profile, profiling.ADMISSIONS_NUMERIC_PROFILE_SQL),
    (profiling.business_tables_profile, profiling.BUSINESS_TABLES_PROFILE_SQL),
    (statistics.accounts_numeric_summary, statistics.ACCOUNTS_NUMERIC_SUMMARY_SQL),
    (statistics.sales_category_frequencies, statistics.SALES_CATEGORY_FREQUENCIES_SQL),
    (statistics.admissions_rare_categories, statistics.ADMISSIONS_RARE_CATEGORIES_SQL),
    (statistics.sales_amount_by_region, statistics.SALES_AMOUNT_BY_REGION_SQL),
    (statistics.salary_department_extremes, statistics.SALARY_DEPARTMENT_EXTREMES_SQL),
    (statistics.admissions_correlations, statistics.ADMISSIONS_CORRELATIONS_SQL),
    (statistics.ledger_amount_trend, statistics.LEDGER_AMOUNT_TREND_SQL),
    (statistics.sales_missing_issues, statistics.SALES_MISSING_ISSUES_SQL),
    (statistics.accounts_constant_columns, statistics.ACCOUNTS_CONSTANT_COLUMNS_SQL),
    (statistics.accounts_unique_text_columns, statistics.ACCOUNTS_UNIQUE_TEXT_SQL),
    (statistics.sales_load_quality_stream, statistics.SALES_LOAD_QUALITY_SQL),
    (cleaning.sales_numeric_conversion, cleaning.SALES_NUMERIC_CONVERSION_SQL),
    (cleaning.employee_median_fills, cleaning.EMPLOYEE_MEDIAN_FILLS_SQL),
    (cleaning.employee_mode_fills, cleaning.EMPLOYEE_MODE_FILLS_SQL),
    (charts.units_by_category_bars, charts.UNITS_BY_CATEGORY_BARS_SQL),
    (charts.units_by_region_channel_bars, charts.UNITS_BY_REGION_CHANNEL_BARS_SQL),
    (charts.patient_age_histogram, charts.PATIENT_AGE_HISTOGRAM_SQL),
    (charts.salary_box_by_department, charts.SALARY_BOX_BY_DEPARTMENT_SQL),
    (charts.accounts_heatmap, charts.ACCOUNTS_HEATMAP_SQL),
    (charts.ledger_type_pie, charts.LEDGER_TYPE_PIE_SQL),
    (history.monthly_quality_scores, history.MONTHLY_QUALITY_SCORES_SQL),
    (history.finding_type_counts, history.FINDING_TYPE_COUNTS_SQL),
    (history.user_run_activity, history.USER_RUN_ACTIVITY_SQL),
    (history.recent_runs, history.RECENT_RUNS_SQL),
    (history.streamed_history, history.STREAMED_HISTORY_SQL),
    (history.changed_findings, history.CHANGED_FINDINGS_SQL),
    (history.run_detail, history.EARLIEST_RUN_DETAIL_SQL),
    (statistics.ledger_amount_iqr_outliers, statistics.LEDGER_AMOUNT_IQR_OUTLIERS_SQL),
    (statistics.sales_iqr_outliers_capped, statistics.SALES_IQR_OUTLIERS_CAPPED_SQL),
    (statistics.admissions_zscore_outliers, statistics.ADMISSIONS_ZSCORE_OUTLIERS_SQL),
    (statistics.salary_step_changes, statistics.SALARY_STEP_CHANGES_SQL),
    (profiling.admissions_preview, profiling.ADMISSIONS_PREVIEW_SQL),
    (cleaning.ledger_deduplicated, cleaning.LEDGER_DEDUPLICATED_SQL),
]

# Findings whose SQL leaves out the free wording (title, description).
WORDED = [
    (findings.salary_outperformer_finding, findings.SALARY_OUTPERFORMER_SQL),
    (findings.salary_disparity_finding, findings.SALARY_DISPARITY_SQL),
    (findings.sales_dominance_findings, findings.SALES_DOMINANCE_SQL),
    (findings.ledger_trend_finding, findings.LEDGER_TREND_FINDING_SQL),
    (findings.salary_spike_drop_findings, findings.SALARY_SPIKE_DROP_SQL),
    (findings.admissions_rarity_findings, findings.ADMISSIONS_RARITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, duck, job, sql):
    got = job(spark, sf001)
    expected = duck.execute(sql)
    names = [d[0] for d in expected.description]
    assert got.columns == names, f"columns {got.columns} != {names}"
    ok, why = rows_match(got.collect(), expected.fetchall())
    assert ok, why


@pytest.mark.parametrize("job,sql", WORDED, ids=[c[0].__name__ for c in WORDED])
def test_finding_matches_reference_sql(spark, sf001, duck, job, sql):
    expected = duck.execute(sql)
    names = [d[0] for d in expected.description]
    got = job(spark, sf001)
    assert {"title", "description"} <= set(got.columns)
    ok, why = rows_match(got.select(*names).collect(), expected.fetchall())
    assert ok, why

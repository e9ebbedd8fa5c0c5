"""Physical plans: no Python in jobs built from Spark functions, per-column
caps planned as group limits, and scans that read only needed columns."""

from __future__ import annotations

import contextlib
import io

import pytest

from tablelens.plans import charts, profiling, statistics


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [
    profiling.sales_missing_profile, profiling.admissions_cardinality, profiling.admissions_numeric_profile,
    statistics.sales_category_frequencies, statistics.ledger_amount_iqr_outliers,
    statistics.admissions_zscore_outliers, statistics.sales_amount_by_region, charts.salary_box_by_department,
], ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text


@pytest.mark.parametrize("job", [statistics.sales_iqr_outliers_capped, statistics.sales_category_frequencies],
                         ids=lambda j: j.__name__)
def test_capped_rankings_use_group_limits(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_numeric_profile_scan_reads_only_measures(spark, sf001):
    text = plan_text(profiling.admissions_numeric_profile(spark, sf001))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas
    for line in schemas:
        assert "diagnosis" not in line and "patient_id" not in line and "age" in line

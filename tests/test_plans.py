"""Physical plans: no Python in the hot path, pruned scans, bounded broadcasts."""

from __future__ import annotations

import pytest

from salesengine.plans import jobs
from tests.conftest import data_dir

LAZY_JOBS = [
    "region_sales", "top_drugs_per_region", "monthly_growth", "rep_performance",
    "quarterly_summary", "profile_outliers", "impute_group_median", "winsorize_iqr",
    "validate_clean", "derive_targets", "apply_factors", "master_data_conformance",
    "approx_outlier_fences", "approx_active_reps_by_quarter",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_evaluation(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark):
    df = jobs.region_sales(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    schema = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert "region" in schema and "revenue" in schema
    for unused in ("drug_name", "rep_name", "target_revenue", "loaded_at"):
        assert unused not in schema


def test_windows_only_see_grouped_rows(spark):
    df = jobs.monthly_growth(spark, data_dir("sf0.001"))
    df.collect()
    plan = _plan(df)
    window_at = plan.index("Window")
    assert "HashAggregate" in plan[window_at:]

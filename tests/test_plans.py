"""Plan shape: reports stay in the JVM, joins are equi-joins, patient-sized windows are partitioned."""

from __future__ import annotations

import pytest

from carelake.plans import analytics, profiling
from tests.conftest import data_dir

REPORTS = [
    analytics.readmission_pairs, analytics.readmission_by_department, analytics.readmission_by_age_group,
    analytics.length_of_stay_by_department, analytics.frequent_patients, analytics.doctor_performance,
    analytics.doctor_rank_in_department, analytics.monthly_running_total, analytics.days_since_last_discharge,
    analytics.monthly_cohorts, analytics.readmission_by_insurer, analytics.readmission_by_lab_tier,
    analytics.abnormal_lab_tests, analytics.executive_summary, profiling.null_profile, profiling.key_insights,
    analytics.readmission_by_medication_count, analytics.readmission_by_diagnosis_severity,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# One-row summaries join one-row aggregates; a nested loop over 1 x 1 rows is fine there.
ONE_ROW = {analytics.executive_summary, profiling.key_insights}


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_no_python_and_no_nested_loops(spark, report):
    text = plan_text(report(spark, data_dir("sf0.01")))
    banned = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"]
    if report not in ONE_ROW:
        banned.append("BroadcastNestedLoopJoin")
    for bad in banned:
        assert bad not in text, f"{report.__name__} uses {bad}"


def test_pairs_join_on_patient_and_bucket(spark):
    text = plan_text(analytics.readmission_pairs(spark, data_dir("sf0.01")))
    assert "SortMergeJoin" in text or "BroadcastHashJoin" in text or "ShuffledHashJoin" in text
    assert "bucket" in text


def test_scans_read_only_needed_columns(spark):
    df = analytics.overall_readmission_rate(spark, data_dir("sf0.01"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<readmission_flag:boolean>" in text.replace("\n", " ") or "readmission_flag" in text
    assert "source_admission_id" not in text


def test_date_slice_is_pushed_to_the_scan(spark):
    from carelake.plans.dashboard import sliced_readmission_by_department

    df = sliced_readmission_by_department(spark, data_dir("sf0.01"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "admission_date" in text

"""Reports over the hand-worked seven-stay warehouse."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carelake.operators.maintenance import refresh_readmission_flags
from carelake.plans import analytics, profiling
from carelake.warehouse import Warehouse
from tests.golden import AS_OF, STAYS, D, write_golden


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden(spark, str(tmp_path_factory.mktemp("golden")))


def test_overall_rate(spark, golden):
    row = analytics.overall_readmission_rate(spark, golden).first()
    assert (row.total_admissions, row.total_readmissions, row.readmission_rate_pct) == (7, 1, Decimal("14.29"))


def test_age_bands(spark, golden):
    got = {r.age_group: (r.total_admissions, r.readmissions, r.readmission_rate_pct)
           for r in analytics.readmission_by_age_group(spark, golden, as_of=AS_OF).collect()}
    assert got == {"65+": (3, 1, Decimal("33.33")), "50-64": (2, 0, Decimal("0.00")),
                   "35-49": (1, 0, Decimal("0.00")), "Under 18": (1, 0, Decimal("0.00"))}
    order = [r.age_group for r in analytics.age_group_profile(spark, golden, as_of=AS_OF).collect()]
    assert order == ["Under 18", "35-49", "50-64", "65+"]


def test_pairs(spark, golden):
    got = [(r.first_admission_date, r.readmission_date, r.days_between)
           for r in analytics.readmission_pairs(spark, golden).collect()]
    assert got == [(D(2024, 1, 1), D(2024, 1, 31), 26), (D(2024, 1, 31), D(2024, 3, 3), 30)]


def test_monthly_running_total(spark, golden):
    got = [(r.monthly_count, r.running_total_admissions) for r in analytics.monthly_running_total(spark, golden).collect()]
    assert got == [(4, 4), (2, 6), (1, 7)]


def test_days_since_last_discharge(spark, golden):
    wh = Warehouse.at(spark, golden)
    got = analytics.days_since_last_discharge(spark, wh).collect()
    by_date = {(r.patient_id, r.admission_date): r.days_since_last_discharge for r in got}
    assert [by_date[(p, adm)] for _, p, adm, *_ in STAYS] == [
        None, 26, 30, None, -5, None, None]


def test_risk_tiers(spark, golden):
    got = {r.patient_id: (r.risk_score, r.risk_tier)
           for r in analytics.patient_risk_tiers(spark, golden, as_of=AS_OF).collect()}
    assert got == {3: (None, "High Risk"), 1: (Decimal("7.15"), "Medium-High Risk"),
                   2: (Decimal("7.00"), "Medium-Low Risk"), 4: (Decimal("1.00"), "Low Risk")}


def test_notebook_scores(spark, golden):
    got = {r.patient_id: (r.risk_score, r.risk_tier) for r in profiling.patient_risk_scores(spark, golden).collect()}
    assert got == {1: (Decimal("7.17"), "High Risk"), 2: (Decimal("4.50"), "Medium-High"),
                   3: (Decimal("1.00"), "Medium-Low"), 4: (Decimal("1.00"), "Low Risk")}


def test_cohorts(spark, golden):
    got = [(r.cohort_size, r.total_readmissions, r.avg_los, r.readmission_rate_pct)
           for r in analytics.monthly_cohorts(spark, golden).collect()]
    assert got == [(2, 1, Decimal("4.3"), Decimal("50.00")), (2, 0, Decimal("0.0"), Decimal("0.00"))]


def test_lab_tiers(spark, golden):
    got = {r.abnormal_lab_tier: r.admissions for r in analytics.readmission_by_lab_tier(spark, golden).collect()}
    # Stay 1 has 1 of 4 abnormal (Medium band), stay 2 has 1 of 2 (exactly 50: High band).
    assert got == {"Medium Abnormal (25-50%)": 1, "High Abnormal (>50%)": 1}


def test_flag_refresh(spark, golden):
    adm = Warehouse.at(spark, golden).admissions
    once = refresh_readmission_flags(adm)
    got = {r.admission_id: (r.readmission_flag, r.days_to_readmission) for r in once.collect()}
    assert got[1] == (True, 30) and got[4] == (True, 5) and got[2] == (True, 30)
    assert sorted(a for a, (flag, _) in got.items() if flag) == [1, 2, 4]
    twice = {r.admission_id: (r.readmission_flag, r.days_to_readmission) for r in refresh_readmission_flags(once).collect()}
    assert twice == got


def test_executive_summary_needs_a_flag(spark, golden, tmp_path):
    row = analytics.executive_summary(spark, golden).first()
    assert row.total_patients == 4 and row.top_readmission_diagnosis == "I10"
    wh = Warehouse.at(spark, golden)
    unflagged = wh.admissions.withColumn("readmission_flag", F.lit(False))
    path = str(tmp_path / "admissions.parquet")
    unflagged.write.parquet(path)
    assert analytics.executive_summary(spark, wh.with_locations("admissions", (path,))).count() == 0


def test_approximate_insurer_counts(spark):
    from tests.conftest import data_dir

    folder = data_dir("sf0.1")
    exact = {r.insurance_provider: r.total_patients for r in analytics.readmission_by_insurer(spark, folder).collect()}
    approx = analytics.approx_readmission_by_insurer(spark, folder).collect()
    assert {r.insurance_provider for r in approx} == set(exact)
    for r in approx:
        assert abs(r.total_patients - exact[r.insurance_provider]) <= 0.02 * exact[r.insurance_provider]
    small = {r.insurance_provider: r.total_patients for r in analytics.approx_readmission_by_insurer(spark, folder).collect()}
    assert small == exact


def _with_children(spark, folder):
    """The seven-stay warehouse plus made-up diagnosis and medication rows."""
    from carelake.schemas import WAREHOUSE_SCHEMAS
    from tests.golden import T

    write_golden(spark, folder)
    meds = [(1, 1, "Aspirin"), (2, 1, "Aspirin"), (3, 1, "Heparin"), (4, 2, "Aspirin"), (5, 2, None),
            (6, 3, None), (7, 4, "A"), (8, 4, "B"), (9, 4, "C"), (10, 4, "D"), (11, 9, "X")]
    diags = [(1, 1, "Mild"), (2, 1, "Severe"), (3, 2, "severe"), (4, 2, None), (5, 3, "Critical"),
             (6, 4, "Moderate"), (7, 4, "Moderate")]
    rows = {
        "medications": [(m, a, name, "1 mg", "daily", D(2024, 1, 1), None, None, T) for m, a, name in meds],
        "diagnoses": [(d, a, f"I{d:02d}", "made up", "Primary", D(2024, 1, 1), sev, T) for d, a, sev in diags],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, WAREHOUSE_SCHEMAS[name]).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder


def test_medication_bands_and_worst_severity(spark, tmp_path):
    folder = _with_children(spark, str(tmp_path))
    meds = [tuple(r) for r in analytics.readmission_by_medication_count(spark, folder).collect()]
    # Stay 1 has two distinct names, stay 2 one (a null name is not counted), stay 3 only a null name,
    # stay 4 four names; stays 5-7 have no rows and the row for stay 9 matches no stay.
    assert meds == [
        ("None", 4, 0, Decimal("0.00"), Decimal("0.5")),
        ("1", 1, 1, Decimal("100.00"), Decimal("2.0")),
        ("2", 1, 0, Decimal("0.00"), Decimal("4.0")),
        ("4 or more", 1, 0, Decimal("0.00"), Decimal("10.0")),
    ]
    worst = [tuple(r) for r in analytics.readmission_by_diagnosis_severity(spark, folder).collect()]
    # Stay 2 carries only an unknown word and a null, so it is unrecorded with stays 5-7.
    assert worst == [
        ("Critical", 1, 1, 0, Decimal("0.00"), Decimal("1.0")),
        ("Severe", 1, 2, 0, Decimal("0.00"), Decimal("4.0")),
        ("Moderate", 1, 2, 0, Decimal("0.00"), Decimal("10.0")),
        ("Unrecorded", 4, 2, 1, Decimal("25.00"), Decimal("1.0")),
    ]

"""Readmission-free curves, admission forecasts and research copies."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from carelake.plans.care import readmission_free_curve
from carelake.plans.prediction import forecast_admissions
from carelake.plans.research import release_research_data
from carelake.warehouse import as_warehouse
from tests.conftest import data_dir

D = dt.date


def test_curve_equals_a_plain_estimate(spark):
    as_of = D(2025, 3, 1)
    stays = [r for r in as_warehouse(spark, data_dir("odd")).admissions.collect() if r.admission_date <= as_of]
    days = defaultdict(set)
    for r in stays:
        days[r.patient_id].add(r.admission_date)
    followed = defaultdict(list)
    for r in stays:
        if r.discharge_date and r.admission_date <= r.discharge_date <= as_of and r.discharge_disposition != "Expired":
            back = min((d for d in days[r.patient_id] if d > r.admission_date and d >= r.discharge_date), default=None)
            followed[r.department_id].append((((back or as_of) - r.discharge_date).days, back is not None))
    want = {}
    for department, rows in followed.items():
        share, variance = 1.0, 0.0
        for day in sorted({d for d, back in rows if back}):
            at_risk, returned = sum(d >= day for d, _ in rows), sum(d == day and back for d, back in rows)
            share *= 1 - returned / at_risk
            variance += returned / (at_risk * (at_risk - returned)) if at_risk > returned else 0
            want[department, day] = (at_risk, returned, pytest.approx(share), pytest.approx(share * variance**0.5) if share else None)
    got = {(r.department_id, r.day): tuple(r[2:]) for r in readmission_free_curve(spark, data_dir("odd"), as_of).collect()}
    assert got == want and len(want) > 50


def test_forecast_beats_or_meets_the_yearly_mean(spark):
    as_of, days = D(2024, 12, 31), 30
    rows = forecast_admissions(spark, data_dir("sf0.1"), as_of, days).collect()
    wh = as_warehouse(spark, data_dir("sf0.1"))
    assert len(rows) == wh.departments.count() * days
    counts = defaultdict(int)
    for r in wh.admissions.select("department_id", "admission_date").collect():
        counts[r.department_id, r.admission_date] += 1
    mean = lambda d: sum(counts[d, as_of - dt.timedelta(days=k)] for k in range(365)) / 365
    means = {r.department_id: mean(r.department_id) for r in rows}
    error = sum((r.expected_admissions - r.actual_admissions) ** 2 for r in rows)
    assert error**0.5 <= 1.05 * sum((means[r.department_id] - r.actual_admissions) ** 2 for r in rows) ** 0.5
    assert sum(r.lower <= r.actual_admissions <= r.upper for r in rows) >= 0.7 * len(rows)
    assert all(0 <= r.lower <= r.expected_admissions <= r.upper and r.actual_admissions == counts[r.department_id, r.forecast_date] for r in rows)


def test_research_copy_names_nobody(spark, scratch):
    wh = as_warehouse(spark, data_dir("odd"))
    stays = release_research_data(spark, wh, scratch, min_patients=4).collect()
    patients = {p.patient_id: p for p in wh.patients.collect()}
    source = [r for r in wh.admissions.collect() if r.patient_id in patients]
    patients_with = defaultdict(set)
    for r in source:
        patients_with[r.primary_diagnosis_code].add(r.patient_id)
    first = {}
    for r in source:
        first[r.patient_id] = min(first.get(r.patient_id, r.admission_date), r.admission_date)

    def row(r):
        p = patients[r.patient_id]
        born, day = p.date_of_birth, r.admission_date
        age = None if born > day else min(90, day.year - born.year - ((day.month, day.day) < (born.month, born.day)))
        return (p.gender, age, (day - first[r.patient_id]).days, (r.discharge_date - day).days if r.discharge_date else None, r.department_id, r.admission_type,
                r.discharge_disposition, r.primary_diagnosis_code if len(patients_with[r.primary_diagnosis_code]) >= 4 else None, r.readmission_flag)

    assert sorted(map(str, (tuple(r)[2:] for r in stays))) == sorted(str(row(r)) for r in source)
    assert len({r.research_stay_id for r in stays}) == len({r.admission_id for r in source})
    assert len({r.research_id for r in stays}) == len({r.patient_id for r in source})
    # 32 digits: 128 random-looking bits, which hardly compress, on every row of every table.
    assert {len(i) for r in stays for i in (r.research_id, r.research_stay_id)} == {32}
    known = {r.research_stay_id: r.research_id for r in stays}
    for name in ("diagnoses", "medications", "lab_results"):
        copy = spark.read.parquet(f"{scratch}/{name}")
        assert copy.count() == wh.table(name).join(wh.admissions.select("admission_id", "patient_id").join(wh.patients.select("patient_id"), "patient_id"), "admission_id").count()
        assert {known[r.research_stay_id] == r.research_id for r in copy.select("research_id", "research_stay_id").distinct().collect()} <= {True}
        assert not {t for _, t in copy.dtypes} & {"date", "timestamp", "timestamp_ntz"} and not [c for c in copy.columns if c.endswith("_id") and "research" not in c]
    again = release_research_data(spark, wh, scratch + "/again")
    assert not {r.research_id for r in stays} & {r.research_id for r in again.collect()}

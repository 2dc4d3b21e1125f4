"""Ward and follow-up reports against reference SQL, and merging of repeated patients."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelake.operators.maintenance import merge_duplicate_patients
from carelake.plans import care
from carelake.plans.care_sql import CARE_SQL
from carelake.warehouse import Warehouse
from tests.compare import duckdb_over, same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("report", list(CARE_SQL))
def test_reports_match_reference_sql(spark, scale, report):
    folder = data_dir(scale)
    con = duckdb_over(folder, ["admissions", "departments", "lab_results"])
    ok, why = same_rows(getattr(care, report)(spark, folder).collect(), con.execute(CARE_SQL[report]).fetchall())
    assert ok, why


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repeated_patients_are_merged_once(spark, scratch, scale):
    wh = Warehouse.at(spark, data_dir(scale))
    merged, report = merge_duplicate_patients(wh, scratch)
    groups: dict[tuple, list[int]] = {}
    for p in wh.patients.collect():
        groups.setdefault((p.first_name, p.last_name, p.date_of_birth), []).append(p.patient_id)
    kept = {i: min(ids) for ids in groups.values() for i in ids}
    stays = {a.admission_id: a.patient_id for a in wh.admissions.collect()}
    want = {(i, k, sum(p == i for p in stays.values())) for i, k in kept.items() if i != k}
    assert {tuple(r) for r in report.collect()} == want and want
    assert {p.patient_id for p in merged.patients.collect()} == set(kept.values())
    assert {a.admission_id: a.patient_id for a in merged.admissions.collect()} == {a: kept.get(p, p) for a, p in stays.items()}
    assert merged.admissions.drop("patient_id").exceptAll(wh.admissions.drop("patient_id")).count() == 0
    assert merge_duplicate_patients(merged, scratch)[1].agg(F.count(F.lit(1))).first()[0] == 0

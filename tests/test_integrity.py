"""Declared-rule checks, cascades and truncation over small made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from carelake.operators import integrity
from carelake.schemas import WAREHOUSE_SCHEMAS
from carelake.warehouse import Warehouse

D = dt.date
T = dt.datetime(2024, 1, 1)


def _stay(i, patient=1, doctor=10, dept=1, adm=D(2024, 1, 1), dis=None, kind="Elective", disp=None, code="I10",
          flag=False, days=None):
    return (i, f"A{i}", patient, doctor, dept, adm, dis, kind, disp, code, flag, days, T)


def write_tables(spark, folder, **tables):
    empty = {name: [] for name in WAREHOUSE_SCHEMAS}
    empty.update(tables)
    for name, rows in empty.items():
        spark.createDataFrame(rows, WAREHOUSE_SCHEMAS[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return Warehouse.at(spark, folder)


def test_admission_rules(spark, scratch):
    wh = write_tables(spark, scratch, admissions=[
        _stay(1),
        _stay(2, patient=None, kind="Walk-in"),
        _stay(3, disp="Home", code="I10.12345678"),
        _stay(4, adm=D(2024, 1, 5), dis=D(2024, 1, 4), flag=True, days=-1),
        _stay(5, flag=True),
        _stay(6, days=3),
        _stay(7, disp="Unknown"),
        _stay(8, flag=None),
    ])
    got = sorted(tuple(r) for r in integrity.check_admission_rules(wh.admissions).collect())
    assert got == [
        (2, "admission_type"), (2, "not_null"),
        (3, "code_length"),
        (4, "discharge_before_admission"), (4, "negative_days"),
        (5, "flag_days_mismatch"),
        (6, "flag_days_mismatch"),
        (7, "discharge_disposition"),
        (8, "not_null"),
    ]


def test_unique_and_foreign_keys(spark, scratch):
    wh = write_tables(
        spark, scratch,
        departments=[(1, "ICU", "ICU", 2, 20, T)],
        doctors=[(10, "D10", "A", "B", "Intensivist", 1, 3, "same@example.test", None, True, T),
                 (11, "D11", "C", "D", "Intensivist", 9, 3, "same@example.test", None, True, T)],
        patients=[(1, "P1", "A", "B", D(1990, 1, 1), "F", None, None, None, None, None, None, None, None, None, T, T)],
        admissions=[_stay(1), _stay(2, patient=5), _stay(2, doctor=12)],
        diagnoses=[(1, 1, "I10", "Hypertension", "Primary", D(2024, 1, 1), None, T),
                   (2, 1, "I10", "Hypertension", "Secondary", D(2024, 1, 1), None, T)],
        lab_results=[(1, 1, "Hb", D(2024, 1, 2), None, None, None, None, False, T),
                     (2, 77, "Hb", D(2024, 1, 2), None, None, None, None, False, T)],
        medications=[(1, 1, "Aspirin", "1 tab", "daily", D(2024, 1, 1), None, None, T),
                     (2, 1, "Aspirin", "1 tab", "daily", D(2024, 1, 1), None, 99, T)],
    )
    dups = sorted(tuple(r) for r in integrity.check_unique_keys(wh).collect())
    assert dups == [
        ("admissions", "admission_id", "2", 2),
        ("diagnoses", "admission_id,icd10_code", "1|I10", 2),
        ("doctors", "email", "same@example.test", 2),
    ]
    orphans = sorted(tuple(r) for r in integrity.check_foreign_keys(wh).collect())
    assert orphans == [
        ("admissions", 2, "doctor_id", 12),
        ("admissions", 2, "patient_id", 5),
        ("doctors", 11, "department_id", 9),
        ("lab_results", 2, "admission_id", 77),
        ("medications", 2, "prescribed_by", 99),
    ]


def test_delete_cascade_and_truncate(spark, scratch):
    wh = write_tables(
        spark, scratch + "/base",
        departments=[(1, "ICU", "ICU", 2, 20, T)],
        admissions=[_stay(1, adm=D(2021, 5, 1)), _stay(2, adm=D(2023, 1, 1))],
        diagnoses=[(1, 1, "I10", "x", "Primary", D(2021, 5, 1), None, T), (2, 2, "I10", "x", "Primary", D(2023, 1, 1), None, T)],
        lab_results=[(1, 1, "Hb", D(2021, 5, 2), None, None, None, None, False, T),
                     (2, 3, "Hb", D(2021, 5, 2), None, None, None, None, False, T)],
        etl_run_log=[(1, T, "FULL", None, 1, 1, 1, 0, "SUCCESS", None, None)],
    )
    after, summary = integrity.delete_admissions_before(wh, "2022-01-01", scratch + "/out")
    got = {r.table_name: (r.rows_deleted, r.rows_remaining) for r in summary.collect()}
    # The lab row pointing at no stay (3) is left alone.
    assert got == {"admissions": (1, 1), "diagnoses": (1, 1), "medications": (0, 0), "lab_results": (1, 1)}
    assert wh.admissions.count() == 2
    emptied, counts = integrity.truncate_patients(after, scratch + "/out2")
    rows = {r.table_name: r.rows_after for r in counts.collect()}
    assert rows["admissions"] == 0 and rows["lab_results"] == 0 and rows["departments"] == 1 and rows["etl_run_log"] == 1


def test_foreign_keys_hold_only_parent_keys(spark, scratch):
    found = integrity.check_foreign_keys(write_tables(spark, scratch, admissions=[_stay(1), _stay(2, patient=None)]))
    plan = found._jdf.queryExecution().sparkPlan().toString()
    # Patients and stays as parents: their keys are dealt to tasks, and child rows are never sorted.
    assert plan.count("ShuffledHashJoin") == 4 and "SortMergeJoin" not in plan
    assert sorted((r.fk_column, r.missing_value) for r in found.collect()) == [
        ("department_id", 1), ("department_id", 1), ("doctor_id", 10), ("doctor_id", 10), ("patient_id", 1)]


def test_row_constraints_cover_all_tables(spark, scratch):
    wh = write_tables(
        spark, scratch,
        patients=[(1, "P1", "A", "B", D(1850, 1, 1), "X", "ab+", None, None, None, None, None, None, None, None, T, T)],
        lab_results=[(1, 1, "Hb", D(2024, 1, 2), None, None, Decimal("10"),
                      Decimal("5"), False, T)],
    )
    got = sorted((r.table_name, r.row_id, r.rule) for r in integrity.check_row_constraints(wh, as_of=D(2025, 1, 1)).collect())
    assert ("patients", 1, "gender") in got and ("patients", 1, "blood_type") in got
    assert ("patients", 1, "date_of_birth") in got and ("lab_results", 1, "reference_range") in got


def test_delete_rules(spark, scratch):
    wh = write_tables(
        spark, scratch + "/base",
        departments=[(1, "ICU", "ICU", 2, 20, T)],
        doctors=[(10, "D10", "A", "B", "Intensivist", 1, 3, "a@example.test", None, True, T),
                 (11, "D11", "C", "D", "Intensivist", 1, 3, "c@example.test", None, True, T)],
        patients=[(1, "P1", "A", "B", D(1990, 1, 1), "F", None, None, None, None, None, None, None, None, None, T, T),
                  (2, "P2", "C", "D", D(1991, 1, 1), "M", None, None, None, None, None, None, None, None, None, T, T)],
        admissions=[_stay(1, patient=1, doctor=10)],
        medications=[(1, 1, "Aspirin", "1 tab", "daily", D(2024, 1, 1), None, 11, T)],
    )
    with pytest.raises(integrity.DeleteRefused):
        integrity.delete_rows(wh, "patients", spark.createDataFrame([(1,)], "k long"), scratch + "/a")
    after, summary = integrity.delete_rows(wh, "patients", spark.createDataFrame([(2,)], "k long"), scratch + "/b")
    assert after.patients.count() == 1
    after, _ = integrity.delete_rows(wh, "doctors", spark.createDataFrame([(11,)], "k long"), scratch + "/c")
    assert after.doctors.count() == 1
    assert [r.prescribed_by for r in after.medications.collect()] == [None]


def test_delete_rewrites_only_files_with_such_rows(spark, scratch):
    wh = write_tables(spark, scratch + "/base", admissions=[], lab_results=[])
    parts = []
    for k in range(4):
        # A blank in the folder's name must not hide its files.
        parts.append(f"{scratch}/part {k}")
        one = write_tables(spark, f"{scratch}/{k}", admissions=[_stay(10 * k + i, adm=D(2021 + k, 5, 1)) for i in range(1, 4)])
        one.admissions.coalesce(1).write.parquet(parts[-1])
    wh = wh.with_locations("admissions", parts)
    after, summary = integrity.delete_rows(wh, "admissions", spark.createDataFrame([(21,), (99,)], "k long"), scratch + "/out")
    assert sorted(r.admission_id for r in after.admissions.collect()) == [1, 2, 3, 11, 12, 13, 22, 23, 31, 32, 33]
    assert {r.table_name: (r.rows_deleted, r.rows_remaining) for r in summary.collect()}["admissions"] == (1, 11)
    assert len(set(after.admissions.inputFiles()) - set(wh.admissions.inputFiles())) == 1

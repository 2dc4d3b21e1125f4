"""A seven-stay warehouse whose report results are worked out by hand.

All names and ids are made up for the tests.  Patients 1-4 were born on
1959-07-01, 1959-07-02, 2006-07-02 and 1989-07-01, so on 2024-07-01 they
are 65, 64, 17 and 35.
"""

from __future__ import annotations

import datetime as dt

from carelake.schemas import WAREHOUSE_SCHEMAS

D = dt.date
T = dt.datetime(2024, 1, 1, 0, 0, 0)
AS_OF = D(2024, 7, 1)

STAYS = [
    # admission_id, patient_id, admission, discharge, flag, days
    (1, 1, D(2024, 1, 1), D(2024, 1, 5), False, None),
    (2, 1, D(2024, 1, 31), D(2024, 2, 2), True, 30),
    (3, 1, D(2024, 3, 3), D(2024, 3, 4), False, None),
    (4, 2, D(2024, 1, 10), D(2024, 1, 20), False, None),
    (5, 2, D(2024, 1, 15), None, False, None),
    (6, 3, D(2024, 2, 1), None, False, None),
    (7, 4, D(2024, 2, 10), D(2024, 2, 10), False, None),
]


def write_golden(spark, folder: str) -> str:
    births = {1: D(1959, 7, 1), 2: D(1959, 7, 2), 3: D(2006, 7, 2), 4: D(1989, 7, 1)}
    rows = {
        "departments": [(1, "ICU", "ICU", 2, 20, T), (2, "Emergency", "Emergency", 1, 50, T)],
        "doctors": [(10, "D10", "Ada", "One", "Intensivist", 1, 5, "ada@example.test", None, True, T)],
        "patients": [
            (p, f"P{p}", f"First{p}", f"Last{p}", births[p], "F", None, None, None, None, None, None, None,
             "Insurer A" if p < 3 else "", None, T, T)
            for p in births
        ],
        "admissions": [
            (a, f"A{a}", p, 10, 1 if a % 2 else 2, adm, dis, "Emergency", None, "I10", flag, days, T)
            for a, p, adm, dis, flag, days in STAYS
        ],
        "lab_results": [
            (1, 1, "Hemoglobin", D(2024, 1, 2), None, None, None, None, True, T),
            (2, 1, "Hemoglobin", D(2024, 1, 3), None, None, None, None, False, T),
            (3, 1, "Hemoglobin", D(2024, 1, 4), None, None, None, None, False, T),
            (4, 1, "Hemoglobin", D(2024, 1, 4), None, None, None, None, False, T),
            (5, 2, "Hemoglobin", D(2024, 2, 1), None, None, None, None, True, T),
            (6, 2, "Hemoglobin", D(2024, 2, 1), None, None, None, None, False, T),
        ],
        "diagnoses": [],
        "medications": [],
        "etl_run_log": [],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, WAREHOUSE_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder

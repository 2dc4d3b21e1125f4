"""Reference SQL (DuckDB dialect) for the admissions rules, duplicate keys and orphaned foreign keys."""

from __future__ import annotations

CHECK_ADMISSION_RULES_SQL = """
SELECT admission_id, 'not_null' AS rule FROM admissions
 WHERE patient_id IS NULL OR doctor_id IS NULL OR department_id IS NULL OR admission_date IS NULL
    OR admission_type IS NULL OR primary_diagnosis_code IS NULL OR readmission_flag IS NULL
UNION ALL SELECT admission_id, 'admission_type' FROM admissions
 WHERE admission_type NOT IN ('Emergency', 'Elective', 'Urgent', 'Newborn')
UNION ALL SELECT admission_id, 'discharge_disposition' FROM admissions
 WHERE discharge_disposition NOT IN ('Home', 'Transfer', 'AMA', 'Expired', 'Rehab', 'SNF')
UNION ALL SELECT admission_id, 'code_length' FROM admissions WHERE length(primary_diagnosis_code) > 10
UNION ALL SELECT admission_id, 'discharge_before_admission' FROM admissions WHERE discharge_date < admission_date
UNION ALL SELECT admission_id, 'negative_days' FROM admissions WHERE days_to_readmission < 0
UNION ALL SELECT admission_id, 'flag_days_mismatch' FROM admissions
 WHERE (readmission_flag AND days_to_readmission IS NULL) OR (NOT readmission_flag AND days_to_readmission IS NOT NULL)
"""


def _dup(table: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{key}' AS key_name, CAST({key} AS VARCHAR) AS key_value, "
        f"count(*) AS occurrences FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"
    )


CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL ".join(
    [_dup(t, k) for t, k in [
        ("departments", "department_id"), ("doctors", "doctor_id"), ("patients", "patient_id"),
        ("admissions", "admission_id"), ("lab_results", "lab_result_id"), ("diagnoses", "diagnosis_id"),
        ("medications", "medication_id"), ("etl_run_log", "log_id"), ("doctors", "email"),
        ("departments", "department_name"),
    ]]
    + ["SELECT 'diagnoses', 'admission_id,icd10_code', CAST(admission_id AS VARCHAR) || '|' || icd10_code, count(*) "
       "FROM diagnoses WHERE admission_id IS NOT NULL AND icd10_code IS NOT NULL "
       "GROUP BY admission_id, icd10_code HAVING count(*) > 1"]
)


def _orphans(child: str, child_key: str, fk: str, parent: str, parent_key: str) -> str:
    return (
        f"SELECT '{child}' AS child_table, c.{child_key} AS child_id, '{fk}' AS fk_column, c.{fk} AS missing_value "
        f"FROM {child} c WHERE c.{fk} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {parent} p WHERE p.{parent_key} = c.{fk})"
    )


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL ".join(_orphans(*r) for r in [
    ("doctors", "doctor_id", "department_id", "departments", "department_id"),
    ("admissions", "admission_id", "patient_id", "patients", "patient_id"),
    ("admissions", "admission_id", "doctor_id", "doctors", "doctor_id"),
    ("admissions", "admission_id", "department_id", "departments", "department_id"),
    ("diagnoses", "diagnosis_id", "admission_id", "admissions", "admission_id"),
    ("medications", "medication_id", "admission_id", "admissions", "admission_id"),
    ("lab_results", "lab_result_id", "admission_id", "admissions", "admission_id"),
    ("medications", "medication_id", "prescribed_by", "doctors", "doctor_id"),
])

INTEGRITY_SQL: dict[str, str] = {
    "check_admission_rules": CHECK_ADMISSION_RULES_SQL,
    "check_unique_keys": CHECK_UNIQUE_KEYS_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
}

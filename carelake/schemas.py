"""Warehouse and extract schemas, domains and reference lists.

Everything here is data: column types, allowed values and the fixed seed
rows.  Operators read these definitions instead of repeating literals.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    IntegerType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "departments": _struct(
        ("department_id", LongType()),
        ("department_name", StringType()),
        ("department_type", StringType()),
        ("floor_number", ShortType()),
        ("total_beds", ShortType()),
        ("created_at", TimestampNTZType()),
    ),
    "doctors": _struct(
        ("doctor_id", LongType()),
        ("source_doctor_id", StringType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("specialization", StringType()),
        ("department_id", LongType()),
        ("years_experience", ShortType()),
        ("email", StringType()),
        ("phone", StringType()),
        ("is_active", BooleanType()),
        ("created_at", TimestampNTZType()),
    ),
    "patients": _struct(
        ("patient_id", LongType()),
        ("source_patient_id", StringType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("date_of_birth", DateType()),
        ("gender", StringType()),
        ("blood_type", StringType()),
        ("phone", StringType()),
        ("email", StringType()),
        ("address", StringType()),
        ("city", StringType()),
        ("state", StringType()),
        ("zip_code", StringType()),
        ("insurance_provider", StringType()),
        ("insurance_id", StringType()),
        ("created_at", TimestampNTZType()),
        ("updated_at", TimestampNTZType()),
    ),
    "admissions": _struct(
        ("admission_id", LongType()),
        ("source_admission_id", StringType()),
        ("patient_id", LongType()),
        ("doctor_id", LongType()),
        ("department_id", LongType()),
        ("admission_date", DateType()),
        ("discharge_date", DateType()),
        ("admission_type", StringType()),
        ("discharge_disposition", StringType()),
        ("primary_diagnosis_code", StringType()),
        ("readmission_flag", BooleanType()),
        ("days_to_readmission", IntegerType()),
        ("created_at", TimestampNTZType()),
    ),
    "lab_results": _struct(
        ("lab_result_id", LongType()),
        ("admission_id", LongType()),
        ("test_name", StringType()),
        ("test_date", DateType()),
        ("result_value", DecimalType(10, 3)),
        ("result_unit", StringType()),
        ("reference_min", DecimalType(10, 3)),
        ("reference_max", DecimalType(10, 3)),
        ("is_abnormal", BooleanType()),
        ("created_at", TimestampNTZType()),
    ),
    "diagnoses": _struct(
        ("diagnosis_id", LongType()),
        ("admission_id", LongType()),
        ("icd10_code", StringType()),
        ("icd10_description", StringType()),
        ("diagnosis_type", StringType()),
        ("diagnosis_date", DateType()),
        ("severity", StringType()),
        ("created_at", TimestampNTZType()),
    ),
    "medications": _struct(
        ("medication_id", LongType()),
        ("admission_id", LongType()),
        ("medication_name", StringType()),
        ("dosage", StringType()),
        ("frequency", StringType()),
        ("start_date", DateType()),
        ("end_date", DateType()),
        ("prescribed_by", LongType()),
        ("created_at", TimestampNTZType()),
    ),
    "etl_run_log": _struct(
        ("log_id", LongType()),
        ("run_timestamp", TimestampNTZType()),
        ("pipeline_stage", StringType()),
        ("source_file", StringType()),
        ("rows_extracted", LongType()),
        ("rows_transformed", LongType()),
        ("rows_loaded", LongType()),
        ("rows_rejected", LongType()),
        ("status", StringType()),
        ("error_message", StringType()),
        ("duration_seconds", DecimalType(8, 2)),
    ),
}

# Primary key (first column) of every warehouse table.
PRIMARY_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in WAREHOUSE_SCHEMAS.items()}

# Raw extracts: every column is text, plus the delivery order column.
RAW_COLUMNS: dict[str, list[str]] = {
    "patients": [
        "patient_id", "first_name", "last_name", "date_of_birth", "gender", "blood_type", "phone", "email",
        "address", "city", "state", "zip_code", "insurance_provider", "insurance_id",
    ],
    "admissions": [
        "admission_id", "patient_id", "doctor_id", "department", "admission_date", "discharge_date",
        "admission_type", "discharge_disposition", "primary_diagnosis_code", "readmission_flag",
        "days_to_readmission",
    ],
    "lab_results": [
        "admission_id", "test_name", "test_date", "result_value", "result_unit", "reference_range",
    ],
}

RAW_TABLES: dict[str, str] = {
    "patients": "patients_raw",
    "admissions": "admissions_raw",
    "lab_results": "lab_results_raw",
}


def raw_schema(source: str) -> StructType:
    """Declared text schema of one raw extract (after column-name normalisation)."""
    return StructType(
        [StructField("extract_seq", LongType(), False)]
        + [StructField(c, StringType(), True) for c in RAW_COLUMNS[source]]
    )


# The nine hospital departments: id, name (type equals name), floor, beds, and
# the specialization of doctors who work there.
DEPARTMENT_SEED: list[tuple[int, str, int, int, str]] = [
    (1, "ICU", 2, 20, "Intensivist"),
    (2, "Emergency", 1, 50, "Emergency Physician"),
    (3, "General", 3, 40, "General Practitioner"),
    (4, "Surgical", 4, 30, "Surgeon"),
    (5, "Cardiology", 5, 25, "Cardiologist"),
    (6, "Neurology", 6, 20, "Neurologist"),
    (7, "Oncology", 7, 15, "Oncologist"),
    (8, "Pediatrics", 8, 30, "Pediatrician"),
    (9, "Orthopedics", 9, 25, "Orthopedic Surgeon"),
]

DEPARTMENT_NAMES: list[str] = [row[1] for row in DEPARTMENT_SEED]

# Allowed values of the warehouse's enumerated columns.
GENDERS = ["M", "F", "O"]
BLOOD_TYPES = ["A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-"]
ADMISSION_TYPES = ["Emergency", "Elective", "Urgent", "Newborn"]
DISCHARGE_DISPOSITIONS = ["Home", "Transfer", "AMA", "Expired", "Rehab", "SNF"]
DIAGNOSIS_TYPES = ["Primary", "Secondary", "Comorbidity"]
SEVERITIES = ["Mild", "Moderate", "Severe", "Critical"]
PIPELINE_STAGES = ["EXTRACT", "TRANSFORM", "LOAD", "FULL"]
RUN_STATUSES = ["SUCCESS", "FAILED", "PARTIAL"]

# Spelling variants accepted for gender, lower-cased, and the code each maps to.
GENDER_SPELLINGS: dict[str, str] = {
    "m": "M", "male": "M", "man": "M",
    "f": "F", "female": "F", "woman": "F",
    "o": "O", "other": "O", "non-binary": "O",
}

# Text values read as a true readmission flag (compared lower-cased).
TRUE_TOKENS = ["true", "1", "yes", "y", "t"]

# Insurance id placeholders that mean "no value".
MISSING_ID_TOKENS = ["", "nan", "None"]

# Date layouts tried in order; the first that parses wins.  Each layout has a
# shape pattern that guards it (exact digit counts, four-digit years) and the
# Spark datetime pattern that parses it.
DATE_LAYOUTS: list[tuple[str, str]] = [
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    (r"^\d{1,2}-\d{1,2}-\d{4}$", "d-M-yyyy"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),
    (r"^\d{4}/\d{1,2}/\d{1,2}$", "yyyy/M/d"),
    (r"^[A-Za-z]{3} \d{1,2}, \d{4}$", "MMM d, yyyy"),
    (r"^\d{1,2} [A-Za-z]+ \d{4}$", "d MMMM yyyy"),
]

# Shape of a valid ICD-10 code after stripping and upper-casing.
ICD10_PATTERN = r"^[A-Z][0-9]{2}(\.[A-Z0-9]{1,4})?$"

# A plain decimal number with optional sign, fraction and exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Reference range: two runs of digits and dots joined by '-', 't' or 'o' characters.
RANGE_PATTERN = r"([0-9.]+)\s*[-to]+\s*([0-9.]+)"

REJECT_REASONS = {
    "patients": ["Missing or unparseable date_of_birth", "Missing or unrecognized gender"],
    "admissions": ["Missing or unparseable admission_date", "Invalid ICD-10 code"],
    "lab_results": ["Missing or unparseable test_date", "Missing admission_id"],
}

# Declared foreign keys: (child table, column, parent table).
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("doctors", "department_id", "departments"),
    ("admissions", "patient_id", "patients"),
    ("admissions", "doctor_id", "doctors"),
    ("admissions", "department_id", "departments"),
    ("diagnoses", "admission_id", "admissions"),
    ("medications", "admission_id", "admissions"),
    ("lab_results", "admission_id", "admissions"),
    ("medications", "prescribed_by", "doctors"),
]

# Declared unique keys besides the primary keys.
UNIQUE_KEYS: list[tuple[str, tuple[str, ...]]] = [
    ("doctors", ("email",)),
    ("departments", ("department_name",)),
    ("diagnoses", ("admission_id", "icd10_code")),
]

# Maximum text lengths declared for warehouse columns.
TEXT_LENGTHS: dict[str, dict[str, int]] = {
    "departments": {"department_name": 100, "department_type": 50},
    "doctors": {"first_name": 50, "last_name": 50, "specialization": 100, "email": 150, "phone": 20},
    "patients": {
        "first_name": 50, "last_name": 50, "gender": 1, "blood_type": 5, "phone": 20, "email": 150,
        "city": 100, "state": 50, "zip_code": 10, "insurance_provider": 100, "insurance_id": 50,
    },
    "admissions": {"admission_type": 20, "discharge_disposition": 50, "primary_diagnosis_code": 10},
    "diagnoses": {"icd10_code": 10, "icd10_description": 255, "diagnosis_type": 20, "severity": 10},
    "medications": {"medication_name": 150, "dosage": 50, "frequency": 50},
    "lab_results": {"test_name": 100, "result_unit": 30},
    "etl_run_log": {"pipeline_stage": 20, "source_file": 255, "status": 10},
}

# Declared NOT NULL columns (primary keys aside).
NOT_NULL: dict[str, list[str]] = {
    "departments": ["department_name", "department_type", "floor_number", "total_beds", "created_at"],
    "doctors": [
        "first_name", "last_name", "specialization", "department_id", "years_experience", "email", "is_active",
        "created_at",
    ],
    "patients": ["first_name", "last_name", "date_of_birth", "gender", "created_at", "updated_at"],
    "admissions": [
        "patient_id", "doctor_id", "department_id", "admission_date", "admission_type",
        "primary_diagnosis_code", "readmission_flag", "created_at",
    ],
    "diagnoses": ["admission_id", "icd10_code", "icd10_description", "diagnosis_type", "diagnosis_date", "created_at"],
    "medications": ["admission_id", "medication_name", "dosage", "frequency", "start_date", "created_at"],
    "lab_results": ["admission_id", "test_name", "test_date", "is_abnormal", "created_at"],
    "etl_run_log": ["run_timestamp", "pipeline_stage", "status"],
}

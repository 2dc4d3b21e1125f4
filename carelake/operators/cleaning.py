"""Cleaning the raw extracts: parse, deduplicate, accept or reject.

Each ``clean_*`` returns one row per extract line that survives duplicate
removal, with parsed fields, ``accepted`` and the first failed rule as
``rejection_reason``.  Parsing is one projection of native expressions;
duplicate removal is one aggregation whose partial (map-side) step keeps a
single candidate per key, so a key repeated millions of times costs one
row per task in the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.exprs import strip
from carelake.functions.parsing import (
    blank,
    is_abnormal,
    normalize_code,
    normalize_gender,
    nullify_tokens,
    parse_date,
    parse_day_count,
    parse_flag,
    parse_number,
    parse_reference_range,
    restrict_domain,
    valid_icd10,
)
from carelake.schemas import (
    ADMISSION_TYPES,
    BLOOD_TYPES,
    DISCHARGE_DISPOSITIONS,
    MISSING_ID_TOKENS,
    REJECT_REASONS,
)


def keep_first(df: DataFrame, keys: list[str], order: str = "extract_seq") -> DataFrame:
    """Keep the row with the lowest ``order`` for each combination of ``keys`` (nulls equal).

    ``min`` over a struct that starts with ``order`` picks that row in a
    single aggregation, which Spark pre-aggregates before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys and c != order]
    first = df.groupBy(*keys).agg(F.min(F.struct(order, *rest)).alias("_first"))
    return first.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [order, *rest]]).select(df.columns)


def first_failure(rules: list[tuple[Column, str]]) -> Column:
    """Reason of the first rule that fails (``rules`` are (passes, reason) pairs), else null."""
    out = None
    for passes, reason in rules:
        failed = ~F.coalesce(passes, F.lit(False))
        out = F.when(failed, F.lit(reason)) if out is None else out.when(failed, F.lit(reason))
    return out


def _with_decision(df: DataFrame, rules: list[tuple[Column, str]]) -> DataFrame:
    return df.withColumn("rejection_reason", first_failure(rules)).withColumn(
        "accepted", F.col("rejection_reason").isNull()
    )


PATIENT_COLUMNS = [
    "extract_seq", "source_patient_id", "first_name", "last_name", "date_of_birth", "gender", "blood_type",
    "insurance_id", "accepted", "rejection_reason",
]


def cleaned_patients(raw: DataFrame, ignore_case: bool = False, carry: list[str] | None = None, all_lines: bool = False) -> DataFrame:
    """Parsed, deduplicated patient lines with their decision, keeping the delivered contact columns.

    Duplicates are lines equal in first and last name as delivered and in
    the parsed birth date; the lowest ``extract_seq`` survives, before any
    rejection.  ``ignore_case=True`` also treats differently cased names as
    the same patient, and ``all_lines=True`` keeps duplicates.
    """
    parsed = raw.select(
        "extract_seq",
        F.col("patient_id").alias("source_patient_id"),
        "first_name",
        "last_name",
        parse_date("date_of_birth").alias("date_of_birth"),
        normalize_gender("gender").alias("gender"),
        restrict_domain("blood_type", BLOOD_TYPES).alias("blood_type"),
        nullify_tokens("insurance_id", MISSING_ID_TOKENS).alias("insurance_id"),
        "phone", "email", "address", "city", "state", "zip_code", "insurance_provider",
        *(carry or []),
    )
    if all_lines:
        survivors = parsed
    elif ignore_case:
        parsed = parsed.withColumn("_fn", F.lower("first_name")).withColumn("_ln", F.lower("last_name"))
        survivors = keep_first(parsed, ["_fn", "_ln", "date_of_birth"]).drop("_fn", "_ln")
    else:
        survivors = keep_first(parsed, ["first_name", "last_name", "date_of_birth"])
    reasons = REJECT_REASONS["patients"]
    return _with_decision(
        survivors,
        [(F.col("date_of_birth").isNotNull(), reasons[0]), (F.col("gender").isNotNull(), reasons[1])],
    )


def clean_patients(raw: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Cleaned patient lines: parsed fields, ``accepted`` and ``rejection_reason``."""
    return cleaned_patients(raw, ignore_case).select(PATIENT_COLUMNS)


ADMISSION_COLUMNS = [
    "extract_seq", "source_admission_id", "source_patient_id", "source_doctor_id", "department",
    "admission_date", "discharge_date", "admission_type", "discharge_disposition", "primary_diagnosis_code",
    "readmission_flag", "days_to_readmission", "accepted", "rejection_reason",
]


def clean_admissions(raw: DataFrame, reconcile: bool = True, carry: list[str] | None = None, all_lines: bool = False) -> DataFrame:
    """Cleaned stay lines, one per delivered stay number (lowest ``extract_seq`` wins; ``all_lines=True`` keeps all).

    The flag is cleared when the day count is missing and the day count is
    dropped when the flag is false (``reconcile=False`` keeps both as parsed).
    A discharge before admission becomes null; codes are stored stripped and
    upper-cased.
    """
    survivors = raw if all_lines else keep_first(raw, ["admission_id"])
    flag = parse_flag("readmission_flag")
    days = parse_day_count("days_to_readmission")
    admitted = parse_date("admission_date")
    discharged = parse_date("discharge_date")
    if reconcile:
        flag_out = flag & days.isNotNull()
        days_out = F.when(flag_out, days)
    else:
        flag_out, days_out = flag, days
    parsed = survivors.select(
        "extract_seq",
        F.col("admission_id").alias("source_admission_id"),
        F.col("patient_id").alias("source_patient_id"),
        F.col("doctor_id").alias("source_doctor_id"),
        strip("department").alias("department"),
        admitted.alias("admission_date"),
        F.when(~F.coalesce(discharged < admitted, F.lit(False)), discharged).alias("discharge_date"),
        restrict_domain("admission_type", ADMISSION_TYPES, "Elective").alias("admission_type"),
        restrict_domain("discharge_disposition", DISCHARGE_DISPOSITIONS).alias("discharge_disposition"),
        normalize_code("primary_diagnosis_code").alias("primary_diagnosis_code"),
        flag_out.alias("readmission_flag"),
        days_out.alias("days_to_readmission"),
        *(carry or []),
    )
    reasons = REJECT_REASONS["admissions"]
    decided = _with_decision(
        parsed,
        [
            (F.col("admission_date").isNotNull(), reasons[0]),
            (valid_icd10("primary_diagnosis_code"), reasons[1]),
        ],
    )
    return decided.select(*ADMISSION_COLUMNS, *(carry or []))


LAB_COLUMNS = [
    "extract_seq", "source_admission_id", "test_name", "test_date", "result_value", "unparseable",
    "result_unit", "reference_min", "reference_max", "is_abnormal", "accepted", "rejection_reason",
]


def clean_lab_results(raw: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Cleaned lab lines, one per delivered line (no duplicate removal); a pure projection.

    ``carry`` names extra input columns passed through unchanged (as in the
    other cleaners), for example the delivered line kept for quarantine.
    """
    value = parse_number("result_value")
    lo, hi = parse_reference_range("reference_range")
    parsed = raw.select(
        "extract_seq",
        F.col("admission_id").alias("source_admission_id"),
        "test_name",
        parse_date("test_date").alias("test_date"),
        value.alias("result_value"),
        value.isNull().alias("unparseable"),
        "result_unit",
        lo.alias("reference_min"),
        hi.alias("reference_max"),
        *(carry or []),
    ).withColumn("is_abnormal", is_abnormal("result_value", "reference_min", "reference_max"))
    reasons = REJECT_REASONS["lab_results"]
    decided = _with_decision(
        parsed,
        [
            (F.col("test_date").isNotNull(), reasons[0]),
            (~blank("source_admission_id"), reasons[1]),
        ],
    )
    return decided.select(*LAB_COLUMNS, *(carry or []))


def transform_stats(raw: dict[str, DataFrame], cleaned: dict[str, DataFrame]) -> DataFrame:
    """Per source: lines extracted, accepted, rejected and dropped as duplicates, invalid codes, abnormal labs."""
    parts = []
    for source in ("patients", "admissions", "lab_results"):
        extracted = raw[source].agg(F.count(F.lit(1)).alias("rows_extracted"))
        c = cleaned[source]
        invalid = (
            F.count_if(~valid_icd10("primary_diagnosis_code")) if source == "admissions" else F.lit(0).cast("long")
        )
        abnormal = F.count_if("is_abnormal") if source == "lab_results" else F.lit(0).cast("long")
        kept = c.agg(
            F.count(F.lit(1)).alias("kept"),
            F.count_if("accepted").alias("rows_accepted"),
            F.count_if(~F.col("accepted")).alias("rows_rejected"),
            invalid.alias("invalid_codes"),
            abnormal.alias("abnormal_labs"),
        )
        parts.append(
            extracted.crossJoin(kept).select(
                F.lit(source).alias("source_name"),
                "rows_extracted",
                "rows_accepted",
                "rows_rejected",
                (F.col("rows_extracted") - F.col("kept")).alias("rows_duplicate"),
                "invalid_codes",
                "abnormal_labs",
            )
        )
    return reduce(DataFrame.unionByName, parts)

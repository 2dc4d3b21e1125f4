"""A copy of the warehouse for researchers: whole patient histories, nobody named."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.exprs import integral_div, length_of_stay
from carelake.warehouse import Warehouse, as_warehouse, scratch_path

OLDEST = 90
#: 128 bits of a hash: short to store, and no two of billions are alike.
ID_DIGITS = 32


def _without_rare(rows: DataFrame, code: str, hidden: list[str], least: int) -> DataFrame:
    """Null the ``hidden`` columns of rows whose ``code`` fewer than ``least`` patients have."""
    frequent = rows.select(F.col(code).alias("_code"), "patient_id").distinct().groupBy("_code").agg(F.count(F.lit(1)).alias("n")).filter(
        F.col("n") >= least).select("_code")
    joined = rows.join(frequent, F.col(code) == F.col("_code"), "left")
    return joined.withColumns({c: F.when(F.col("_code").isNotNull(), F.col(c)) for c in hidden}).drop("_code")


def _completed_years(birth: str, day: str) -> Column:
    number = lambda d: F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)
    return integral_div(number(day) - number(birth), F.lit(10000)).cast("int")


def release_research_data(
    spark: SparkSession, warehouse: "Warehouse | str", target: str | None = None, min_patients: int = 11
) -> DataFrame:
    """Write stays, diagnoses, medications and lab results without anything that identifies a person; returns the stays.

    Patients and stays get ids made with a secret that is drawn for each
    release and stored nowhere, so ids cannot be computed from the warehouse
    and two releases cannot be linked by them.  Dates become days since the
    patient's first admission, ages end at 90, and diagnosis codes of fewer
    than ``min_patients`` patients are left out.
    """
    wh = as_warehouse(spark, warehouse)
    out = (target or scratch_path(spark, "research")).rstrip("/")
    secret = secrets.token_hex(32)
    made = lambda kind, key: F.substring(F.sha2(F.concat_ws(":", F.lit(secret), F.lit(kind), key), 256), 1, ID_DIGITS)
    ids = [made("patient", "patient_id").alias("research_id"), made("stay", "admission_id").alias("research_stay_id")]
    first = wh.admissions.groupBy("patient_id").agg(F.min("admission_date").alias("first_day"))
    people = wh.patients.select("patient_id", "date_of_birth", "gender").join(first, "patient_id")
    keys = ["patient_id", "admission_id"]
    since = lambda day: F.datediff(day, "first_day")
    stays = wh.admissions.join(people, "patient_id")
    links = stays.select("admission_id", "patient_id", "first_day")
    stays = _without_rare(stays, "primary_diagnosis_code", ["primary_diagnosis_code"], min_patients).select(
        *keys, "gender",
        F.when(F.col("date_of_birth") <= F.col("admission_date"), F.least(_completed_years("date_of_birth", "admission_date"), F.lit(OLDEST))).alias("age"),
        since("admission_date").alias("days_since_first"), length_of_stay().alias("length_of_stay"), "department_id",
        "admission_type", "discharge_disposition", "primary_diagnosis_code", "readmission_flag")
    diagnoses = _without_rare(wh.diagnoses.join(links, "admission_id"), "icd10_code", ["icd10_code", "icd10_description"], min_patients)
    tables = {
        "stays": stays,
        "diagnoses": diagnoses.select(*keys, "icd10_code", "icd10_description", "diagnosis_type", since("diagnosis_date").alias("diagnosis_day"), "severity"),
        "medications": wh.medications.join(links, "admission_id").select(
            *keys, "medication_name", "dosage", "frequency", since("start_date").alias("start_day"), since("end_date").alias("end_day")),
        "lab_results": wh.lab_results.join(links, "admission_id").select(
            *keys, "test_name", since("test_date").alias("test_day"), "result_value", "result_unit", "reference_min", "reference_max", "is_abnormal"),
    }
    for name, rows in tables.items():
        # Rows are dealt and sorted by a hash of what is released, so that their order tells nothing either.
        # They travel with the short stored ids; the made-up ones take their place when a row is written.
        released = [*ids, *rows.columns[len(keys):]]
        dealt = rows.withColumn("_order", F.xxhash64(*released)).repartition("_order").sortWithinPartitions("_order")
        dealt.select(released).write.mode("errorifexists").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/stays")

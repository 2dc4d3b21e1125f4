"""Refreshing readmission flags from the stays themselves, and merging repeated patients.

A stay is flagged when the same patient is admitted again 1 to 30 days
after its admission.  Flags are only ever set, never cleared, and a missing
day count is filled with the smallest such gap, so the refresh is
idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.exprs import integral_div
from carelake.warehouse import Warehouse, shared_work_dir


def next_admission_gap(admissions: DataFrame, days: int = 30) -> DataFrame:
    """Per (patient_id, admission day): the smallest gap in 1..``days`` to a later admission day.

    Stays collapse to distinct admission days per patient first, so a
    patient with thousands of stays contributes at most one row per day.
    Days are then band-joined on (patient, day div (days + 1)), each day
    also copied into the previous bucket, so only days less than a window
    apart are ever compared.
    """
    width = days + 1
    day_list = admissions.select("patient_id", F.unix_date("admission_date").alias("day")).distinct()
    later = day_list.select("patient_id", F.col("day").alias("later_day"),
                            integral_div(F.col("day"), F.lit(width)).alias("bucket"))
    earlier = day_list.withColumn("bucket", F.explode(F.array(
        integral_div(F.col("day"), F.lit(width)), integral_div(F.col("day"), F.lit(width)) + 1)))
    gap = F.col("later_day") - F.col("day")
    pairs = earlier.join(later, ["patient_id", "bucket"]).filter(gap.between(1, days))
    return pairs.groupBy("patient_id", "day").agg(F.min(gap).cast("int").alias("gap"))


def refresh_readmission_flags(admissions: DataFrame, days: int = 30) -> DataFrame:
    """All admissions rows with ``readmission_flag`` set where a readmission within ``days`` follows."""
    gaps = next_admission_gap(admissions, days)
    keyed = admissions.withColumn("day", F.unix_date("admission_date"))
    joined = keyed.join(gaps, ["patient_id", "day"], "left")
    cols = []
    for c in admissions.columns:
        if c == "readmission_flag":
            cols.append((F.col(c) | F.col("gap").isNotNull()).alias(c))
        elif c == "days_to_readmission":
            cols.append(F.coalesce(F.col(c), F.col("gap")).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(cols)


def merge_duplicate_patients(wh: Warehouse, target: str) -> tuple[Warehouse, DataFrame]:
    """Keep one record of patients who share both names and the date of birth, and give it all their stays.

    The record with the lowest patient_id stays as it is.  Patients and
    admissions are rewritten below ``target``.  Returns the new warehouse and,
    per removed patient, the record kept and the number of stays moved.  The
    groups and the list of removed patients are checkpointed, so adaptive
    execution can split the joins when a name or a patient is very frequent.
    """
    shared_work_dir(wh.spark)
    person = ["first_name", "last_name", "date_of_birth"]
    repeated = wh.patients.groupBy(*person).agg(
        F.min("patient_id").alias("kept_patient_id"), F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n").checkpoint()
    removed = wh.patients.join(repeated, person).filter("patient_id > kept_patient_id").select(
        F.col("patient_id").alias("removed_patient_id"), "kept_patient_id").checkpoint()
    is_removed = F.col("patient_id") == F.col("removed_patient_id")
    moved = wh.admissions.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"))
    report = removed.join(moved, is_removed, "left").select(
        "removed_patient_id", "kept_patient_id", F.coalesce("n", F.lit(0)).alias("stays_moved"))
    stays = wh.admissions.join(removed, is_removed, "left").withColumn(
        "patient_id", F.coalesce("kept_patient_id", "patient_id"))
    merged = wh.rewrite("patients", wh.patients.join(removed, is_removed, "left_anti"), target)
    return merged.rewrite("admissions", stays, target), report

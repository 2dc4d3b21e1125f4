"""Bringing stored patients and stays up to date with later deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.exprs import strip
from carelake.functions.parsing import restrict_domain
from carelake.operators.cleaning import clean_admissions, cleaned_patients
from carelake.schemas import ADMISSION_TYPES, PRIMARY_KEYS
from carelake.warehouse import Warehouse, new_version_path

PATIENT_FIELDS = ["phone", "email", "address", "city", "state", "zip_code", "insurance_provider", "insurance_id"]
STAY_FIELDS = ["discharge_disposition", "admission_type", "primary_diagnosis_code"]


def _latest(lines: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Per ``key`` the value of each field in the newest accepted line that states one; blanks and N/A state nothing."""
    def stated(name: str):
        text = strip(name)
        return F.when(~text.isin("", "N/A"), text)

    newest = [F.max_by(stated(c), F.when(stated(c).isNotNull(), F.col("extract_seq"))).alias(f"new_{c}") for c in fields]
    return lines.filter("accepted").groupBy(key).agg(*newest)


def _patient_news(patients: DataFrame, raw: DataFrame) -> DataFrame:
    news = _latest(cleaned_patients(raw, all_lines=True), "source_patient_id", PATIENT_FIELDS)
    return patients.join(news, "source_patient_id")


def _stay_news(stays: DataFrame, raw: DataFrame) -> DataFrame:
    """A discharge counts only for an open stay, and only from its stored admission on."""
    lines = clean_admissions(raw.withColumn("_type", F.col("admission_type")), all_lines=True, carry=["_type"]).withColumn(
        "admission_type", restrict_domain("_type", ADMISSION_TYPES))
    key = "source_admission_id"
    left = lines.filter("accepted and discharge_date is not null").groupBy(key, F.col("discharge_date").alias("day")).agg(
        F.max("extract_seq").alias("seq"))
    discharges = stays.filter("discharge_date is null").select("admission_id", "admission_date", key).join(left, key).filter(
        "day >= admission_date").groupBy("admission_id").agg(F.max_by("day", "seq").alias("new_discharge_date"))
    return stays.join(_latest(lines, key, STAY_FIELDS), key, "left").join(discharges, "admission_id", "left")


def apply_updates(wh: Warehouse, raw: dict[str, DataFrame], target: str, run_time: dt.datetime) -> tuple[Warehouse, DataFrame]:
    """Overwrite contact, insurance and stay data with what ``raw`` patient and admission lines state.

    Lines update the rows with their source id and add none.  Of several
    lines the newest that states a value wins.  Only files with a changed row
    are rewritten, below ``target``.  Returns the new warehouse and one row
    per changed value: table_name, row_id, column_name, old_value, new_value.
    """
    path = new_version_path(f"{target.rstrip('/')}/changes")
    found = {
        "patients": (_patient_news(wh.patients, raw["patients"]), PATIENT_FIELDS),
        "admissions": (_stay_news(wh.admissions, raw["admissions"]), ["discharge_date", *STAY_FIELDS]),
    }
    parts = []
    for table, (news, fields) in found.items():
        text = lambda name: F.col(name).cast("string")
        changes = F.array(*[F.when(
            F.col(f"new_{c}").isNotNull() & ~strip(text(c)).eqNullSafe(text(f"new_{c}")),
            F.struct(F.lit(c).alias("column_name"), text(c).alias("old_value"), text(f"new_{c}").alias("new_value"))) for c in fields])
        parts.append(news.select(F.lit(table).alias("table_name"), F.col(PRIMARY_KEYS[table]).alias("row_id"), F.inline(F.array_compact(changes))))
    parts[0].unionByName(parts[1]).write.mode("errorifexists").parquet(path)
    changed = wh.spark.read.parquet(path)
    for table, (_, fields) in found.items():
        key = PRIMARY_KEYS[table]
        values = changed.filter(F.col("table_name") == table).groupBy(F.col("row_id").alias(key)).agg(
            F.map_from_entries(F.collect_list(F.struct("column_name", "new_value"))).alias("_new"))
        touched, others = wh.split_files(table, key, values.select(key))
        if not touched.locations[table]:
            continue
        rows = touched.table(table).join(values, key, "left")
        for c in fields:
            rows = rows.withColumn(c, F.coalesce(F.col("_new")[c].cast(rows.schema[c].dataType), F.col(c)))
        if table == "patients":
            rows = rows.withColumn("updated_at", F.when(F.col("_new").isNotNull(), F.lit(run_time).cast("timestamp_ntz")).otherwise(F.col("updated_at")))
        new_wh = wh.rewrite(table, rows, target)
        wh = new_wh.with_locations(table, (*others.locations[table], *new_wh.locations[table]))
    return wh, changed

"""Runnable jobs over a data folder: cleaning, loading, checks and table maintenance.

Each job takes ``(spark, folder)``, where ``folder`` holds the warehouse
tables and the raw extracts as ``<name>.parquet``, plus optional
parameters.  Jobs that write take a ``target`` folder; without one they
write below the cluster's shared checkpoint folder
(:func:`carelake.warehouse.scratch_path`).  Source tables are never
modified: appends and rewrites land in the target and the returned
DataFrames are read back from what was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carelake.operators import cleaning, integrity, loading, maintenance, updates
from carelake.plans import pipeline
from carelake.plans.dashboard import dashboard_refresh
from carelake.sources.export import export_table
from carelake.sources.raw import read_extract, read_extracts, stage_raw_extracts
from carelake.warehouse import Warehouse, as_warehouse, new_version_path, publish, run_folder, scratch_path


def _target(spark: SparkSession, target: str | None, label: str) -> str:
    return (target or scratch_path(spark, label)).rstrip("/")


# ---------------------------------------------------------------- staging and cleaning


def stage_extracts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replace the staging tables with every line of the three extracts; lines staged per source."""
    return stage_raw_extracts(spark, folder, _target(spark, target, "staging"))


def cleaned_patient_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The patient extract cleaned: one row per line surviving duplicate removal, with its decision."""
    return cleaning.clean_patients(read_extract(spark, folder, "patients"))


def cleaned_stay_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The admissions extract cleaned: one row per delivered stay number, with its decision."""
    return cleaning.clean_admissions(read_extract(spark, folder, "admissions"))


def cleaned_lab_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lab extract cleaned: one row per delivered line, with its decision."""
    return cleaning.clean_lab_results(read_extract(spark, folder, "lab_results"))


def extract_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract: lines extracted, accepted, rejected and dropped as duplicates; invalid codes; abnormal labs."""
    raw = read_extracts(spark, folder)
    cleaned = {
        "patients": cleaning.clean_patients(raw["patients"]),
        "admissions": cleaning.clean_admissions(raw["admissions"]),
        "lab_results": cleaning.clean_lab_results(raw["lab_results"]),
    }
    return cleaning.transform_stats(raw, cleaned)


def surrogate_keys_for_patient_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Dense keys for the patient extract's lines, continuing after the largest patient_id."""
    wh = as_warehouse(spark, folder)
    return loading.assign_surrogate_keys(read_extract(spark, folder, "patients"), wh.patients)


# ---------------------------------------------------------------- loading


def _plan(spark: SparkSession, folder: str, target: str, now: dt.datetime, sources: list[str]) -> pipeline.LoadPlan:
    """The load of the extracts in ``sources``, each cleaned and written once."""
    raw = {source: read_extract(spark, folder, source) for source in sources}
    cleaned = pipeline.persist_cleaned(pipeline.clean_all(raw), new_version_path(f"{target}/cleaned", "run"))
    return pipeline.LoadPlan(pipeline.loaded_warehouse(spark, folder, target), cleaned, now)


def quarantine_rejects(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write every rejected or unlinkable extract line, with its reason and delivered values, to a quarantine table."""
    out = _target(spark, target, "quarantine")
    plan = _plan(spark, folder, out, dt.datetime.now(), pipeline.SOURCES)
    path = new_version_path(f"{out}/quarantine", "q")
    plan.quarantine.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("source_name", "extract_seq", "rejection_reason")


def _load(spark: SparkSession, folder: str, target: str | None, tables: list[str], label: str) -> DataFrame:
    """Load ``tables``, published together; returns the rows added to the last one."""
    out = _target(spark, target, label)
    plan = _plan(spark, folder, out, dt.datetime.now().replace(microsecond=0), tables)
    run = run_folder(out, new_version_path("", "load").lstrip("/"))
    for table in tables:
        pipeline.write_part(getattr(plan, f"new_{table}"), run, table)
    for table, resolved in (("admissions", "resolved_stays"), ("lab_results", "resolved_labs")):
        if table in tables:
            getattr(plan, resolved).filter(F.col("orphan_reason").isNotNull()).write.mode("errorifexists").parquet(
                f"{run}/quarantine_{table}")
    publish(spark, run)
    return spark.read.parquet(f"{run}/{tables[-1]}")


def load_patients_incremental(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Append accepted extract patients with unseen source ids; returns the added rows."""
    added = _load(spark, folder, target, ["patients"], "patients")
    return added.select("source_patient_id", "first_name", "last_name", "date_of_birth", "gender", "blood_type",
                        "insurance_id", "patient_id")


def load_admissions_incremental(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load patients, then append linked extract stays with unseen source ids; returns the added stays."""
    added = _load(spark, folder, target, ["patients", "admissions"], "admissions")
    return loading.added_admissions_view(added)


def load_lab_results_incremental(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load patients and stays, then append linked lab results not yet stored; returns the added results."""
    added = _load(spark, folder, target, ["patients", "admissions", "lab_results"], "labs")
    return loading.added_labs_view(added)


def etl_full_run(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The whole load with staging, quarantine and an audit row; per-source counts."""
    return pipeline.run_etl(spark, folder, folder, _target(spark, target, "etl"))


def seed_dimensions(
    spark: SparkSession, folder: str, target: str | None = None, roster: DataFrame | None = None
) -> DataFrame:
    """Fill departments (the nine seed rows) and doctors (from ``roster``) only when each is empty."""
    out = _target(spark, target, "seed")
    wh = as_warehouse(spark, folder)
    now = dt.datetime.now().replace(microsecond=0)
    rows = []
    departments = wh.departments
    if departments.isEmpty():
        wh = wh.rewrite("departments", loading.department_seed(spark, now), out)
        departments = wh.departments
    before_departments = as_warehouse(spark, folder).departments.count()
    rows.append(("departments", wh.departments.count() - before_departments, wh.departments.count()))
    before_doctors = wh.doctors.count()
    if before_doctors == 0 and roster is not None:
        wh = wh.rewrite("doctors", loading.doctors_from_roster(roster, departments, now), out)
    rows.append(("doctors", wh.doctors.count() - before_doctors, wh.doctors.count()))
    return spark.createDataFrame(rows, "table_name string, rows_added bigint, rows_after bigint")


# ---------------------------------------------------------------- maintenance and checks


def refresh_readmission_flags(
    spark: SparkSession, folder: "str | Warehouse", target: str | None = None, days: int = 30
) -> DataFrame:
    """Rewrite admissions with refreshed readmission flags into a new version; flags and day counts per stay."""
    wh = as_warehouse(spark, folder)
    out = _target(spark, target, "refresh")
    new_wh = wh.rewrite("admissions", maintenance.refresh_readmission_flags(wh.admissions, days), out)
    return new_wh.admissions.select("admission_id", "readmission_flag", "days_to_readmission")


def apply_extract_updates(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Update stored patients and stays from later extract lines; one row per changed value."""
    raw = {source: read_extract(spark, folder, source) for source in ("patients", "admissions")}
    now = dt.datetime.now().replace(microsecond=0)
    _, changes = updates.apply_updates(as_warehouse(spark, folder), raw, _target(spark, target, "updates"), now)
    return changes


def merge_duplicate_patients(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge patients stored more than once and move their stays to the record kept; one row per removed patient."""
    _, removed = maintenance.merge_duplicate_patients(as_warehouse(spark, folder), _target(spark, target, "merge"))
    return removed


def check_row_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the eight tables breaking a declared rule: (table_name, row_id, rule)."""
    return integrity.check_row_constraints(as_warehouse(spark, folder))


def check_admission_rules(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (admission_id, rule) breach of the admissions table's rules."""
    return integrity.check_admission_rules(as_warehouse(spark, folder).admissions)


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Primary and unique key values that occur more than once."""
    return integrity.check_unique_keys(as_warehouse(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows whose foreign key has no parent."""
    return integrity.check_foreign_keys(as_warehouse(spark, folder))


def delete_admissions_cascade(
    spark: SparkSession, folder: str, cutoff: "str | dt.date" = dt.date(2022, 1, 1), target: str | None = None
) -> DataFrame:
    """Delete stays admitted before ``cutoff`` with their dependants; rows deleted and remaining per table."""
    _, summary = integrity.delete_admissions_before(as_warehouse(spark, folder), cutoff,
                                                    _target(spark, target, "delete"))
    return summary


def truncate_patients_cascade(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Empty patients and their dependants; rows left per table."""
    _, summary = integrity.truncate_patients(as_warehouse(spark, folder), _target(spark, target, "truncate"))
    return summary


def export_tables(
    spark: SparkSession, folder: str, target: str | None = None, tables: tuple[str, ...] = ("patients", "admissions", "lab_results")
) -> DataFrame:
    """Export tables as headed CSV and JSON Lines; rows written per table and format."""
    out = _target(spark, target, "export")
    wh = as_warehouse(spark, folder)
    rows = []
    for table in tables:
        for fmt in ("csv", "json"):
            written = Observation(f"export_{table}_{fmt}")
            export_table(wh.table(table).observe(written, F.count(F.lit(1)).alias("n")), f"{out}/{table}.{fmt}", fmt)
            rows.append((table, fmt, written.get["n"]))
    return spark.createDataFrame(rows, "table_name string, format string, rows_written bigint")


def nightly_load_and_report(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load new extracts, refresh readmission flags, then rebuild every report dataset from the result.

    Returns one row per step or dataset with its row count.
    """
    out = _target(spark, target, "nightly")
    loaded = pipeline.run_etl(spark, folder, folder, out)
    wh = pipeline.loaded_warehouse(spark, folder, out)
    refreshed = wh.rewrite("admissions", maintenance.refresh_readmission_flags(wh.admissions), f"{out}/refresh")
    reports = dashboard_refresh(spark, refreshed, f"{out}/reports")
    summary = loaded.select(F.concat(F.lit("loaded:"), "source_name").alias("dataset"),
                            F.col("rows_loaded").alias("row_count"))
    flags = refreshed.admissions.agg(F.count_if("readmission_flag").alias("row_count")).select(
        F.lit("flagged_stays").alias("dataset"), "row_count")
    return summary.unionByName(flags).unionByName(reports.select("dataset", "row_count"))

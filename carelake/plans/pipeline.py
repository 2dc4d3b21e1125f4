"""The load job: stage, clean, quarantine, append, audit.

``run_etl`` reads the three extracts, replaces the staging tables, cleans
each extract once (written to the target folder, which also cuts the
lineage), works out every new warehouse row and checks them.  New patients,
stays and lab results, the quarantine and one audit row are written below
one run folder, and a single marker then publishes the run
(:func:`carelake.warehouse.publish`).  Readers see published runs only, so a
load that fails or stops at any point adds nothing and can be run again.
New rows are found by anti-joins on source ids, so a rerun adds nothing.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carelake.operators import loading
from carelake.operators.cleaning import clean_admissions, clean_lab_results, cleaned_patients, transform_stats
from carelake.operators.compaction import CLUSTER_BY
from carelake.schemas import RAW_COLUMNS, RAW_TABLES
from carelake.sources.raw import read_extracts, stage_raw_extracts
from carelake.warehouse import Warehouse, as_warehouse, conform, publish, run_folder, run_together, with_loaded_parts

SOURCES = ["patients", "admissions", "lab_results"]
DELIVERED = "delivered"


@dataclass
class LoadPlan:
    """The rows a load adds to ``wh``; each table is worked out when first asked for, with those it needs."""

    wh: Warehouse
    cleaned: dict[str, DataFrame]
    run_time: dt.datetime

    @cached_property
    def new_patients(self) -> DataFrame:
        return loading.new_patients(self.cleaned["patients"], self.wh.patients, self.run_time)

    @cached_property
    def resolved_stays(self) -> DataFrame:
        patients = self.wh.patients.unionByName(self.new_patients)
        return loading.resolve_stays(self.cleaned["admissions"], patients, self.wh.doctors, self.wh.departments)

    @cached_property
    def new_admissions(self) -> DataFrame:
        return loading.new_admissions(self.resolved_stays, self.wh.admissions, self.run_time)

    @cached_property
    def resolved_labs(self) -> DataFrame:
        return loading.resolve_labs(self.cleaned["lab_results"], self.wh.admissions.unionByName(self.new_admissions))

    @cached_property
    def new_lab_results(self) -> DataFrame:
        return loading.new_lab_results(self.resolved_labs, self.wh.lab_results, self.run_time)

    @property
    def quarantine(self) -> DataFrame:
        return quarantine_lines(self.cleaned, self.resolved_stays, self.resolved_labs)


def with_delivered(raw: DataFrame, source: str) -> DataFrame:
    """Raw lines plus their delivered values as one JSON text, kept for the quarantine table."""
    return raw.withColumn(DELIVERED, F.to_json(F.struct(*RAW_COLUMNS[source])))


CLEANERS = {"patients": cleaned_patients, "admissions": clean_admissions, "lab_results": clean_lab_results}


def clean_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Cleaned frames of the given extracts, each carrying the delivered line."""
    return {source: CLEANERS[source](with_delivered(df, source), carry=[DELIVERED]) for source, df in raw.items()}


def persist_cleaned(cleaned: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each cleaned frame once and read it back, so later steps reuse it without recomputing.

    The frames are independent, so they are written as concurrent jobs.
    """
    spark = next(iter(cleaned.values())).sparkSession
    paths = {source: f"{folder.rstrip('/')}/{source}" for source in cleaned}

    def write(source: str) -> Callable[[], None]:
        return lambda: cleaned[source].write.mode("errorifexists").parquet(paths[source])

    run_together({source: write(source) for source in cleaned})
    return {source: spark.read.parquet(path) for source, path in paths.items()}


def quarantine_lines(cleaned: dict[str, DataFrame], stays: DataFrame, labs: DataFrame) -> DataFrame:
    """Rejected lines of every extract plus accepted lines that could not be linked, with reasons."""
    parts = []
    for source in SOURCES:
        rejected = cleaned[source].filter(~F.col("accepted"))
        parts.append(rejected.select(F.lit(source).alias("source_name"), "extract_seq", "rejection_reason", DELIVERED))
    for source, resolved in (("admissions", stays), ("lab_results", labs)):
        orphans = resolved.filter(F.col("orphan_reason").isNotNull())
        parts.append(orphans.select(
            F.lit(source).alias("source_name"), "extract_seq", F.col("orphan_reason").alias("rejection_reason"),
            DELIVERED,
        ))
    return reduce(DataFrame.unionByName, parts)


def validate_new_rows(plan: LoadPlan) -> list[str]:
    """Problems that would break the warehouse's keys or links; empty when the load may be written.

    All three tables are checked in one job: one aggregate row per table.
    """
    problems = []
    checks = {
        "patients": (plan.new_patients, ["patient_id"]),
        "admissions": (plan.new_admissions, ["admission_id", "patient_id", "doctor_id", "department_id",
                                             "admission_date", "primary_diagnosis_code"]),
        "lab_results": (plan.new_lab_results, ["lab_result_id", "admission_id", "test_date"]),
    }
    parts = []
    for table, (df, required) in checks.items():
        key = required[0]
        nulls = F.array(*[F.struct(F.lit(c).alias("column"), F.count_if(F.col(c).isNull()).alias("rows"))
                          for c in required])
        parts.append(df.agg(
            F.lit(table).alias("table"), F.lit(key).alias("key"), F.count(F.lit(1)).alias("n"),
            F.count_distinct(key).alias("keys"), nulls.alias("nulls"),
        ))
    for row in reduce(DataFrame.unionByName, parts).collect():
        if row["keys"] != row["n"]:
            problems.append(f"{row['table']}: {row['n'] - row['keys']} repeated {row['key']} values")
        for entry in row["nulls"]:
            if entry["rows"]:
                problems.append(f"{row['table']}: {entry['rows']} rows without {entry['column']}")
    return problems


def audit_row(
    spark: SparkSession,
    log: DataFrame,
    run_time: dt.datetime,
    counts: dict[str, int],
    status: str,
    error: str | None,
    duration: float,
) -> DataFrame:
    """One etl_run_log row for this run, keyed after the log's current maximum."""
    row = spark.createDataFrame(
        [(
            run_time, "FULL", ", ".join(f"{t}" for t in RAW_TABLES.values()), counts.get("extracted", 0),
            counts.get("transformed", 0), counts.get("loaded", 0), counts.get("rejected", 0), status, error,
            round(duration, 2),
        )],
        "run_timestamp timestamp_ntz, pipeline_stage string, source_file string, rows_extracted long, "
        "rows_transformed long, rows_loaded long, rows_rejected long, status string, error_message string, "
        "duration_seconds double",
    )
    start = log.agg(F.coalesce(F.max("log_id"), F.lit(0)).alias("_m"))
    return conform(row.crossJoin(start).withColumn("log_id", F.col("_m") + 1), "etl_run_log")


def write_part(df: DataFrame, folder: str, table: str) -> int:
    """Write ``df`` as rows of ``table`` below a run's ``folder``; returns the rows written (observed while writing).

    Rows are sorted by the table's ``CLUSTER_BY`` columns within each task
    (no shuffle) before they are written.
    """
    written = Observation(f"write_{table}")
    rows = conform(df, table)
    if table in CLUSTER_BY:
        rows = rows.sortWithinPartitions(*CLUSTER_BY[table])
    rows.observe(written, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(f"{folder}/{table}")
    return written.get["n"]


def run_etl(
    spark: SparkSession,
    extracts_dir: str,
    warehouse: "Warehouse | str",
    target: str,
    run_time: dt.datetime | None = None,
    after_write: Callable[[str], None] | None = None,
    fmt: "str | dict[str, str]" = "parquet",
) -> DataFrame:
    """Load the extracts in ``extracts_dir`` into the warehouse, adding a run below ``target``.

    Returns one row per source: rows extracted, dropped as duplicates,
    rejected, accepted and really loaded.  ``after_write`` is called with
    each table name once its rows are written (progress reporting).  Any
    failure loads nothing; it is logged as a FAILED audit row with zero
    counts and re-raised.
    """
    started = time.time()
    now = run_time or dt.datetime.now().replace(microsecond=0)
    run_id = f"run-{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    wh = with_loaded_parts(as_warehouse(spark, warehouse), target)
    run = run_folder(target, run_id)

    def wrote(table: str) -> None:
        if after_write:
            after_write(table)

    try:
        stage_raw_extracts(spark, extracts_dir, f"{target.rstrip('/')}/staging", now, fmt)
        raw = read_extracts(spark, extracts_dir, fmt)
        cleaned = persist_cleaned(clean_all(raw), f"{target.rstrip('/')}/cleaned/{run_id}")
        plan = LoadPlan(wh, cleaned, now)
        problems = validate_new_rows(plan)
        if problems:
            raise ValueError("load refused: " + "; ".join(problems))
        written = {}
        for table, new in (("patients", plan.new_patients), ("admissions", plan.new_admissions),
                           ("lab_results", plan.new_lab_results)):
            written[table] = write_part(new, run, table)
            wrote(table)
        plan.quarantine.write.mode("errorifexists").parquet(f"{run}/quarantine")
        wrote("quarantine")
        rows = [(s.source_name, s.rows_extracted, s.rows_duplicate, s.rows_rejected, s.rows_accepted,
                 written[s.source_name]) for s in transform_stats(raw, cleaned).collect()]
        counts = {
            "extracted": sum(r[1] for r in rows),
            "rejected": sum(r[3] for r in rows),
            "transformed": sum(r[4] for r in rows),
            "loaded": sum(r[5] for r in rows),
        }
        write_part(audit_row(spark, wh.etl_run_log, now, counts, "SUCCESS", None, time.time() - started),
                   run, "etl_run_log")
        wrote("etl_run_log")
        publish(spark, run)
    except Exception as error:
        failed = audit_row(spark, wh.etl_run_log, now, {}, "FAILED", str(error), time.time() - started)
        write_part(failed, f"{run}-failed", "etl_run_log")
        publish(spark, f"{run}-failed")
        raise
    return spark.createDataFrame(
        rows,
        "source_name string, rows_extracted bigint, rows_duplicate bigint, rows_rejected bigint, "
        "rows_accepted bigint, rows_loaded bigint",
    )


def loaded_warehouse(spark: SparkSession, warehouse: "Warehouse | str", target: str) -> Warehouse:
    """The warehouse as later jobs see it after loads into ``target``."""
    return with_loaded_parts(as_warehouse(spark, warehouse), target)


def table_counts(wh: Warehouse, tables: list[str]) -> DataFrame:
    """Row count per table (``table_name``, ``rows_after``)."""
    parts = [wh.table(t).agg(F.count(F.lit(1)).alias("rows_after")).select(F.lit(t).alias("table_name"), "rows_after")
             for t in tables]
    return reduce(DataFrame.unionByName, parts)

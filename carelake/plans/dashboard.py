"""Datasets behind the report pages: tiles, slices and the one-job refresh."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.exprs import flag_count, length_of_stay, pct, rounded_ratio, to_date_param
from carelake.plans import analytics, profiling, runlog
from carelake.plans.analytics import _department_report, rate_by_department
from carelake.schemas import DEPARTMENT_NAMES
from carelake.warehouse import Warehouse, as_warehouse, new_version_path, run_together, scratch_path


def executive_kpis(spark: SparkSession, warehouse: "Warehouse | str") -> DataFrame:
    """Headline tiles: stays, readmission rate, high-risk patients, mean stay, last load run."""
    wh = as_warehouse(spark, warehouse)
    los = length_of_stay()
    stays = wh.admissions.agg(
        F.count(F.lit(1)).alias("n"),
        flag_count().alias("r"),
        F.sum(los).alias("s"),
        F.count(los).alias("c"),
        F.count_distinct("patient_id").alias("p"),
    )
    last_run = wh.etl_run_log.agg(F.max("run_timestamp").alias("last_run_timestamp"))
    return stays.crossJoin(last_run).select(
        F.col("n").alias("total_admissions"),
        pct("r", "n").alias("readmission_rate_pct"),
        profiling.high_risk_count(F.col("p")).alias("high_risk_patients"),
        rounded_ratio("s", "c", 1).alias("avg_length_of_stay"),
        "last_run_timestamp",
    )


def admissions_by_type(spark: SparkSession, warehouse: "Warehouse | str") -> DataFrame:
    """Stays and share of all stays per admission type (null is its own type)."""
    adm = as_warehouse(spark, warehouse).admissions
    g = adm.groupBy("admission_type").agg(F.count(F.lit(1)).alias("admissions"))
    total = F.sum("admissions").over(Window.partitionBy())
    return g.select(
        "admission_type", "admissions", (F.col("admissions") * 100.0 / total).cast("double").alias("share_pct")
    ).orderBy(F.col("admissions").desc(), F.col("admission_type").asc_nulls_first())


def slice_admissions(
    adm: DataFrame,
    departments: DataFrame,
    start_date: "str | dt.date",
    end_date: "str | dt.date",
    department_names: list[str] | None = None,
) -> DataFrame:
    """Stays admitted between the two dates (inclusive) in the named departments."""
    names = department_names if department_names is not None else DEPARTMENT_NAMES
    chosen = departments.filter(F.col("department_name").isin(names)).select("department_id")
    in_range = adm.filter(
        F.col("admission_date").between(F.lit(to_date_param(start_date)), F.lit(to_date_param(end_date)))
    )
    return in_range.join(chosen, "department_id", "left_semi")


def sliced_readmission_by_department(
    spark: SparkSession,
    warehouse: "Warehouse | str",
    start_date: "str | dt.date" = dt.date(2024, 7, 1),
    end_date: "str | dt.date" = dt.date(2025, 6, 30),
    department_names: list[str] | None = None,
) -> DataFrame:
    """The department readmission report restricted to a date range and a set of departments."""
    wh = as_warehouse(spark, warehouse)
    sliced = slice_admissions(wh.admissions, wh.departments, start_date, end_date, department_names)
    return _department_report(rate_by_department(sliced, wh.departments))


def dashboard_datasets() -> dict[str, Callable[[SparkSession, "Warehouse | str"], DataFrame]]:
    """Every dataset the report pages show, by name."""
    return {
        "executive_kpis": executive_kpis,
        "monthly_trend": analytics.monthly_trend,
        "readmission_by_department": analytics.readmission_by_department,
        "admissions_by_type": admissions_by_type,
        "top_diagnoses": analytics.top_diagnoses,
        "readmission_by_age_group": analytics.readmission_by_age_group,
        "risk_tier_distribution": profiling.risk_tier_distribution,
        "patients_in_tier": profiling.patients_in_tier,
        "abnormal_lab_tests": analytics.abnormal_lab_tests,
        "load_run_history": runlog.load_run_history,
        "load_run_series": runlog.load_run_series,
        "load_kpis": runlog.load_kpis,
    }


def dashboard_refresh(
    spark: SparkSession, warehouse: "Warehouse | str", output_dir: str | None = None
) -> DataFrame:
    """Recompute every report dataset and write each as a Parquet table below ``output_dir``.

    Each refresh writes a new version folder, so readers of an earlier
    refresh are never disturbed.  The datasets are written as concurrent
    jobs.  Returns one row per dataset with its location and row count, read
    back from what was written.
    """
    wh = as_warehouse(spark, warehouse)
    out = new_version_path((output_dir or scratch_path(spark, "dashboard")).rstrip("/"), "refresh")

    def write(name: str, build: Callable[[SparkSession, Warehouse], DataFrame]) -> Callable[[], int]:
        def run() -> int:
            build(spark, wh).write.mode("errorifexists").parquet(f"{out}/{name}")
            return spark.read.parquet(f"{out}/{name}").count()

        return run

    counts = run_together({name: write(name, build) for name, build in dashboard_datasets().items()})
    rows = [(name, f"{out}/{name}", count) for name, count in counts.items()]
    return spark.createDataFrame(rows, "dataset string, location string, row_count bigint")

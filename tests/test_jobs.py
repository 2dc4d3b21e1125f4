"""Jobs that write: staging, seeding, exports, the report refresh and the nightly run."""

from __future__ import annotations

from pyspark.sql import functions as F

from carelake.plans import jobs
from carelake.plans.dashboard import dashboard_refresh
from carelake.schemas import DEPARTMENT_NAMES, WAREHOUSE_SCHEMAS
from carelake.sources.raw import read_staging
from tests.conftest import data_dir


def test_staging_holds_every_line(spark, scratch):
    staged = {r.source_name: r.rows_staged for r in jobs.stage_extracts(spark, data_dir("odd"), scratch).collect()}
    for source, n in staged.items():
        raw = spark.read.parquet(f"{data_dir('odd')}/{source}_raw.parquet")
        lines = read_staging(spark, scratch, source)
        assert raw.count() == n == lines.count()
        assert lines.select("extract_seq").exceptAll(raw.select("extract_seq")).count() == 0


def test_only_empty_dimensions_are_seeded(spark, scratch):
    for table in ("departments", "doctors"):
        spark.createDataFrame([], WAREHOUSE_SCHEMAS[table]).write.parquet(f"{scratch}/{table}.parquet")
    # Made-up doctors for the test.
    roster = spark.createDataFrame([("D1", "Ada", "One", "None such"), ("D2", "Bo", "Two", "None such")],
                                   "source_doctor_id string, first_name string, last_name string, specialization string")
    got = jobs.seed_dimensions(spark, scratch, f"{scratch}/out", roster).collect()
    assert sorted(map(tuple, got)) == [("departments", len(DEPARTMENT_NAMES), len(DEPARTMENT_NAMES)), ("doctors", 2, 2)]
    assert {r.rows_added for r in jobs.seed_dimensions(spark, data_dir("odd"), f"{scratch}/again", roster).collect()} == {0}


def test_export_counts_rows_with_line_breaks(spark, scratch):
    patients = spark.read.parquet(f"{data_dir('odd')}/patients.parquet").limit(4)
    patients.withColumn("address", F.lit('1 "Old"\nRoad, Ulm')).write.parquet(f"{scratch}/patients.parquet")
    got = jobs.export_tables(spark, scratch, f"{scratch}/out", ("patients",)).collect()
    assert sorted(map(tuple, got)) == [("patients", "csv", 4), ("patients", "json", 4)]


def test_refresh_writes_every_dataset(spark, scratch):
    got = {r.dataset: r for r in dashboard_refresh(spark, data_dir("odd"), scratch).collect()}
    labs = spark.read.parquet(f"{data_dir('odd')}/lab_results.parquet").filter("result_value is not null")
    assert got["abnormal_lab_tests"].row_count == labs.select("test_name").distinct().count()
    assert got["executive_kpis"].row_count == 1
    for r in got.values():
        assert spark.read.parquet(r.location).count() == r.row_count


def test_nightly_reports_include_the_new_stays(spark, scratch):
    folder = data_dir("sf0.001")
    got = {r.dataset: r.row_count for r in jobs.nightly_load_and_report(spark, folder, scratch).collect()}
    assert got["loaded:admissions"] > 0
    location = next(p for p in spark.read.parquet(f"{scratch}/reports/*/executive_kpis").inputFiles())
    before = spark.read.parquet(f"{folder}/admissions.parquet").count()
    assert spark.read.parquet(location).first().total_admissions == before + got["loaded:admissions"]

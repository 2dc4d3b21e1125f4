"""Loading: new rows only, consecutive keys, re-delivered labs, orphans, reruns and audit rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carelake.operators import loading
from carelake.operators.cleaning import clean_lab_results
from carelake.plans.jobs import load_patients_incremental
from carelake.plans.pipeline import loaded_warehouse, run_etl, table_counts
from carelake.schemas import WAREHOUSE_SCHEMAS, raw_schema
from carelake.sources.raw import read_extracts
from carelake.warehouse import Warehouse
from tests.conftest import data_dir

NOW = dt.datetime(2025, 7, 1, 2, 0, 0)


def test_surrogate_keys_are_consecutive(spark):
    folder = data_dir("odd")
    wh = Warehouse.at(spark, folder)
    keys = loading.assign_surrogate_keys(read_extracts(spark, folder)["patients"], wh.patients).collect()
    top = wh.patients.agg(F.max("patient_id")).first()[0]
    ordered = sorted(keys, key=lambda r: r.extract_seq)
    assert [r.surrogate_key for r in ordered] == list(range(top + 1, top + 1 + len(ordered)))


def test_lab_occurrences_against_stored_rows(spark):
    # Made-up lab lines for the test: three deliveries of one result, one of another.
    lines = [(i, "A1", "Hb", "2024-01-02", "5.0", "g/dL", "1 - 4") for i in (1, 2, 3)]
    lines.append((4, "A1", "Hb", "2024-01-03", "3.0", "g/dL", "1 - 4"))
    raw = spark.createDataFrame(lines, raw_schema("lab_results"))
    stays = spark.createDataFrame(
        [(7, "A1", 1, 1, 1, dt.date(2024, 1, 1), None, "Elective", None, "I10", False, None, NOW)],
        WAREHOUSE_SCHEMAS["admissions"])
    held = spark.createDataFrame(
        [(100, 7, "Hb", dt.date(2024, 1, 2), Decimal("5"), "g/dL", Decimal("1"), Decimal("4"), True, NOW)],
        WAREHOUSE_SCHEMAS["lab_results"])
    resolved = loading.resolve_labs(clean_lab_results(raw), stays)
    added = loading.new_lab_results(resolved, held, NOW).orderBy("lab_result_id").collect()
    # One equal row is already stored, so two of the three deliveries are new, plus the other result.
    assert [(r.lab_result_id, str(r.result_value), r.is_abnormal) for r in added] == [
        (101, "5.000", True), (102, "5.000", True), (103, "3.000", False)]
    stored = held.unionByName(loading.new_lab_results(resolved, held, NOW))
    assert loading.new_lab_results(resolved, stored, NOW).count() == 0


def test_unresolved_lines_are_orphans(spark):
    # Made-up lab lines for the test: one stay number is unknown, one is padded but known.
    raw = spark.createDataFrame(
        [(1, "A404", "Hb", "2024-01-02", "5", None, None), (2, " A1 ", "Hb", "2024-01-02", "5", None, None)],
        raw_schema("lab_results"))
    stays = spark.createDataFrame(
        [(7, "A1", 1, 1, 1, dt.date(2024, 1, 1), None, "Elective", None, "I10", False, None, NOW)],
        WAREHOUSE_SCHEMAS["admissions"])
    got = {r.extract_seq: (r.admission_id, r.orphan_reason)
           for r in loading.resolve_labs(clean_lab_results(raw), stays).collect()}
    assert got == {1: (None, "Unresolved admission_id"), 2: (7, None)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rerun_adds_nothing_and_logs(spark, scratch, scale):
    folder = data_dir(scale)
    first = {r.source_name: r for r in run_etl(spark, folder, folder, scratch, run_time=NOW).collect()}
    for r in first.values():
        assert r.rows_extracted == r.rows_accepted + r.rows_rejected + r.rows_duplicate
        assert r.rows_loaded <= r.rows_accepted
    wh = loaded_warehouse(spark, folder, scratch)
    counts = {r.table_name: r.rows_after for r in table_counts(wh, ["patients", "admissions", "lab_results"]).collect()}
    base = Warehouse.at(spark, folder)
    for table in ("patients", "admissions", "lab_results"):
        assert counts[table] == base.table(table).count() + first[table].rows_loaded
        key = WAREHOUSE_SCHEMAS[table].fields[0].name
        assert wh.table(table).select(key).distinct().count() == counts[table]
    second = run_etl(spark, folder, folder, scratch, run_time=NOW + dt.timedelta(hours=1)).collect()
    assert all(r.rows_loaded == 0 for r in second)
    log = loaded_warehouse(spark, folder, scratch).etl_run_log
    runs = log.filter(F.col("run_timestamp") >= F.lit(NOW)).orderBy("run_timestamp").collect()
    assert [(r.pipeline_stage, r.status) for r in runs] == [("FULL", "SUCCESS"), ("FULL", "SUCCESS")]
    assert runs[0].rows_loaded == sum(r.rows_loaded for r in first.values())


def test_failed_run_is_logged(spark, scratch):
    folder = data_dir("sf0.001")
    with pytest.raises(FileNotFoundError):
        run_etl(spark, scratch + "/no-extracts-here", folder, scratch, run_time=NOW)
    log = loaded_warehouse(spark, folder, scratch).etl_run_log.filter(F.col("run_timestamp") == F.lit(NOW)).collect()
    assert len(log) == 1 and log[0].status == "FAILED"
    assert (log[0].rows_extracted, log[0].rows_loaded, log[0].rows_rejected) == (0, 0, 0)
    assert "not found" in log[0].error_message


@pytest.mark.parametrize("last_written", ["patients", "admissions", "lab_results", "quarantine", "etl_run_log"])
def test_load_that_fails_after_a_write_adds_nothing(spark, scratch, last_written):
    folder = data_dir("sf0.001")
    tables = ["patients", "admissions", "lab_results"]

    def fail(table):
        if table == last_written:
            raise RuntimeError("disk full " + "x" * 3000)

    with pytest.raises(RuntimeError):
        run_etl(spark, folder, folder, scratch, run_time=NOW, after_write=fail)
    after = loaded_warehouse(spark, folder, scratch)
    assert table_counts(after, tables).collect() == table_counts(Warehouse.at(spark, folder), tables).collect()
    log = after.etl_run_log.filter(F.col("run_timestamp") == F.lit(NOW)).collect()
    assert [(r.status, r.rows_loaded, len(r.error_message)) for r in log] == [("FAILED", 0, 3010)]
    if last_written == "lab_results":
        loaded = {r.source_name: r.rows_loaded for r in run_etl(spark, folder, folder, scratch, run_time=NOW).collect()}
        clean = {r.source_name: r.rows_loaded for r in run_etl(spark, folder, folder, f"{scratch}/other").collect()}
        assert loaded == clean and loaded["lab_results"] > 0


def test_loading_patients_reads_no_lab_results(spark, scratch):
    # The folder holds no lab tables, so reading them would fail.
    folder = f"{scratch}/tables"
    for name in ("patients", "patients_raw"):
        spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    assert load_patients_incremental(spark, folder, f"{scratch}/out").count() > 0
    assert load_patients_incremental(spark, folder, f"{scratch}/out").count() == 0


def test_lines_of_a_busy_stay_are_split(spark):
    # Made-up lab lines for the test: one stay has nearly all of them.
    lines = spark.range(0, 200_000, 1, 8).select(
        F.col("id").alias("extract_seq"), F.when(F.col("id") % 50 == 0, F.concat(F.lit("A"), "id")).otherwise("A1").alias(
            "source_admission_id"), F.lit(True).alias("accepted"), F.sha2(F.col("id").cast("string"), 256).alias("test_name"))
    stays = spark.range(0, 200_000).select(F.concat(F.lit("A"), "id").alias("source_admission_id"), F.col("id").alias("admission_id"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        resolved = loading.resolve_labs(lines, stays)
        rows = resolved.collect()
        assert "skew=true" in resolved._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert len(rows) == 200_000
    assert all(r.admission_id == int(r.source_admission_id[1:]) for r in rows)


def test_stored_decimals_are_rounded_once(spark):
    # Made-up values for the test, just below and at a half.
    df = spark.createDataFrame([(1, 1.00049999999), (2, 2.0005)], "extract_seq long, result_value double").select(
        "*", F.lit(None).cast("string").alias("orphan_reason"), F.lit(1).alias("admission_id"), F.lit("Hb").alias("test_name"),
        F.lit(NOW).cast("date").alias("test_date"), F.lit("g").alias("result_unit"), F.lit(None).cast("double").alias(
            "reference_min"), F.lit(None).cast("double").alias("reference_max"), F.lit(False).alias("is_abnormal"))
    assert [str(r.result_value) for r in loading.lab_rows(df).orderBy("extract_seq").collect()] == ["1.000", "2.001"]


def test_many_copies_of_one_line(spark):
    from carelake.functions.rows import repeat_rows

    df = spark.createDataFrame([(1, 1, 5), (2, 3, 2), (3, 1, 2_500_000)], "id long, lo long, hi long")
    got = repeat_rows(df, "lo", "hi", "k")
    counts = {r.id: r.n for r in got.groupBy("id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {1: 5, 3: 2_500_000}
    assert got.filter("id = 3").agg(F.min("k"), F.max("k"), F.countDistinct("k")).first() == (1, 2_500_000, 2_500_000)

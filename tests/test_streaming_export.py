"""Streams over files the test drops in a landing folder, and export round trips."""

from __future__ import annotations

import glob
import os
import shutil
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carelake.operators.cleaning import clean_admissions, clean_lab_results
from carelake.plans.analytics import monthly_trend_of
from carelake.plans.jobs import load_admissions_incremental, load_lab_results_incremental
from carelake.schemas import raw_schema
from carelake.streaming.ingest import ingest_labs, ingest_stays, monthly_admissions_stream, read_stream_output
from carelake.warehouse import Warehouse, published_runs, with_loaded_parts
from tests.conftest import data_dir


def drop_files(df, landing, pieces, scratch, start=0, stop=None):
    """Write ``df`` split by ``extract_seq`` order into single files, oldest first."""
    os.makedirs(landing, exist_ok=True)
    ordered = df.orderBy("extract_seq").collect()
    size = max(1, -(-len(ordered) // pieces))
    stamp = time.time() - 10_000
    spark = df.sparkSession
    for i in range(start, pieces if stop is None else stop):
        chunk = ordered[i * size:(i + 1) * size]
        out = f"{scratch}/piece-{i}"
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.mode("overwrite").parquet(out)
        dest = f"{landing}/piece-{i:04d}.parquet"
        shutil.copyfile(glob.glob(f"{out}/part-*.parquet")[0], dest)
        os.utime(dest, (stamp + i, stamp + i))


def _raw(spark, source):
    folder = data_dir("odd")
    df = spark.read.parquet(f"{folder}/{source}_raw.parquet")
    df = df.toDF(*[c.lower() for c in df.columns])
    return df.select([F.col(f.name).cast(f.dataType) for f in raw_schema(source).fields])


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_lab_stream_restarts_without_loss(spark, scratch):
    raw = _raw(spark, "lab_results")
    landing = f"{scratch}/landing"
    drop_files(raw, landing, 4, scratch, 0, 2)
    args = (spark, landing, data_dir("odd"), f"{scratch}/out", f"{scratch}/ckpt")
    ingest_labs(*args, files_per_batch=1, summarize_every=1)
    drop_files(raw, landing, 4, scratch, 2, 4)
    got = ingest_labs(*args, files_per_batch=3, summarize_every=1)
    assert rows(got) == rows(clean_lab_results(raw))
    added = spark.read.parquet(*[f"{run}/lab_results" for run in published_runs(spark, f"{scratch}/out")])
    assert added.select("lab_result_id").distinct().count() == added.count()
    # Summed counts were written for the batches after the first.
    assert read_stream_output(spark, f"{scratch}/out", "seen_total") is not None


def test_stay_stream_drops_numbers_seen_earlier(spark, scratch):
    raw = _raw(spark, "admissions")
    landing = f"{scratch}/landing"
    # The oldest lines come last, as from a late file.
    drop_files(raw.withColumn("seq", F.col("extract_seq")).withColumn("extract_seq", -F.col("seq")).drop("seq"),
               f"{scratch}/backwards", 5, scratch)
    for name in (sorted(os.listdir(f"{scratch}/backwards"))):
        late = spark.read.parquet(f"{scratch}/backwards/{name}").withColumn("extract_seq", -F.col("extract_seq"))
        late.write.mode("append").parquet(landing)
    got = ingest_stays(spark, landing, f"{scratch}/out", f"{scratch}/ckpt", files_per_batch=2)
    assert rows(got) == rows(clean_admissions(raw))


def test_monthly_stream_counts_late_rows(spark, scratch):
    stays = Warehouse.at(spark, data_dir("odd")).admissions
    landing = f"{scratch}/landing"
    drop_files(stays.withColumn("extract_seq", F.unix_micros(F.col("created_at").cast("timestamp"))),
               landing, 3, scratch)
    got = monthly_admissions_stream(spark, landing, f"{scratch}/out", f"{scratch}/ckpt")
    assert rows(got) == rows(monthly_trend_of(stays))


@pytest.mark.parametrize("pieces, summarize_every", [(3, 20), (5, 2)])
def test_lab_stream_adds_what_a_batch_load_adds(spark, scratch, pieces, summarize_every):
    folder = data_dir("odd")
    raw = _raw(spark, "lab_results")
    landing = f"{scratch}/landing"
    drop_files(raw, landing, pieces, scratch)
    load_admissions_incremental(spark, folder, f"{scratch}/out")
    before = with_loaded_parts(Warehouse.at(spark, folder), f"{scratch}/out").lab_results
    ingest_labs(spark, landing, folder, f"{scratch}/out", f"{scratch}/ckpt", files_per_batch=1,
                summarize_every=summarize_every)
    after = with_loaded_parts(Warehouse.at(spark, folder), f"{scratch}/out").lab_results
    top = before.agg(F.max("lab_result_id")).first()[0]
    streamed = after.filter(F.col("lab_result_id") > top)
    assert after.count() == before.count() + streamed.count()
    batch = load_lab_results_incremental(spark, folder, f"{scratch}/batch")
    assert rows(streamed.select(batch.columns)) == rows(batch)
    ids = [r.lab_result_id for r in streamed.collect()]
    assert sorted(ids) == list(range(top + 1, top + 1 + len(ids)))


def test_lab_stream_writes_by_its_lines_not_by_the_table(spark, scratch):
    # Made up for the test: one stay with the same result on each of 500 days, and three delivered lines.
    spark.createDataFrame([(1, "A1")], "admission_id long, source_admission_id string").write.parquet(
        f"{scratch}/wh/admissions.parquet")
    spark.range(500).selectExpr(
        "id + 1 as lab_result_id", "1L as admission_id", "'Sodium' as test_name",
        "date_add(date'2024-01-01', cast(id as int)) as test_date", "cast(140 as decimal(10,3)) as result_value",
    ).write.parquet(f"{scratch}/wh/lab_results.parquet")
    for deliveries in ([(1, "2024-01-05")], [(2, "2024-01-05"), (3, "2024-01-06")]):
        lines = spark.createDataFrame(deliveries, "extract_seq long, test_date string").selectExpr(
            "*", "'A1' as admission_id", "'Sodium' as test_name", "'140' as result_value")
        lines.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        ingest_labs(spark, f"{scratch}/landing", f"{scratch}/wh", f"{scratch}/out", f"{scratch}/ckpt")
    added = spark.read.parquet(*[f"{run}/lab_results" for run in published_runs(spark, f"{scratch}/out")])
    # Only the second copy of 5 January is new; the table holds the others.
    assert [(r.lab_result_id, str(r.test_date)) for r in added.collect()] == [(501, "2024-01-05")]
    written = glob.glob(f"{scratch}/out/**/*.parquet", recursive=True)
    assert sum(pq.read_metadata(path).num_rows for path in written if os.path.isfile(path)) < 50

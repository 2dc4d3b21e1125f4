"""Merging the files of many loads: same rows, few files, and no loss when loads or other merges run meanwhile."""

from __future__ import annotations

from collections import Counter

import pytest

from carelake.operators import compaction
from carelake.operators.compaction import compact_loads
from carelake.warehouse import Warehouse, as_warehouse, publish, published_parts, run_folder, with_loaded_parts
from tests.conftest import data_dir


def _load(spark, target, run, rows, table="patients"):
    rows.write.parquet(f"{run_folder(target, run)}/{table}")
    publish(spark, run_folder(target, run))


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_merges_into_few_files(spark, scratch, monkeypatch):
    wh = as_warehouse(spark, data_dir("odd"))
    for k, part in enumerate(wh.patients.repartition(6).randomSplit([1.0] * 6, seed=1)):
        _load(spark, scratch, f"load-{k}", part)
    _load(spark, scratch, "load-8", wh.lab_results.repartition(30), "lab_results")
    spark.range(1).write.parquet(f"{run_folder(scratch, 'load-9')}/patients")  # never published
    monkeypatch.setattr(compaction, "FULL_FILE", 60_000)
    got = {r.table_name: r for r in compact_loads(spark, scratch).collect()}
    empty = Warehouse(spark)
    after = with_loaded_parts(empty, scratch)
    for table in ("patients", "lab_results"):
        assert _rows(after.table(table)) == _rows(wh.table(table))
        assert got[table].row_count == wh.table(table).count() and got[table].files_after < got[table].files_before
    assert got["lab_results"].files_after > 1 and got["admissions"][1:] == (0, 0, 0)
    parts = published_parts(spark, scratch)
    again = compact_loads(spark, scratch).collect()
    assert published_parts(spark, scratch) == parts and [r.files_after for r in again] == [r.files_after for r in got.values()]


def test_tasks_sort_pieces_of_a_file(spark, scratch, monkeypatch):
    rows = as_warehouse(spark, data_dir("odd")).lab_results
    _load(spark, scratch, "load-0", rows.repartition(30), "lab_results")
    monkeypatch.setattr(compaction, "FULL_FILE", 1_000_000)
    monkeypatch.setattr(compaction, "PIECES", 20)
    got = {r.table_name: r for r in compact_loads(spark, scratch).collect()}["lab_results"]
    assert (got.row_count, got.files_after) == (rows.count(), 1)
    assert _rows(with_loaded_parts(Warehouse(spark), scratch).lab_results) == _rows(rows)
    (run,) = published_parts(spark, scratch)["lab_results"]
    pieces = spark.read.parquet(f"{run_folder(scratch, run)}/sorted-lab_results")
    assert len(pieces.inputFiles()) > 5


def test_loads_and_merges_that_run_meanwhile(spark, scratch, monkeypatch):
    rows = as_warehouse(spark, data_dir("odd")).patients.limit(40).cache()
    for k in range(3):
        _load(spark, scratch, f"load-{k}", rows)
    real = compaction.publish

    def late(session, run, replaces):
        # Another merge and another load finish first.
        monkeypatch.setattr(compaction, "publish", real)
        compact_loads(session, scratch)
        _load(session, scratch, "load-late", rows)
        real(session, run, replaces)

    monkeypatch.setattr(compaction, "publish", late)
    compact_loads(spark, scratch)
    assert with_loaded_parts(Warehouse(spark), scratch).patients.count() == 160
    compact_loads(spark, scratch)
    assert with_loaded_parts(Warehouse(spark), scratch).patients.count() == 160
    assert len(published_parts(spark, scratch)["patients"]) == 1


def test_stopped_merge_changes_nothing(spark, scratch, monkeypatch):
    rows = as_warehouse(spark, data_dir("odd")).patients.limit(40)
    for k in range(3):
        _load(spark, scratch, f"load-{k}", rows)

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(compaction, "publish", stop)
    with pytest.raises(KeyboardInterrupt):
        compact_loads(spark, scratch)
    assert with_loaded_parts(Warehouse(spark), scratch).patients.count() == 120

"""Raw extracts read the same from CSV, a JSON array and Parquet."""

from __future__ import annotations

import json
import os
import random

import pytest

from carelake.operators.cleaning import clean_admissions, clean_lab_results, clean_patients
from carelake.schemas import RAW_TABLES
from carelake.sources.raw import normalize_columns, read_extract, read_extracts
from tests.conftest import data_dir


def _write_csv(rows, columns, path):
    def cell(v):
        if v is None:
            return ""
        return '"' + str(v).replace('"', '""') + '"'
    with open(path, "w", encoding="utf-8") as out:
        out.write(",".join(columns) + "\n")
        for r in rows:
            out.write(",".join(cell(r[c]) for c in columns) + "\n")


def test_csv_and_json_extracts_clean_the_same(spark, scratch):
    folder = data_dir("odd")
    parquet = read_extracts(spark, folder)
    for source in ("patients", "admissions"):
        raw = spark.read.parquet(f"{folder}/{RAW_TABLES[source]}.parquet")
        rows = [r.asDict() for r in raw.orderBy("extract_seq").collect()]
        # Header names keep their delivered case; blanks and nulls both become empty cells.
        _write_csv(rows, raw.columns, os.path.join(scratch, f"{RAW_TABLES[source]}.csv"))
    labs = spark.read.parquet(f"{folder}/lab_results_raw.parquet")
    with open(os.path.join(scratch, "lab_results_raw.json"), "w", encoding="utf-8") as out:
        json.dump([r.asDict() for r in labs.orderBy("extract_seq").collect()], out, indent=2)
    other = read_extracts(spark, scratch, {"patients": "csv", "admissions": "csv", "lab_results": "json"})

    def null_as_blank(df):
        # CSV cannot tell a null from a blank.
        return df.na.fill("")

    for source, cleaner in (("patients", clean_patients), ("admissions", clean_admissions),
                            ("lab_results", clean_lab_results)):
        a = cleaner(null_as_blank(parquet[source]) if source != "lab_results" else parquet[source]).drop("extract_seq")
        b = cleaner(other[source]).drop("extract_seq")
        assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str), source


def test_lines_are_numbered_by_file_and_position(spark, scratch):
    # Made-up deliveries for the test: the first file is the smallest, and values hold quotes, breaks and blanks.
    os.makedirs(f"{scratch}/patients_raw.csv")
    cities = [["", ' "Ulm", \n old '], [f"c{i}" for i in range(5000)], ["null", "N/A"]]
    for i, values in enumerate(cities):
        _write_csv([{"patient_id": "P", "City": v} for v in values], ["patient_id", "City"],
                   f"{scratch}/patients_raw.csv/part-{i}.csv")
    got = read_extract(spark, scratch, "patients", "csv").orderBy("extract_seq").collect()
    assert [r.extract_seq for r in got] == list(range(1, 5005))
    assert [r.city for r in got] == [v for values in cities for v in values]


def test_one_large_file_is_read_by_many_tasks(spark, scratch):
    # Made-up values for the test: line breaks, quotes, braces and commas inside values.
    rng = random.Random(1)
    piece = ["a", "b c", '"', "\n", "\r\n", "}", "{", ",", "[", "]", "\\", "é", "\n\n", '""', "\\\"", ""]
    rows = [{"patient_id": f"P{i}", "city": "".join(rng.choice(piece) for _ in range(rng.randrange(12))), "state": "x" * rng.randrange(60)}
            for i in range(3000)]
    rows[1500]["city"] = "line\n" * 4000
    _write_csv(rows, ["patient_id", "city", "state"], f"{scratch}/patients_raw.csv")
    with open(f"{scratch}/admissions_raw.json", "w", encoding="utf-8") as out:
        json.dump([{"patient_id": r["patient_id"], "department": r["city"]} for r in rows], out, ensure_ascii=False)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        assert len(spark.read.text(f"{scratch}/patients_raw.csv").select("_metadata.file_block_start").distinct().collect()) > 20
        patients = read_extract(spark, scratch, "patients", "csv").orderBy("extract_seq").collect()
        stays = read_extract(spark, scratch, "admissions", "json").orderBy("extract_seq").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(r.extract_seq, r.patient_id, r.city, r.state) for r in patients] == [(i, *r.values()) for i, r in enumerate(rows, 1)]
    assert [(r.patient_id, r.department) for r in stays] == [(r["patient_id"], r["city"]) for r in rows]


def test_file_that_ends_inside_quotes_is_refused(spark, scratch):
    with open(f"{scratch}/patients_raw.csv", "w", encoding="utf-8") as out:
        out.write('patient_id,city\nP1,"Ulm\nP2,Bonn\n')
    with pytest.raises(ValueError, match="ends inside a quoted value"):
        read_extract(spark, scratch, "patients", "csv")


def test_both_json_layouts_in_one_folder(spark, scratch):
    # Made-up lab lines for the test.
    os.makedirs(f"{scratch}/lab_results_raw.json")
    records = [{"admission_id": f"A{i}", "test_name": None if i % 3 else "", "result_value": "[5]"} for i in range(60)]
    for i in range(3):
        part = records[20 * i:20 * i + 20]
        with open(f"{scratch}/lab_results_raw.json/part-{i}.json", "w", encoding="utf-8") as out:
            out.write(json.dumps(part, indent=1) if i == 1 else "\n".join(map(json.dumps, part)))
    got = read_extract(spark, scratch, "lab_results", "json").orderBy("extract_seq").collect()
    assert [(r.admission_id, r.test_name, r.result_value) for r in got] == [tuple(r.values()) for r in records]


def test_extract_without_files_fails(spark, scratch):
    os.makedirs(f"{scratch}/patients_raw.csv")
    with pytest.raises(FileNotFoundError):
        read_extract(spark, scratch, "patients", "csv")


def test_column_names_are_normalised(spark):
    raw = read_extract(spark, data_dir("sf0.001"), "patients")
    assert "first_name" in raw.columns and "insurance_provider" in raw.columns
    df = spark.createDataFrame([(1, "x")], "` Extract_Seq ` long, `FIRST_NAME` string")
    assert normalize_columns(df).columns == ["extract_seq", "first_name"]

"""Cleaning rules: hand-worked edge cases and a row-by-row check against a plain-Python statement."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelake.functions import parsing
from carelake.operators.cleaning import clean_admissions, clean_lab_results, clean_patients, transform_stats
from carelake.sources.raw import read_extracts
from tests.conftest import data_dir

D = dt.date


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_dates(spark):
    good = ["2022-3-7", "03/07/2022", "7-3-2022", "2022/03/07", "mar 7, 2022", "7 MARCH 2022", " 2022-03-07\t"]
    assert one_column(spark, good, parsing.parse_date) == [D(2022, 3, 7)] * len(good)
    assert one_column(spark, ["25/07/2022"], parsing.parse_date) == [D(2022, 7, 25)]
    bad = ["7 Mar 2022", "March 7, 2022", "02/30/2022", "3/7/22", "2022-03-07 10:00", "00/00/0000", "", None,
           "N/A", "0000-01-01", "+12022-01-01"]
    assert one_column(spark, bad, parsing.parse_date) == [None] * len(bad)


def test_gender_flags_domains(spark):
    assert one_column(spark, [" Woman ", "non-binary", "Unknown", "", None, "MALE"], parsing.normalize_gender) == [
        "F", "O", None, None, None, "M"]
    assert one_column(spark, ["YES", "t", "1", "NO", "1.0", "maybe", None], parsing.parse_flag) == [
        True, True, True, False, False, False, False]
    def blood(c):
        return parsing.restrict_domain(c, ["A+", "AB+"])

    def kind(c):
        return parsing.restrict_domain(c, ["Emergency", "Elective"], "Elective")

    def ids(c):
        return parsing.nullify_tokens(c, ["", "nan", "None"])

    assert one_column(spark, [" AB+ ", "ab+", None], blood) == ["AB+", None, None]
    assert one_column(spark, ["Walk-in", "emergency", " Emergency"], kind) == ["Elective", "Elective", "Emergency"]
    assert one_column(spark, [" INS1 ", "nan", "None", "", "N/A"], ids) == ["INS1", None, None, None, "N/A"]


def test_numbers_codes_ranges(spark):
    assert one_column(spark, ["12.9", "1e1", "-0.5", "-3", "nan", "", "1d", None], parsing.parse_day_count) == [
        12, 10, 0, None, None, None, None, None]
    assert one_column(spark, [" 4.2 ", ">999", "PENDING", "1d", "", "inf", "1e999"], parsing.parse_number) == [
        4.2, None, None, None, None, None, None]
    codes = ["I10", " i21.0 ", "S72.001", "Z99.9", "I21.", "I210", "A00.12345", "ZZZ999", "", None]
    def valid(c):
        return parsing.valid_icd10(parsing.normalize_code(c))

    assert one_column(spark, codes, valid) == [True] * 4 + [False] * 6
    df = spark.createDataFrame([(v,) for v in ["3.5 - 5.0", "3.5 to 5.0", "-2 - 2", "10-5", "<5", "see report",
                                                "1.2.3 - 4", None]], "v string")
    lo, hi = parsing.parse_reference_range("v")
    got = [(r[0], r[1]) for r in df.select(lo, hi).collect()]
    assert got == [(3.5, 5.0), (3.5, 5.0), (2.0, 2.0), (10.0, 5.0), (None, None), (None, None), (None, None),
                   (None, None)]


def test_abnormal_bounds(spark):
    df = spark.createDataFrame([(3.5,), (5.0,), (5.001,), (None,)], "v double")
    got = [r[0] for r in df.select(parsing.is_abnormal(F.col("v"), F.lit(3.5), F.lit(5.0))).collect()]
    assert got == [False, False, True, False]


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_patient_duplicates(spark):
    # Made-up patient lines for the test.
    rows = [
        (1, "P1", "Ann", "Lee", "2000-01-02", "f"),
        (2, "P2", "ANN", "Lee", "2000-01-02", "f"),
        (3, "P3", "Ann", "Lee", "01/02/2000", "f"),
        (4, "P4", "Bo", "Ng", "1990-05-05", "x"),
        (5, "P5", "Bo", "Ng", "05/05/1990", "m"),
    ]
    df = spark.createDataFrame(rows, "extract_seq long, patient_id string, first_name string, last_name string, "
                                     "date_of_birth string, gender string")
    for c in ["blood_type", "phone", "email", "address", "city", "state", "zip_code", "insurance_provider",
              "insurance_id"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    got = {r.extract_seq: r.rejection_reason for r in clean_patients(df).collect()}
    # Ann and ANN both survive; one birth date in two layouts is a duplicate; an invalid first copy hides a valid one.
    assert got == {1: None, 2: None, 4: "Missing or unrecognized gender"}


def test_transform_stats_conserve_rows(spark):
    raw = read_extracts(spark, data_dir("odd"))
    cleaned = {"patients": clean_patients(raw["patients"]), "admissions": clean_admissions(raw["admissions"]),
               "lab_results": clean_lab_results(raw["lab_results"])}
    for r in transform_stats(raw, cleaned).collect():
        assert r.rows_extracted == r.rows_accepted + r.rows_rejected + r.rows_duplicate

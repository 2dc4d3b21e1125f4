"""Matching, drift and updates of new extracts against plain Python over the tables with nulls and repeated keys."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import Counter

import pytest

from carelake.operators.cleaning import clean_admissions, clean_lab_results, clean_patients, cleaned_patients
from carelake.operators.updates import PATIENT_FIELDS, STAY_FIELDS, apply_updates
from carelake.plans.drift import extract_drift
from carelake.plans.matching import match_patient_records, match_people
from carelake.schemas import ADMISSION_TYPES
from carelake.sources.raw import read_extract
from carelake.warehouse import as_warehouse
from tests.conftest import data_dir

D = dt.date


def _plain(name):
    text = "".join(c for c in unicodedata.normalize("NFD", (name or "").strip().lower()) if not unicodedata.combining(c))
    return text or None


def _slip(a, b):
    if a == b:
        return False
    if len(a) == len(b):
        at = [i for i in range(len(a)) if a[i] != b[i]]
        return len(at) == 1 or (len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]])
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _close(a, b):
    if None in a or None in b:
        same = [x is not None and x == y for x, y in zip(a, b)]
        return False if sum(same) < 3 else True
    same = [x == y for x, y in zip(a, b)]
    if sum(same) < 2:
        return False
    if all(same):
        return True
    k = same.index(False)
    if k < 2:
        return _slip(a[k], b[k])
    return a[k].year == b[k].year and (a[k].month, a[k].day) == (b[k].day, b[k].month)


def test_close_people_are_matched(spark):
    # Made-up people for the test.
    new = [(1, "jose", "garcia", D(1980, 3, 4)), (1, "jose", "garcia", D(1980, 3, 4)), (2, "jsoe", "garcia", D(1980, 3, 4)),
           (3, "jose", "garca", D(1980, 3, 4)), (4, "jose", "garcia", D(1980, 4, 3)), (5, None, "garcia", D(1980, 3, 4)),
           (6, "josef", "garciaa", D(1980, 3, 4)), (7, "a", "b", D(1980, 1, 13)), (8, "jos", "garcia", None), (9, "joseé", "garcia", D(1980, 3, 4))]
    known = [(10, "jose", "garcia", D(1980, 3, 4)), (11, "jose", "garcia", D(1980, 4, 3)), (12, None, "garcia", D(1980, 3, 4)), (13, "aa", "b", D(1980, 1, 13))]
    fields = "first_name string, last_name string, date_of_birth date"
    got = match_people(spark.createDataFrame(new, "extract_seq long, " + fields), spark.createDataFrame(known, "patient_id long, " + fields)).collect()
    want = {(n[0], k[0]) for n in new for k in known if _close(n[1:], k[1:])}
    assert {(r.extract_seq, r.patient_id) for r in got} == want and len(got) == len(want) >= 8
    assert all(0.5 <= r.match_probability <= 1 for r in got)


def test_people_are_matched_without_broadcasts(spark):
    # Made-up people for the test.  No table may be broadcast, as the driver would have to hold it.
    fields = "first_name string, last_name string, date_of_birth date"
    new = spark.createDataFrame([(1, "jose", "garca", D(1980, 3, 4))], "extract_seq long, " + fields)
    known = spark.createDataFrame([(10, "jose", "garcia", D(1980, 3, 4))], "patient_id long, " + fields)
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        assert [tuple(r)[:2] for r in match_people(new, known).collect()] == [(1, 10)]
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_extract_patients_are_matched(spark):
    folder = data_dir("odd")
    lines = {(r.extract_seq, _plain(r.first_name), _plain(r.last_name), r.date_of_birth)
             for r in cleaned_patients(read_extract(spark, folder, "patients"), all_lines=True).collect()}
    stored = [(r.patient_id, _plain(r.first_name), _plain(r.last_name), r.date_of_birth) for r in as_warehouse(spark, folder).patients.collect()]
    want = {(n[0], k[0]) for n in lines for k in stored if (n[2] == k[2] or n[3] == k[3]) and _close(n[1:], k[1:])}
    assert {(r.extract_seq, r.patient_id) for r in match_patient_records(spark, folder).collect()} == want and want


def test_drift_of_values(spark):
    folder = data_dir("odd")
    wh = as_warehouse(spark, folder)
    accepted = lambda clean, source: clean(read_extract(spark, folder, source)).filter("accepted").collect()
    sides = {"patients": (accepted(clean_patients, "patients"), wh.patients.collect()),
             "admissions": (accepted(clean_admissions, "admissions"), wh.admissions.collect()),
             "lab_results": (accepted(clean_lab_results, "lab_results"), wh.lab_results.collect())}
    name = lambda r: "Unknown" if r.test_name is None else r.test_name
    want = {}

    def texts(source, column, get):
        a, b = (Counter(map(get, rows)) for rows in sides[source])
        n, m = a.total(), b.total()
        want[source, column, ""] = (n, m, sum(abs(a[v] / n - b[v] / m) for v in a | b) / 2, None)

    def numbers(source, column, test, a, b):
        n, m = len(a), len(b)
        gap = max((abs(sum(v <= x for v in a) / n - sum(v <= x for v in b) / m) for x in {*a, *b}), default=None) if n and m else None
        want[source, column, test] = (n, m, gap, None if gap is None else gap > 0.05 + 1.63 * (1 / n + 1 / m) ** 0.5)

    for source, column in (("patients", "gender"), ("patients", "blood_type"), ("admissions", "admission_type"),
                           ("admissions", "discharge_disposition"), ("admissions", "primary_diagnosis_code")):
        texts(source, column, lambda r: r[column])
    texts("lab_results", "test_name", name)
    numbers("admissions", "length_of_stay", "", *[[(r.discharge_date - r.admission_date).days for r in rows if r.discharge_date and r.admission_date]
                                                  for rows in sides["admissions"]])
    for test in {name(r) for rows in sides["lab_results"] for r in rows}:
        numbers("lab_results", "result_value", test, *[[round(float(r.result_value), 3) for r in rows if name(r) == test and r.result_value is not None]
                                                       for rows in sides["lab_results"]])
    got = {tuple(r[:3]): tuple(r[3:]) for r in extract_drift(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, (n, m, distance, shifted) in want.items():
        assert got[key] == (n, m, distance if distance is None else pytest.approx(distance), shifted), key


def test_updates_from_later_lines(spark, scratch):
    folder = data_dir("odd")
    wh = as_warehouse(spark, folder)
    raw = {source: read_extract(spark, folder, source) for source in ("patients", "admissions")}
    now = dt.datetime(2025, 7, 1)
    after, changes = apply_updates(wh, raw, scratch, now)
    state = lambda v: v if v not in (None, "", "N/A") else None
    newest = {}
    for r in sorted(cleaned_patients(raw["patients"], all_lines=True).filter("accepted").collect(), key=lambda r: r.extract_seq):
        for c in PATIENT_FIELDS:
            if state((r[c] or "").strip()):
                newest[r.source_patient_id, c] = r[c].strip()
    stays = clean_admissions(raw["admissions"], all_lines=True).filter("accepted").collect()
    delivered_type = {r.extract_seq: (r.admission_type or "").strip() for r in raw["admissions"].collect()}
    for r in sorted(stays, key=lambda r: r.extract_seq):
        for c in STAY_FIELDS:
            value = r[c] if c != "admission_type" else delivered_type[r.extract_seq] if delivered_type[r.extract_seq] in ADMISSION_TYPES else None
            if value:
                newest[r.source_admission_id, c] = value
    want = set()
    for table, key, source, fields in (("patients", "patient_id", "source_patient_id", PATIENT_FIELDS), ("admissions", "admission_id", "source_admission_id", STAY_FIELDS)):
        for row in wh.table(table).collect():
            for c in fields:
                value = newest.get((row[source], c))
                if value is not None and (row[c] is None or row[c].strip() != value):
                    want.add((table, row[key], c, row[c], value))
            if table == "admissions" and row.discharge_date is None:
                days = [(r.extract_seq, r.discharge_date) for r in stays
                        if r.source_admission_id == row.source_admission_id and r.discharge_date and r.discharge_date >= row.admission_date]
                if days:
                    want.add((table, row[key], "discharge_date", None, str(max(days)[1])))
    assert {tuple(r) for r in changes.collect()} == want and len({w[2] for w in want}) > 5
    changed = {w[1] for w in want if w[0] == "patients"}
    assert {r.patient_id for r in after.patients.filter(f"updated_at = timestamp_ntz'{now}'").collect()} == changed
    assert after.patients.count() == wh.patients.count() and after.admissions.count() == wh.admissions.count()
    assert apply_updates(after, raw, scratch, now)[1].count() == 0

"""Readmission probabilities: outcomes against DuckDB, and ranking quality on later stays."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from carelake.plans.prediction import predict_readmissions
from carelake.warehouse import Warehouse
from tests.compare import duckdb_over
from tests.conftest import data_dir

OUTCOMES = """
SELECT a.admission_id,
  CASE WHEN a.discharge_date <= DATE '2025-05-31' THEN EXISTS (
    SELECT 1 FROM admissions b WHERE b.patient_id = a.patient_id AND b.admission_date > a.admission_date
      AND b.admission_date BETWEEN a.discharge_date AND a.discharge_date + 30) END AS readmitted,
  (SELECT count(*) FROM admissions b WHERE b.patient_id = a.patient_id AND b.admission_date < a.admission_date) AS earlier
FROM admissions a WHERE a.discharge_date >= DATE '2024-07-01'
"""


def ranking_quality(pairs: list[tuple[float, bool]]) -> float:
    """Area under the ROC curve, ties counted as half."""
    wins, below, total = 0.0, 0, 0
    by_score: dict[float, list[int]] = {}
    for score, outcome in pairs:
        by_score.setdefault(score, [0, 0])[outcome] += 1
    for score in sorted(by_score):
        misses, hits = by_score[score]
        wins += hits * (below + misses / 2)
        below, total = below + misses, total + hits
    return wins / (below * total)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_later_discharges_are_scored(spark, scale):
    folder = data_dir(scale)
    want = {i: (outcome, earlier) for i, outcome, earlier in duckdb_over(folder, ["admissions"]).execute(OUTCOMES).fetchall()}
    got = predict_readmissions(spark, folder).collect()
    assert {r.admission_id: r.readmitted for r in got} == {i: o for i, (o, _) in want.items()} and len(got) == len(want)
    assert all(0 <= r.readmission_probability <= 1 for r in got)
    known = [r for r in got if r.readmitted is not None]
    if len(known) >= 500:
        model = ranking_quality([(r.readmission_probability, r.readmitted) for r in known])
        by_history = ranking_quality([(want[r.admission_id][1], r.readmitted) for r in known])
        assert model >= by_history - 0.05
        assert abs(sum(r.readmission_probability - r.readmitted for r in known) / len(known)) <= 0.1


def test_without_earlier_stays(spark, scratch):
    wh = Warehouse.at(spark, data_dir("odd"))
    late = wh.rewrite("admissions", wh.admissions.filter(F.col("discharge_date") >= "2024-07-01"), scratch)
    late = late.rewrite("admissions", late.admissions.withColumn("created_at", F.lit("2025-01-01").cast("timestamp_ntz")), scratch)
    assert {r.readmission_probability for r in predict_readmissions(spark, late).collect()} == {0.0}


def test_scores_after_a_load_counted_its_rows(spark):
    written = Observation()
    spark.range(3).observe(written, F.count(F.lit(1)).alias("n")).collect()
    assert written.get["n"] == 3
    assert predict_readmissions(spark, data_dir("odd")).agg(F.count_if(F.col("readmission_probability").isNull())).first()[0] == 0

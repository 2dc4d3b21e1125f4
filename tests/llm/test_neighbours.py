"""Nearest neighbours against brute force, with vectors that take no part."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from carelake.llm import neighbours


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VECTOR_SHARE", 700)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(2000, 12)).astype(np.float32).astype(float)
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(3000, None, 1), (3010, [], 1), (3020, [0.0] * 12, 1), (3030, [float("nan")] * 12, 1), (3040, [None] + [1.0] * 11, 1), (3050, [1.0, 2.0], 1), (None, [1.0] * 12, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    got = {}
    for r in neighbours.nearest_vectors(table, F.col("vec_id") % 50 == 0, 5).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    want = {}
    for q in range(0, 2000, 50):
        distances = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(2000), distances)) if i != q][:5]
        want[q] = [(k + 1, int(i), float(distances[i])) for k, i in enumerate(best)]
    assert {q: sorted(x) for q, x in got.items()} == want


def test_repeated_rows_count_once(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VECTOR_SHARE", 900)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 6)).astype(np.float32).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    other = (vectors[7] + 0.001).astype(np.float32).astype(float)
    # Copies of queries and of their neighbours, and an id with many different vectors near a query.
    rows += [rows[i] for i in range(0, 60) for _ in range(6)] + [(9, (other + k / 1000).astype(np.float32).tolist()) for k in range(30)]
    got = {}
    for r in neighbours.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id").isin(0, 7, 100), 10).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, round(r.score, 9)))
    for q in (0, 7, 100):
        nearest = {}
        for i, v in rows:
            if i != q:
                nearest[i] = min(nearest.get(i, np.inf), float(np.sqrt(((np.array(v, dtype=np.float32).astype(float) - vectors[q]) ** 2).sum())))
        best = sorted(nearest, key=lambda i: (nearest[i], i))[:10]
        assert sorted(got[q]) == [(k + 1, i, round(nearest[i], 9)) for k, i in enumerate(best)]


def test_too_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert [(r.query_id, r.vec_id) for r in neighbours.nearest_vectors(table, F.col("vec_id") == 0).collect()] == [(0, 1)]
    assert neighbours.nearest_vectors(table.limit(0), F.col("vec_id") == 0).count() == 0

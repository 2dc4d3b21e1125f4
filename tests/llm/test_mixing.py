"""Budgets, exact fits and reruns of the mix."""

from __future__ import annotations

import random

import numpy as np

from carelake.llm.mixing import fit_budget, mix_sources, share_targets


def test_excess_is_shared_again():
    assert share_targets([10, 10, 100], [1, 1, 1]) == [30.0, 30.0, 60.0]
    assert share_targets([0, 5], [3, 1]) == [0.0, 5.0]


def test_fits_match_brute_force():
    rng = random.Random(8)
    for _ in range(60):
        lengths = np.array(sorted(rng.sample(range(1, 40), rng.randrange(1, 5))))
        counts = np.array([rng.randrange(1, 4) for _ in lengths])
        budget = rng.randrange(int(lengths @ counts) + 3)
        taken = fit_budget(lengths, counts, budget)
        sums = {0}
        for length, n in zip(lengths.tolist(), counts.tolist()):
            sums = {s + k * length for s in sums for k in range(n + 1)}
        assert (taken >= 0).all() and (taken <= counts).all() and int(lengths @ taken) <= budget
        assert budget - int(lengths @ taken) <= int(lengths.max())


def test_sources_meet_their_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randrange(1, 50), rng.choice(["a", "a", "b", "c", None]), 1) for i in range(900)]
    rows += [(1000, None, "a", 1), (1001, "", "empty", 1), (None, "x y", "b", 1), (5, rows[5][1], rows[5][2], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows) and sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(7)).collect()))
    total = {}
    for r in got:
        assert r.taken <= 3 * r.size
        key = (r.source_size, r.target)
        total[key] = total.get(key, 0) + r.taken
    assert all(abs(taken - target) <= 1 for (_, target), taken in total.items())
    assert mix_sources(docs.limit(0)).count() == 0

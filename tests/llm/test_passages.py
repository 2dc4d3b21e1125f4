"""Repeated passages against a plain count of every window."""

from __future__ import annotations

import random
from collections import Counter

from carelake.llm.passages import remove_repeated_passages


def expected(texts, width):
    words = [(t or "").encode().split() for t in texts]
    counts = Counter(tuple(w[i : i + width]) for w in words for i in range(len(w) - width + 1))
    out = []
    for w in words:
        gone = {k for i in range(len(w) - width + 1) if counts[tuple(w[i : i + width])] > 1 for k in range(i, i + width)}
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


def test_matches_a_plain_count_of_windows(spark):
    rng = random.Random(5)
    passage = " ".join(rng.choice("abcdefgh") * 2 + str(rng.randrange(90)) for _ in range(12))
    texts = [" ".join(rng.choice(["é", "b c", "d", "E", "x1", "y2"]) for _ in range(rng.randrange(60))) for _ in range(40)]
    texts += [f"one two {passage} three\n{passage} end", f"start {passage}\t\x0b ", passage, None, "", " \n ", texts[3], texts[3]]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, texts[3], "clash"), (None, passage, None), (None, passage, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cuts string").repartition(5)
    got = remove_repeated_passages(docs, window=5).collect()
    want = [(r[0], *e) for r, e in zip(rows, expected([r[1] for r in rows], 5))]
    key = lambda r: (r[0] is None, r[0] or 0, r[3])
    assert sorted((tuple(r) for r in got), key=key) == sorted(want, key=key)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0

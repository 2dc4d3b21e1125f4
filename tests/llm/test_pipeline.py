"""The stages on a small table with odd rows: every decision takes effect.

The personal data here is made up for the tests.
"""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark):
    rng = random.Random(7)
    text = lambda n=80: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    texts = [text() for _ in range(60)]
    texts += [texts[0], texts[1] + " end", "too short", "same words " * 40, None, "", text() + " mail a.b@example.org now"]
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)] + [(None, text(), None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    columns, stages, seen = docs.columns, dict(corpus_pipeline.STAGES), []
    for name, stage in list(stages.items())[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), docs.schema)
        assert docs.columns == columns
        seen.append((name, docs.collect()))
    ids = lambda k: {r.doc_id for r in seen[k][1]}
    assert ids(0) == {*range(62), 66, None}
    assert ids(1) == {*range(60), 66, None} and ids(2) == ids(1)
    assert next(r.text for r in seen[2][1] if r.doc_id == 66).endswith("mail [EMAIL] now")
    packed = stages["packing"](spark, docs, "").collect()
    assert {r.doc_id for r in packed} == ids(3) and all(r.offset + r.length <= 1024 for r in packed)


def test_whole_run_with_odd_columns_and_repeated_rows(spark, scratch, monkeypatch):
    rng = random.Random(9)
    text = lambda: " ".join(f"w{rng.randrange(5000)}" for _ in range(60))
    rows = [(i, text(), "en", "a", 1, "x", True, "s", 5, 1.5, "r", "k", "d") for i in range(12)]
    rows += [rows[3], rows[3]]
    names = "doc_id long, text string, lang string, source string, n_chars long, digest string, kept boolean, spans string, copies int, of double, result string, key string, doc string"
    docs = spark.createDataFrame(rows, names)
    seen = {}

    def recorded(name, stage):
        def run(session, given, folder):
            seen[name] = given
            return stage(session, given, folder)
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [recorded(*stage) for stage in corpus_pipeline.STAGES])
    docs.write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == set(range(12))
    same = docs.drop("text", "n_chars").distinct().collect()
    for name, given in list(seen.items())[1:]:
        assert given.columns == docs.columns and sorted(given.drop("text", "n_chars").distinct().collect()) == sorted(same), name
    assert [given.count() for given in seen.values()] == [14, 14, 12, 12, 12]
    docs.limit(0).write.parquet(f"{scratch}/empty/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/empty").count() == 0

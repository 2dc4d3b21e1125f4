"""Text measures against plain Python, and verdicts that follow the group."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from carelake.llm.quality_rules import judge_quality, text_measures


def measures(text):
    text = text or ""
    words = [w.decode() for w in text.encode().split()]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    again = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 8)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))


def test_measures_match_plain_python(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["é", "b|", "c\n", "\n", "##", "\x0b", "x y", "\xa0"]) for _ in range(n)) for n in range(0, 60)]
    texts += [" ".join(map(str, range(20))) * 2, None, "", " \n ", "a " * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select("doc_id", text_measures(F.col("text")).alias("m")).select("doc_id", "m.*")
    assert {r[0]: tuple(r[1:]) for r in docs.collect()} == {i: measures(t) for i, t in enumerate(texts)}


def test_outliers_of_a_group_go_and_the_rest_stays(spark):
    rng = random.Random(4)
    text = lambda mark="": " ".join(f"w{rng.randrange(9999)}{mark}" for _ in range(60))
    rows = [(i, text("#" if i % 2 else ""), "x", "code", 1) for i in range(300)] + [(i + 300, text(), "x", None, 1) for i in range(300)]
    rows += [(900, text("#"), "x", None, 1), (901, "short", None, "code", 1), (902, None, None, None, 1), (None, text(), None, None, 1)]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int")).collect()}
    assert sorted(i for i, r in got.items() if not r.kept) == [900, 901, 902]
    assert got[None].kept and got[902].base_failed and not got[900].base_failed
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0

"""Collocations against a plain count of all phrases.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from carelake.llm import collocations


def expected(rows, longest, least, top):
    found, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                found.setdefault(lang, Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, counts in found.items():
        often = {p: a for p, a in counts.items() if a >= least}
        inside = {(q[i : i + k], a) for q, a in often.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)}
        ranked = []
        for p, a in often.items():
            if len(p) > 1 and (p, a) not in inside:
                score, k = min((1000 * a * totals[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


@pytest.mark.parametrize("slice_bytes,filter_bits", [(8 << 20, 26), (300, 7)])
def test_equals_a_plain_count(spark, monkeypatch, slice_bytes, filter_bits):
    monkeypatch.setattr(collocations, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(collocations, "FILTER_BITS", filter_bits)
    rng = random.Random(8)
    gaps = [" "] * 8 + ["  ", "\t", ". ", ",", "\n", " ! "]
    rows = [(rng.choice(["en", "de", None, "und"]), "".join(rng.choice(["new", "York", "the", "é", "of", "日本", "a\xa0b"]) + rng.choice(gaps) for _ in range(rng.randrange(90))))
            for _ in range(50)]
    rows += [("en", "The quick brown fox jumps over"), ("en", None), (None, ""), ("de", " \n. "), ("fr", "un"), ("en", "a " * 500)] * 4
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string").repartition(3)
    got = collocations.find_collocations(docs, least=4, top=40).collect()
    want = expected(rows, 5, 4, 40)
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 80


def test_words_that_are_also_names_of_languages(spark):
    rows = [("de", "es war de es war"), ("es", "casa de es casa de la")] * 6
    docs = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    got = collocations.find_collocations(docs, least=4)
    assert {tuple(r) for r in got.collect()} == expected(rows, 5, 4, 2000) and dict(got.dtypes)["rank"] == "bigint"


def test_scores_beyond_64_bits(spark, monkeypatch):
    counts = spark.createDataFrame([("en", "a b", 3 * 10**12), ("en", "a", 7 * 10**12), ("en", "b", 5 * 10**12)], "lang string, phrase string, n long")
    totals = spark.createDataFrame([("en", 9 * 10**15 + 1)], "lang string, n long")
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: (counts, totals))
    row = collocations.find_collocations(counts).first()
    assert row.score == 1000 * 3 * 10**12 * (9 * 10**15 + 1) // (35 * 10**24)


def test_prefix_counts_of_suffixes():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 4, 300)
    at = np.flatnonzero(rng.random(300) < 0.7)
    length = np.minimum(rng.integers(1, 7, len(at)), 300 - at)
    want = Counter(tuple(words[i : i + k]) for i, n in zip(at, length) for k in range(1, min(n, 4) + 1))
    found = list(zip(*collocations.count_prefixes(words, at, length, 4)))
    assert {tuple(words[i : i + k]): n for i, k, n in found} == want and len(found) == len(want)


def test_no_documents(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0

"""Held-out accuracy of the language and quality models, and rows without text.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from carelake.llm.grams import char_grams, characters
from carelake.llm.languages import fit_languages, identify_languages
from carelake.llm.quality_model import fit_quality, score_quality
from carelake.llm.text_arrays import flat_text

SYLLABLES = {"xx": ["th", "en", "er", "ing"], "yy": ["sch", "ung", "ei", "er"], "zz": ["ção", "que", "é", "en"]}


def words(rng, lang, n=40):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(n))


def test_languages(spark):
    rng = random.Random(1)
    rows = [(i, words(rng, lang), lang, 1) for i, lang in enumerate(["xx", "yy", "zz"] * 60)]
    odd = [(900, None, "xx", 1), (901, "", None, 1), (902, "12 !?", "yy", 1), (None, words(rng, "zz"), None, 1)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score int")
    got = {r.doc_id: r for r in identify_languages(docs, fit_languages(docs.where("doc_id % 4 <> 2"))).collect()}
    assert all(got[i].lang_pred == lang and 0 <= got[i].score <= 1 for i, _, lang, _ in rows)
    assert [got[i].lang_pred for i in (900, 901, 902, None)] == ["und", "und", "und", "zz"]
    unlearned = identify_languages(docs, fit_languages(docs.limit(0))).collect()
    assert {r.lang_pred for r in unlearned} == {"und"} and len(unlearned) == len(rows + odd)
    assert identify_languages(docs.limit(0), fit_languages(docs)).count() == 0


def test_quality(spark):
    rng = random.Random(2)
    spoil = [str.upper, lambda t: t.replace(" ", "### "), lambda t: f"{t.split()[0]} " * 40]
    rows = [(i, words(rng, "xx") if i % 4 else spoil[i // 4 % 3](words(rng, "xx")), int(i % 4 > 0), "clash") for i in range(480)]
    odd = [(900, None, 1, ""), (901, "", None, ""), (None, "a b", None, "")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, label int, score string")
    got = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs.where("doc_id % 5 <> 0"))).collect()}
    held_out = [(got[i] >= 0.3) == bool(label) for i, _, label, _ in rows if i % 5 == 0]
    assert sum(held_out) >= 0.95 * len(held_out)
    assert len(got) == len(rows + odd) and got[900] == got[901] and all(0 <= s <= 1 for s in got.values())
    assert {r.score for r in score_quality(docs, fit_quality(docs.limit(0))).collect()} == {0.5}
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0))).count() == 0


def test_characters_and_their_grams():
    texts = ["Привет, МИР", "", "漢字かな漢字かな", None, "naïve 😀😀 x", "É"]
    codes, offsets = characters(*flat_text(pa.array(texts)))
    joined = "".join(t or "" for t in texts)
    assert "".join(map(chr, codes)) == joined and np.diff(offsets).tolist() == [len(t or "") for t in texts]
    buckets = char_grams(codes, offsets, 2, 24, lower=True)
    grams = {}
    for text, first in zip(texts, offsets):
        for i in range(len(text or "")):
            grams.setdefault(text[i : i + 2].lower() if i + 2 <= len(text) else None, set()).add(int(buckets[first + i]))
    assert grams.pop(None) == {1 << 24}
    assert all(len(b) == 1 for b in grams.values()) and len(set.union(*grams.values())) == len(grams)

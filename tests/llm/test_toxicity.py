"""Toxicity scores: the automaton against plain edit distances, and held-out texts with misspelled and quoted terms.

All texts are made up for the tests; mild insults stand in for abuse.
"""

from __future__ import annotations

import random

import numpy as np

from carelake.llm import toxicity


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_accepts_terms_stems_and_near_words():
    rng = random.Random(2)
    draw = lambda: "".join(rng.choice("abé") for _ in range(rng.randrange(1, 9)))
    terms = [(t, True) for t in sorted({draw() for _ in range(12)})] + [("éééa", False), ("bbbb", False)]
    automaton = toxicity.build_automaton(terms)
    words = sorted({draw() for _ in range(1500)} | {"abéx", "zzz"})
    codes = np.array([ord(c) for w in words for c in w])
    sizes = np.array([len(w) for w in words])
    state = automaton.read(codes, np.cumsum(sizes) - sizes, sizes)
    for word, term, edits in zip(words, automaton.term[state], automaton.edits[state]):
        stems = [t for t, whole in terms if not whole and word.startswith(t)]
        near = [distance(word, t) for t, whole in terms if whole and (word == t or len(t) >= toxicity.EDIT_LENGTH)]
        best = 0 if stems else min(near, default=9)
        assert (term >= 0) == (best < 2), word
        if term >= 0:
            assert edits == best and (word.startswith(terms[term][0]) or distance(word, terms[term][0]) == best)


def test_held_out_texts(spark):
    rng = random.Random(6)
    plain = lambda n: [rng.choice(["the", "of", "house", "river", "table", "walks", "green", "slow", "music", "paper"]) for _ in range(n)]

    def text(kind):
        words = plain(rng.randrange(8, 60))
        at = rng.randrange(len(words))
        term = rng.choice(["numskull", "blockhead", "dunderling", "dunderlings", "dunderei"])
        words[at:at] = {"abuse": ["you", "are", "a", term], "quote": ["they", "said", f'"{term}"', "once"], "clean": ["you", "are", "a", "friend"]}[kind]
        return " ".join(words)

    kinds = [rng.choice(["abuse"] * 3 + ["quote"] + ["clean"] * 6) for _ in range(900)]
    rows = [(i, text(kind), 7) for i, kind in enumerate(kinds)] + [(2000, None, 7), (2001, "", 7), (None, "you are a numskull", 7), (2001, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    labels = spark.createDataFrame([(i, int(kind == "abuse"), "x") for i, kind in enumerate(kinds)] + [(5000, 1, "x"), (None, 1, "x"), (3, None, "x")],
                                   "doc_id long, label int, text string")
    model = toxicity.fit_toxicity(docs, labels.where("doc_id % 5 > 0"))
    assert {"numskull", "blockhead"} <= {t for t, _ in model.terms}
    scored = toxicity.score_toxicity(docs, model).collect()
    score = {r.doc_id: r.score for r in scored}
    right = [(score[i] >= 0.5) == (kind == "abuse") for i, kind in enumerate(kinds) if i % 5 == 0]
    assert sum(right) >= 0.97 * len(right) and len(scored) == len(rows)
    assert score[None] > 0.5 > score[2000] == score[2001]
    odd = spark.createDataFrame([(1, "you are a blokhead"), (2, "You are a NUMSKULLL!"), (3, 'they said "numskul" once'), (4, "a block head")], "doc_id long, text string")
    assert [r.score >= 0.5 for r in toxicity.score_toxicity(odd, model).orderBy("doc_id").collect()] == [True, True, False, False]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert [r.score for r in toxicity.score_toxicity(docs, model).collect()] == [0.5, 0.5]
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0

"""Base scores against plain counts, scores against one-by-one Gibbs sampling, and proper distributions."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm import language_model as lm


def test_seating_opens_as_many_tables_as_one_by_one():
    rng = np.random.default_rng(1)
    customers = np.array([0, 1, 5, 300] * 4000)
    tables = lm.seat(customers, np.full(len(customers), 2.0), 0.5, rng).reshape(-1, 4).mean(axis=0)
    want = [0.0, 1.0]
    for n in (5, 300):
        chance = np.array([1.0])
        for seated in range(1, n):
            open_ = np.arange(1, len(chance) + 1)
            new = 2 / (2 + seated - 0.5 * open_)
            chance = np.append(chance * (1 - new), 0) + np.append(0, chance * new)
        want.append(float(chance @ np.arange(1, len(chance) + 1)))
    assert np.allclose(tables, want, rtol=0.05)


def test_scores(spark):
    rng = random.Random(3)
    follow = {w: rng.sample([f"w{i}" for i in range(300)], 6) for w in [f"w{i}" for i in range(300)]}
    texts = []
    for _ in range(400):
        words = ["w1"]
        while len(words) < 60:
            words.append(rng.choice(follow[words[-1]]))
        texts.append(" ".join(words) + f" Rare{rng.randrange(3000)}")
    texts += [None, "", " \n"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int").repartition(3)
    got = {r.doc_id: r for r in lm.score_texts(docs, F.col("doc_id") % 5 != 0).collect()}
    tokens = [[*(t or "").lower().split(), ""] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 5 for w in t)
    total = sum(counts.values())
    for i, words in enumerate(tokens):
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), rel_tol=1e-9)
    held_out = [r for i, r in got.items() if i % 5 == 0]
    assert sum(r.score for r in held_out) > 0.9 * sum(r.base_score for r in held_out)
    assert lm.score_texts(docs.limit(0), F.lit(True)).count() == 0


class PlainModel:
    """Every customer is taken out and seated again on its own, in plain Python."""

    def __init__(self, pairs, base, sweeps=40):
        self.rng, self.base, self.asked = random.Random(4), base, defaultdict(float)
        self.rooms, self.parent = defaultdict(lambda: defaultdict(list)), defaultdict(list)
        for u, w in pairs:
            self.enter(u, w)
        for _ in range(sweeps):
            for u, w in pairs:
                if self.leave(self.rooms[u][w]):
                    self.leave(self.parent[w])
                self.enter(u, w)

    def leave(self, tables):
        i = self.rng.choices(range(len(tables)), tables)[0]
        tables[i] -= 1
        return tables[i] == 0 and tables.pop(i) == 0

    def sit(self, tables, discount, new):
        i = self.rng.choices(range(len(tables) + 1), [*(n - discount for n in tables), new])[0]
        if i == len(tables):
            tables.append(0)
        tables[i] += 1
        return tables[i] == 1

    def drawn(self, w):
        sent, tables = sum(map(sum, self.parent.values())), sum(map(len, self.parent.values()))
        own = sum(self.parent[w]) - lm.PARENT_DISCOUNT * len(self.parent[w])
        return (own + (lm.PARENT_STRENGTH + lm.PARENT_DISCOUNT * tables) * self.base[w]) / (lm.PARENT_STRENGTH + sent)

    def enter(self, u, w):
        new = lm.CONTEXT_STRENGTH + lm.CONTEXT_DISCOUNT * sum(map(len, self.rooms[u].values()))
        if self.sit(self.rooms[u][w], lm.CONTEXT_DISCOUNT, new * self.drawn(w)):
            self.sit(self.parent[w], lm.PARENT_DISCOUNT, (lm.PARENT_STRENGTH + lm.PARENT_DISCOUNT * sum(map(len, self.parent.values()))) * self.base[w])

    def chance(self, u, w):
        room = self.rooms[u]
        own = sum(room[w]) - lm.CONTEXT_DISCOUNT * len(room[w])
        new = lm.CONTEXT_STRENGTH + lm.CONTEXT_DISCOUNT * sum(map(len, room.values()))
        return (own + new * self.drawn(w)) / (lm.CONTEXT_STRENGTH + sum(map(sum, room.values())))


def test_scores_match_sampling_one_by_one(spark):
    rng = random.Random(8)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7)) % 25}" for _ in range(12)) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in lm.score_texts(docs, F.col("doc_id") % 4 != 0).collect()}
    pairs = {i: list(zip(["", *t.split()], [*t.split(), ""])) for i, t in enumerate(texts)}
    learned = [p for i in pairs if i % 4 for p in pairs[i]]
    counts = Counter(w for _, w in learned)
    base = defaultdict(lambda: 1 / (len(learned) + len(counts) + 1), {w: (n + 1) / (len(learned) + len(counts) + 1) for w, n in counts.items()})
    plain = PlainModel(learned, base)
    for i in pairs:
        assert math.isclose(got[i], sum(math.log10(plain.chance(*p)) for p in pairs[i]), rel_tol=0.08)
    assert math.isclose(sum(got.values()), sum(math.log10(plain.chance(*p)) for i in pairs for p in pairs[i]), rel_tol=0.01)


@pytest.mark.parametrize("group_tokens", [10**6, 2000])
def test_scores_do_not_depend_on_how_the_table_is_cut(spark, monkeypatch, group_tokens):
    monkeypatch.setattr(lm, "GROUP_TOKENS", group_tokens)
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["a", f"w{rng.randrange(200)}"]) for _ in range(30)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    one, other = ({r.doc_id: r for r in lm.score_texts(d, F.col("doc_id") % 3 != 0).collect()} for d in (docs.coalesce(1), docs.repartition(5)))
    for i, r in one.items():
        assert math.isclose(r.score, other[i].score, rel_tol=1e-9) and math.isclose(r.base_score, other[i].base_score, rel_tol=1e-9)
    assert len(one) == 300 and (r.n_tokens, r.train_tokens) == (31, 6200)


@pytest.mark.parametrize("split", [False, True])
def test_probabilities_add_up_to_one(monkeypatch, split):
    monkeypatch.setattr(lm, "GROUP_TOKENS", 8000 if split else 10**6)
    rng = np.random.default_rng(5)
    words = np.sort(rng.integers(0, 2**63, 60, dtype=np.uint64) * np.uint64(2))
    follow = words[np.minimum(rng.geometric(0.08, 30_000) - 1, 59)]
    before = np.concatenate([follow[-1:], follow[:-1]])
    known_words, counts = np.unique(follow, return_counts=True)
    known = lm.Vocabulary(known_words, counts, len(follow), len(known_words))
    context = known.words[np.argmax(known.counts)]
    assert (context in known.split) == split
    pack = lambda u, w: (u >> np.uint64(1) & np.uint64(2**32 - 1)) << np.uint64(31) | w & np.uint64(2**31 - 1)
    kind, bits = (lm.SPLIT, known.bits[lm.SPLIT]) if split else (lm.WHOLE, 0)
    total = 0.0
    for group in range(2**bits):
        ours = lambda w: lm._top(w, bits) == group
        taken = ours(follow) & np.isin(before, known.split if split else known.words)
        asked = known.words[ours(known.words)]
        scores, at = lm._pair_scores(known, kind, group, np.concatenate([pack(before[taken], follow[taken]), pack(np.full(len(asked), context), asked)]), np.repeat([1, 0], [taken.sum(), len(asked)]))
        total += (10 ** scores[0][at[len(at) - len(asked) :]]).sum()
    assert math.isclose(total, 1.0, abs_tol=1e-3)

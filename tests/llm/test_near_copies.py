"""Near copies and components against brute force on small texts."""

from __future__ import annotations

import random

from carelake.llm import near_copies
from carelake.llm.components import connected_components
from carelake.llm.near_copies import link_near_copies


def components_of(nodes, edges):
    group = {n: n for n in nodes}
    for _ in nodes:
        for a, b in edges:
            group[a] = group[b] = min(group[a], group[b])
    return group


def shingles(text, width):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(1, 2), (2, 3), (3, 1), (5, 5)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == components_of(nodes, [e for e in edges if e[0] != e[1]])


def test_groups_match_all_pairs(spark):
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(4))
    texts = [" ".join(word() for _ in range(80)) for _ in range(25)]
    for base in (texts[0], texts[1]):
        for _ in range(40):
            words = base.split()
            for _ in range(rng.randrange(5)):
                words[rng.randrange(80)] = word()
            texts.append(" ".join(words))
    texts += [texts[2].upper(), texts[2], "a", "A ", "a b", None, "", " \n"]
    sets = [shingles(t, 3) for t in texts]
    edges = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    want = components_of(range(len(texts)), edges)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, component long")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in link_near_copies(docs, 3, 85).collect()}
    assert got == {i: (len(sets[i]), want[i], want[i] == i) for i in range(len(texts))}


def test_outlying_members_of_a_large_group_are_linked(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 1 << 14)
    rng = random.Random(5)
    base, texts = [f"w{i}" for i in range(302)], []
    for _ in range(500):
        words = list(base)
        for place in rng.sample(range(302), rng.randrange(3, 10)):
            words[place] = f"x{rng.randrange(10**9)}"
        texts.append(" ".join(words))
    sets = [shingles(t, 3) for t in texts]
    edges = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    want = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in link_near_copies(docs, 3, 85).collect()}
    assert got == {i: want.get(i, i) for i in range(len(texts))}


def test_null_ids_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (9, "a b c")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in link_near_copies(docs).collect()) == [(0, 0, True), (4, 4, True), (4, 4, True), (9, 4, False)]
    assert link_near_copies(docs.limit(0)).count() == 0

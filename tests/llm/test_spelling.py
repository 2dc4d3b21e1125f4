"""Spelling variants against a plain comparison of all pairs of words.

All words are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from carelake.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def expected(counts, ratio=2):
    near = {w: sorted((v for v in counts if one_edit(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: vs[0] if vs and counts[vs[0]] >= ratio * counts[w] else None for w, vs in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


@pytest.mark.parametrize("bucket_rows", [100_000, 300])
def test_links_equal_all_pairs(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(spelling, "BUCKET_ROWS", bucket_rows)
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 9))) for _ in range(400)}
    words |= {"a" * k for k in range(1, 30)} | {"b" * 60 + x for x in ("", "a", "b", "ab", "ba")} | {"lettre", "lettré", "letre", "ettre"}
    counts = {w: rng.choice([1, 2, 3, 5, 9, 20, 50]) for w in words}
    got = spelling.link_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {tuple(r) for r in got} == expected(counts) and len(got) == len(counts)


def test_list_walked_in_blocks(monkeypatch):
    monkeypatch.setattr(spelling, "QUERY_BLOCK", 7)
    rng = random.Random(5)
    groups = [sorted({"".join(rng.choice("ab") for _ in range(rng.randrange(5))) for _ in range(9)}) for _ in range(12)]
    words = [w for group in groups for w in group]
    sizes = np.array([len(w) for w in words])
    letters = np.array([ord(c) for w in words for c in w + "\0"], dtype=np.uint32)
    first = np.cumsum([0, *map(len, groups)])
    found = spelling.near_in_groups(letters, np.cumsum(sizes + 1) - sizes - 1, sizes, first)
    want = {(a + i, a + j) for a, group in zip(first, groups) for i, x in enumerate(group) for j, y in enumerate(group) if one_edit(x, y)}
    assert set(zip(*found)) == want and len(found[0]) == len(want)


def test_no_words(spark):
    assert spelling.link_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_counts_words_with_planted_slips(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SLICE_BYTES", 2000)
    rng = random.Random(4)
    known = ["Straße", "ÉCOLE", "señora", "window", "a" * 3000, "x1yéééa", "×÷×÷×", "ŒuvrÃge", "日本abcde語"]
    texts = [" ".join(rng.choice(known) + rng.choice(["", "s", ".", "-ab"]) for _ in range(rng.randrange(80))) for _ in range(60)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(7, texts[7], 1), (None, texts[3], None), (900, None, 1), (901, "", 1)]
    want = Counter()
    for i, text, _ in rows:
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            code = crc32(f"{'' if i is None else i}:{run}".encode())
            want[run if code % 5 else run[: code % len(run)] + run[code % len(run) + 1 :]] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int").repartition(3)
    got = {r.word: r.n for r in spelling.count_words(docs, slip_every=5).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 5 and n >= 3}
    assert spelling.count_words(docs.limit(0)).count() == 0

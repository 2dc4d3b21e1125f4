"""Formats against their plain patterns, and values that only their surroundings give away.

All personal data here is made up for the tests.
"""

from __future__ import annotations

import random
import re

from carelake.llm.personal_data import certain_spans, find_personal_data, passes_luhn


def plain(text):
    out = [(*m.span(), 0) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(*m.span(), 1) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    out += [(*m.span(), 2) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m)) <= 19 and passes_luhn(digits(m))]
    out += [(*m.span(), 3) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15]
    return [(a, b, ("email", "ip", "card", "phone")[k]) for a, b, k in sorted(out, key=lambda s: (s[0], s[2]))]


def test_formats_match_plain_patterns():
    rng = random.Random(9)
    parts = ["a", "@", ".", "b.c", "_", "-", " ", "1", "255", "+", "+1 (377) 555-0271", "4111 1111 1111 1111", "x@y.z", "10.0.0.1", "é", "%", "0"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert certain_spans(text) == plain(text), text


def test_patterns_find_numbers_without_a_plus(spark):
    rng = random.Random(1)
    number = lambda: f"1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    rows = [(i, f"é please call me at +{number()} today") for i in range(60)] + [(100, f"please call me at {number()} today"), (101, f"order no {number()} shipped"), (102, None), (None, "")]
    got = {r.doc_id: [(s["start"], s["end"], s["kind"]) for s in r.spans] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) == 64 and got[3] == [(20, 37, "phone")]
    assert got[100] == [(18, 34, "phone")] and got[101] == got[102] == got[None] == []
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_national_numbers_are_found_where_international_ones_stand(spark):
    rng = random.Random(2)
    rows = [(i, f"please call me at +1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} today") for i in range(60)]
    rows += [(100, "please call me at 377-555-0271"), (101, "or call me at (377) 555-0271 then"), (102, "see order no 377-555-0271 there")]
    got = {r.doc_id: [(s["start"], s["end"], s["kind"]) for s in r.spans] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[100] == [(18, 30, "phone")] and got[101] == [(15, 28, "phone")] and got[102] == []


def test_few_certain_numbers_teach_where_others_stand(spark):
    rng = random.Random(6)
    words = "river stone green walked over under morning quiet paper window garden seven lights along never found".split()
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    last = lambda: f"{rng.randrange(200, 999)}-555-{rng.randrange(1000, 9999)}"
    places = ["reach me on", "my mobile is", "please ring", "text me at"]
    rows, hidden = [], set()
    for i in range(400):
        place, kind = rng.choice(places), rng.randrange(8)
        if kind == 0:
            text = f"{prose(9)} {place} +1 {last()} {prose(5)}"
        elif kind == 1 and rng.random() < 0.4:
            text = f"{prose(9)} {place} {last()} {prose(5)}"
            hidden.add(i)
        elif kind in (2, 3):
            text = f"{prose(9)} {rng.choice(['order no', 'invoice number'])} {last()} {prose(5)}"
        else:
            text = f"{prose(8)} {rng.choice([last(), '+1 ' + last(), '10.20.30.40', '4111111111111112'])} {prose(8)}"
        rows.append((i, text))
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("size(spans) > size(certain)")
    got = {r.doc_id for r in found.select("doc_id").collect()}
    assert len(hidden) > 10 and len(got & hidden) >= 0.9 * len(hidden) and len(got - hidden) <= 0.1 * len(got), (len(hidden), len(got & hidden), len(got - hidden))

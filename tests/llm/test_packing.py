"""Token ids against the tokenizer itself, and packings against exact bounds."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from carelake.llm import packing
from carelake.llm.packing import best_fit, lower_bound, pack_documents, pack_pieces
from carelake.llm.tokens import WordEncoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_ids_equal_those_of_whole_texts():
    rng = random.Random(1)
    parts = ["word", " ", "  ", "\n", "\t", "é", "\xa0", chr(0x2003), "'s", "12", "...", "“q”", "<|endoftext|>", "\x0b", "漢字", "\x1c", "\x85", " a"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(3000)] + [None, "", " ", "end \n"]
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    want = [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [ids.tolist() for ids in WordEncoder(RANKS).encode(pa.array(texts))] == want


def test_bound_and_packing_agree_on_known_cases():
    for lengths, need in (([6, 4, 5, 5, 10], 3), ([6, 6, 6], 3), ([4, 4, 4, 4], 2), ([1], 1), ([7, 3, 7, 3, 4, 3, 3], 3)):
        sequence, _ = best_fit(np.array(lengths), 10)
        assert lower_bound(np.array(lengths), 10) == sequence.max() + 1 == need


def check(rows, capacity):
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by)


def test_groups_exchange_pieces(spark):
    pieces = spark.range(70_000).selectExpr("id as doc_id", "0 as piece", "1 + pmod(xxhash64(id), 1024) as length", "'x' as turn")
    rows = pack_pieces(pieces).collect()
    assert len(rows) == 70_000
    assert check(rows, 1024) <= 1.005 * lower_bound(np.array([r.length for r in rows]), 1024)


def test_groups_stay_small_when_a_length_leaves_gaps(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 500)
    large, pack = spark.sparkContext.accumulator(0), packing._pack

    def watched(*options):
        run = pack(*options)

        def count(table):
            large.add(int(table.num_rows > 1000))
            return run(table)

        return count

    monkeypatch.setattr(packing, "_pack", watched)
    pieces = spark.range(10_000).selectExpr("id as doc_id", "0 as piece", "if(id % 3 = 0, 350, 1 + pmod(xxhash64(id), 1024)) as length")
    rows = pack_pieces(pieces).collect()
    assert sorted(r.doc_id for r in rows) == list(range(10_000)) and large.value == 0
    check(rows, 1024)


def test_documents_come_back_whole(spark):
    texts = ["word " * n for n in (0, 1, 30, 31, 32, 33, 100)] + [None, "", "a b"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "a", 1)], "doc_id long, text string, piece int")
    rows = pack_documents(docs, RANKS, capacity=32).collect()
    check(rows, 32)
    tokenizer = Tokenizer.from_file(PATH)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "").ids, 2], dtype="<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))] and sum(r.length for r in own) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
        assert all(r.length == 32 for r in own[1:])
    assert pack_documents(docs.limit(0), RANKS).count() == 0

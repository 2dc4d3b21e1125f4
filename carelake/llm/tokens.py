"""Token ids of whole texts, with every distinct word encoded once.

A byte-level BPE never joins bytes across the border between a word and the
white space that follows it.  So each word with the white space before it is
encoded on its own, and a worker remembers the ids of words it has seen.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.text_arrays import flat_text, text_slices, word_hashes, word_spans

SLICE_BYTES = 4 << 20
#: How the vocabulary's tokenizer splits a text before it joins bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words a worker remembers before it starts anew.
REMEMBERED = 900_000
#: White space beyond ASCII; a text that holds any is encoded whole.
_OTHER_SPACE = re.compile("[" + "".join(map(chr, [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])) + "]")
_LEADS = np.zeros(256, dtype=bool)
_LEADS[[0xC2, 0xE1, 0xE2, 0xE3]] = True


class WordEncoder:
    """Encodes slices of texts with one byte-level BPE, given as a file of ranks, and remembers words."""

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.starts = np.zeros(0, dtype=np.int64)
        self.lengths = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, hashes: list[int], texts: list[str]) -> None:
        self.known.update(zip(hashes, range(len(self.known), len(self.known) + len(hashes))))
        found = list(map(self.encoding.encode_ordinary, texts))
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=int(lengths.sum()))])

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        """Token ids of every text; null counts as empty."""
        if len(self.known) > REMEMBERED:
            self._forget()
        data, offsets = flat_text(column)
        _, ends, first = word_spans(data, offsets)
        # A piece ends with each word; what follows a text's last word is a piece of its own.
        ends = np.sort(np.concatenate([ends, offsets[1:][np.diff(offsets) > 0]]), kind="stable")
        ends = ends[np.diff(ends, prepend=-1) > 0]
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ends)]
        hashes = word_hashes(data, starts, ends)
        order = np.argsort(hashes)
        ranked = hashes[order]
        new = np.ones(len(ranked), dtype=bool)
        new[1:] = ranked[1:] != ranked[:-1]
        distinct = ranked[new].tolist()
        places = list(map(self.known.get, distinct))
        missing = [i for i, place in enumerate(places) if place is None]
        if missing:
            raw, at = data.tobytes(), order[new][missing]
            self._learn([distinct[i] for i in missing], [raw[i:j].decode() for i, j in zip(starts[at].tolist(), ends[at].tolist())])
            for k, i in enumerate(missing, len(self.known) - len(missing)):
                places[i] = k
        word = np.empty(len(hashes), dtype=np.int64)
        word[order] = np.array(places, dtype=np.int64)[np.cumsum(new) - 1]
        lengths = self.lengths[word]
        sums = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.starts[word] - sums[:-1], lengths) + np.arange(sums[-1])]
        cuts = sums[np.searchsorted(ends, offsets, side="right")]
        out = [ids[i:j] for i, j in zip(cuts, cuts[1:])]
        leads = np.concatenate([[0], np.cumsum(_LEADS[data])])[offsets]
        for i in np.flatnonzero(np.diff(leads)):
            text = column[int(i)].as_py()
            if _OTHER_SPACE.search(text):
                out[i] = np.array(self.encoding.encode_ordinary(text), dtype=np.uint32)
        return out


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Token ids of every document and ``end_id`` after them: doc_id, piece, start, length, ids.

    ``ids`` holds unsigned little-endian 32-bit ids.  Only a document of more
    than ``capacity`` ids is cut; its first piece takes what does not fill
    one, and ``start`` counts the ids before a piece.  A null text is empty,
    so it is just ``end_id``.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks_path)
        for part in text_slices(batches, "text", SLICE_BYTES):
            rows = []
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text"))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                end = (len(ids) - 1) % capacity + 1
                cuts = [0, *range(end, len(ids) + 1, capacity)]
                rows.extend((doc_id, k, i, j - i, ids[i:j].tobytes()) for k, (i, j) in enumerate(zip(cuts, cuts[1:])))
            kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.values())], names=list(kinds))

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")

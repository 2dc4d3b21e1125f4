"""Best-fit packing of token pieces into sequences, certified by lower bounds.

Pieces are dealt at random into groups that one task can hold, and each group
is packed best-fit decreasing.  Dual feasible functions give a lower bound on
the number of sequences that a group needs.  Where the result meets it, the
group is done.  Groups with a gap give up their loosely filled sequences;
those pieces meet pieces of other groups and are packed again, in groups of
the same size, until that saves no more sequences.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.frames import settled
from carelake.llm.tokens import token_pieces

#: Pieces per group: enough for a tight fit, few enough for one task.
GROUP = 20_000
#: A sequence of a group with a gap is opened again if more than this share of it is free.
LOOSE = 1 / 64


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Fewest sequences that any packing needs, by two families of dual feasible functions.

    For each threshold t, lengths above ``capacity - t`` count as whole
    sequences and lengths below t as nothing; and lengths above half a
    sequence need one each.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)[: capacity + 1]
    above = np.cumsum(counts[::-1])[::-1]
    mass = np.cumsum((counts * np.arange(capacity + 1))[::-1])[::-1]
    best = int(above[capacity // 2 + 1])
    for t in range(capacity // 2 + 1):
        whole = int(above[capacity - t + 1]) if t else 0
        middle = int(mass[t]) - (int(mass[capacity - t + 1]) if t else 0)
        best = max(best, whole - (-middle // capacity))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of every piece: longest first, each where it leaves least room."""
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    open_: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, made = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            place = open_[room].pop()
            if not open_[room]:
                rooms &= ~(1 << room)
        else:
            room, place, made = capacity, made, made + 1
        sequence[i], offset[i] = place, capacity - room
        if room > length:
            open_[room - length].append(place)
            rooms |= 1 << room - length
    return sequence, offset


def _pack(capacity: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        lengths = table.column("length").to_numpy()
        sequence, offset = best_fit(lengths, capacity)
        filled = np.bincount(sequence, weights=lengths)
        gap = len(filled) > lower_bound(lengths, capacity)
        again = (filled < capacity * (1 - LOOSE))[sequence] if gap else np.zeros(len(lengths), dtype=bool)
        name = (table.column("turn").to_numpy() << 56) + (table.column("deal").to_numpy() << 24) + sequence
        return (table.drop_columns(["turn", "deal"]).append_column("sequence_id", pa.array(name))
                .append_column("offset", pa.array(offset)).append_column("again", pa.array(again)))

    return run


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every piece (doc_id, piece, length, any other columns) a sequence_id and an offset.

    Lengths must be from 1 to ``capacity``.  Pieces of a sequence follow one
    another from offset 0 without gaps.
    """
    pieces = pieces.drop("sequence_id", "offset", "again", "turn", "deal")
    left, turn, done, before = settled(pieces), 0, None, None
    columns = [f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema]
    groups = max(1, -(-left.count() // GROUP))
    while True:
        deal = F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(groups))
        dealt = left.withColumn("turn", F.lit(turn).cast("long")).withColumn("deal", deal)
        packed = settled(dealt.groupBy("deal").applyInArrow(_pack(capacity), ", ".join([*columns, "sequence_id long", "offset long", "again boolean"])))
        made = packed.where("offset = 0").agg(F.count(F.lit(1)).alias("all"), F.count_if("again").alias("again")).first()
        if before is not None and made["all"] >= before[1]:
            packed, groups = before[0], 1
        part = packed if groups == 1 else packed.where("not again")
        done = part.drop("again") if done is None else done.union(part.drop("again"))
        if groups == 1 or not made["again"]:
            return done
        opened = packed.where("again")
        before, left, turn = (opened, made["again"]), opened.drop("again", "sequence_id", "offset"), turn + 1
        groups = -(-left.count() // GROUP)


def pack_documents(docs: DataFrame, ranks_path: str | None = None, capacity: int = 1024) -> DataFrame:
    """Where every piece of every document goes: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    The checksum is that of the piece's ids as unsigned little-endian 32-bit
    numbers.  ``ranks_path`` is a byte-level BPE as a file of ranks; it defaults
    to byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names, whose ids
    equal those of byte_bpe_50k.json.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = token_pieces(docs, path, capacity)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))

"""Removal of passages that occur more than once in a corpus.

Every window of ``window`` consecutive words is hashed with a Rabin-Karp
polynomial, and Spark counts the hashes.  A window that starts at two or more
places, in one document or in several, is repeated.  Repeated windows that
touch or overlap merge into maximal intervals, and the words in them go.

Work is dealt out by hash.  Each slice of text first merges its own repeats,
so a passage that stands in a third of all documents reaches its hash bucket
once per slice and not once per document.  Only positions travel back.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.frames import hash_buckets
from carelake.llm.text_arrays import (
    flat_text,
    pack_positions,
    text_slices,
    unpack_positions,
    window_hashes,
    word_hashes,
    word_spans,
)

#: Bytes of text that are hashed and merged together.
SLICE_BYTES = 8 << 20

_SLICE_ROWS = "bucket long, slice string, hashes binary, positions binary, ids array<long>, digests array<long>, first array<long>"
_FOUND_ROWS = "slice string, positions binary, ids array<long>, digests array<long>, first array<long>"


def _slice_windows(width: int, bits: int):
    """Per slice of text: its distinct window hashes by bucket, and one row that says where its documents lie."""
    schema = pa.schema([("bucket", pa.int64()), ("slice", pa.string()), ("hashes", pa.binary()), ("positions", pa.binary()),
                        ("ids", pa.list_(pa.int64())), ("digests", pa.list_(pa.int64())), ("first", pa.list_(pa.int64()))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in enumerate(text_slices(batches, "text", SLICE_BYTES)):
            data, offsets = flat_text(part.column("text"))
            starts, ends, first = word_spans(data, offsets)
            hashes, at = window_hashes(word_hashes(data, starts, ends), first, width)
            order = np.argsort(hashes, kind="stable")
            ranked = hashes[order]
            new = np.ones(len(ranked), dtype=bool)
            new[1:] = ranked[1:] != ranked[:-1]
            again = ~new
            again[:-1] |= ~new[1:]
            repeated = np.zeros(len(hashes), dtype=bool)
            repeated[order] = again
            shown = np.zeros(len(hashes), dtype=bool)
            shown[order[new]] = True
            # The lowest bit says that the slice itself has the window twice.
            sent = (hashes[shown] & ~np.uint64(1)) | repeated[shown]
            places = at[shown]
            bucket = (sent >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.uint32)
            by_bucket = np.argsort(bucket, kind="stable")
            sent, places, bucket = sent[by_bucket], places[by_bucket], bucket[by_bucket]
            cuts = np.flatnonzero(np.diff(bucket, prepend=bucket[:1] + 1)) if len(bucket) else []
            ids, digests = part.column("id").to_pylist(), part.column("digest").to_pylist()
            name = f"{TaskContext.get().partitionId()}-{number}"
            rows = [(int(bucket[i]), name, sent[i:j].tobytes(), pack_positions(places[i:j]), None, None, None)
                    for i, j in zip(cuts, [*cuts[1:], len(bucket)])]
            rows.append((-1 - (TaskContext.get().partitionId() << 32 | number), name, None, pack_positions(at[repeated]), ids, digests, first.tolist()))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return run


def _repeated_in_bucket(table: pa.Table) -> pa.Table:
    """Positions, per slice, of the windows of one hash bucket that occur anywhere else."""
    out = table.select(["slice", "positions", "ids", "digests", "first"])
    if table.column("bucket")[0].as_py() < 0:
        return out
    blobs = [np.frombuffer(x, dtype=np.uint64) for x in table.column("hashes").to_pylist()]
    every = np.concatenate(blobs)
    order = np.argsort(every)
    ranked = every[order] >> np.uint64(1)
    same = np.zeros(len(every) + 1, dtype=bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    repeated = np.empty(len(every), dtype=bool)
    repeated[order] = same[1:] | same[:-1]
    cuts = np.cumsum([0, *map(len, blobs)])
    packed = [pack_positions(unpack_positions(p)[repeated[i:j]])
              for p, i, j in zip(table.column("positions").to_pylist(), cuts, cuts[1:])]
    return out.set_column(1, "positions", pa.array(packed, pa.binary()))


def _intervals(width: int):
    """Per document of a slice, the word ranges that its repeated windows cover."""

    def run(table: pa.Table) -> pa.Table:
        index = next(r for r in table.select(["ids", "digests", "first"]).to_pylist() if r["ids"] is not None)
        at = np.sort(np.concatenate([unpack_positions(p) for p in table.column("positions").to_pylist()]))
        first = np.array(index["first"])
        document = np.searchsorted(first, at, side="right") - 1
        opens = np.ones(len(at), dtype=bool)
        opens[1:] = (at[1:] > at[:-1] + width) | (document[1:] != document[:-1])
        begins = np.flatnonzero(opens)
        lasts = np.append(begins[1:], len(at))[: len(begins)] - 1
        found: dict[int, list[int]] = {}
        for d, a, b in zip(document[begins].tolist(), at[begins].tolist(), at[lasts].tolist()):
            found.setdefault(d, []).extend((a - int(first[d]), b + width - int(first[d])))
        return pa.table({
            "id": pa.array([index["ids"][d] for d in found], pa.int64()),
            "digest": pa.array([index["digests"][d] for d in found], pa.int64()),
            "cuts": pa.array(list(found.values()), pa.list_(pa.int64())),
        })

    return run


def _without_cuts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals, removed, kept = [], [], []
        for text, cuts in zip(batch.column("text").to_pylist(), batch.column("cuts").to_pylist()):
            words = (text or "").encode().split()
            total = len(words)
            for begin, end in zip(reversed((cuts or [])[::2]), reversed((cuts or [])[1::2])):
                del words[begin:end]
            totals.append(total)
            removed.append(total - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            names=["id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Documents without the words of any ``window``-word passage that occurs twice or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  One row
    comes back per row: doc_id, n_words, n_removed, and kept_text, the
    remaining words joined by single spaces.  Null and empty texts have no
    words, texts below ``window`` words lose none, and repeated rows count as
    occurrences of each other.
    """
    buckets = hash_buckets(docs.sparkSession)
    source = docs.select(F.col("doc_id").cast("long").alias("id"), "text").withColumn("digest", F.xxhash64("text"))
    windows = source.where("text is not null").mapInArrow(_slice_windows(window, buckets.bit_length() - 1), _SLICE_ROWS)
    found = windows.groupBy("bucket").applyInArrow(_repeated_in_bucket, _FOUND_ROWS)
    cuts = (
        found.groupBy("slice").applyInArrow(_intervals(window), "id long, digest long, cuts array<long>")
        .groupBy("id", "digest").agg(F.first("cuts").alias("cuts"))
        .select(F.col("id").alias("cut_id"), F.col("digest").alias("cut_digest"), "cuts")
    )
    joined = source.join(cuts, F.col("id").eqNullSafe(F.col("cut_id")) & (F.col("digest") == F.col("cut_digest")), "left")
    kept = joined.select("id", "text", "cuts").mapInArrow(_without_cuts, "id long, n_words long, n_removed long, kept_text string")
    return kept.withColumnRenamed("id", "doc_id")


def repeated_passage_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's word counts and the SHA-256 of what stays after repeated 35-word passages go."""
    kept = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

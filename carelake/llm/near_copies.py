"""Near-duplicate documents by min-max hashing.

A document is its set of ``width``-word shingles.  Under each random ordering
of all shingles the smallest and the largest one of the set are kept: two
signature values for one hash evaluation, each equal between two documents
with a probability of their Jaccard similarity.  Bands of values that agree
name candidates, and the full sets decide.

Every pair that shares a band is settled, by three steps of growing cost.
Equal sets are joined first.  Then every document of a band's group is held
against the group's most central member, the one that shares most bands with
others, and against the centres of finer groups, in which two or four bands
agree.  Whoever is still outside the largest component of a band's group is
compared with all its other members.  Blocks of members meet in tasks of their
own for that, and only links that join components leave a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.components import connected_components
from carelake.llm.frames import settled
from carelake.llm.text_arrays import (
    flat_text,
    mix,
    range_hashes,
    text_slices,
    window_hashes,
    word_hashes,
    word_spans,
)

SLICE_BYTES = 2 << 20
#: With these, a pair at similarity 0.85 shares a band with a probability of 0.99999.
PERMUTATIONS = 50
ROWS_PER_BAND = 5
#: How many bands agree in a finer group, and how far apart they lie.
FINER = [(2, 1), (4, 1), (4, 2), (4, 3), (4, 7)]
#: Shingles in a block of members, about, and what a member counts for at least.
BLOCK, LEAST_SIZE = 1 << 16, 1 << 8
#: Shingles that are compared at a time.
COLUMNS = 4096


def _shingle_sets(part: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text, ascending within it, and where each text's begin (one more at the end)."""
    data, offsets = flat_text(part.column("text"))
    starts, ends, first = word_spans(data, offsets)
    words = word_hashes(data, starts, ends, lower=True)
    hashes, at = window_hashes(words, first, width)
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < width))
    hashes = np.concatenate([hashes, range_hashes(words, first[short], first[short + 1])])
    document = np.concatenate([np.searchsorted(first, at, side="right") - 1, short])
    order = np.lexsort((hashes, document))
    hashes, document = hashes[order], document[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])
    return hashes[new], np.searchsorted(document[new], np.arange(len(offsets)))


def _signatures(width: int):
    factors = mix(np.arange(1, 2 * PERMUTATIONS + 1, dtype=np.uint64)).reshape(2, -1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            shingles, first = _shingle_sets(part, width)
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            digests = np.zeros((len(sizes), 2), dtype=np.uint64)
            bands = [None] * len(sizes)
            if len(full):
                begins = first[full]
                digests[full, 0] = np.add.reduceat(mix(shingles), begins)
                digests[full, 1] = np.add.reduceat(mix(shingles ^ factors[0, 0]), begins)
                values = np.empty((len(full), 2 * PERMUTATIONS), dtype=np.uint64)
                for k in range(PERMUTATIONS):
                    ordered = shingles * (factors[0, k] | np.uint64(1)) + factors[1, k]
                    values[:, 2 * k] = np.minimum.reduceat(ordered, begins)
                    values[:, 2 * k + 1] = np.maximum.reduceat(ordered, begins)
                count = values.shape[1] // ROWS_PER_BAND
                ends = np.arange(1, values.size // ROWS_PER_BAND + 1) * ROWS_PER_BAND
                keys = range_hashes(values.ravel(), ends - ROWS_PER_BAND, ends).reshape(-1, count)
                keys = mix(keys + np.arange(count, dtype=np.uint64)).view(np.int64)
                for row, found in zip(full.tolist(), keys.tolist()):
                    bands[row] = found
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(sizes, pa.int64()), *(pa.array(digests[:, i].view(np.int64)) for i in (0, 1)),
                 pa.array(bands, pa.list_(pa.int64()))], names=["id", "n_shingles", "digest", "digest2", "bands"])

    return run


def _sets(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            shingles, first = _shingle_sets(part, width)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([shingles[i:j].tobytes() for i, j in zip(first, first[1:])], pa.binary())], names=["id", "shingles"])

    return run


def _linked(percent: int):
    """Pairs whose full sets are similar enough."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("left"), batch.column("right")):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (x, y))
                low, high = sorted((len(x), len(y)))
                shared = len(np.intersect1d(x, y, assume_unique=True)) if 100 * low >= percent * high else 0
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    side = lambda node, name: sets.select(F.col("id").alias(node), F.col("shingles").alias(name))
    return pairs.join(side("a", "left"), "a").join(side("b", "right"), "b").mapInArrow(_linked(percent), "a long, b long")


def _centre_pairs(members: DataFrame) -> DataFrame:
    """Each member (key, id, weight) of a group with the group's heaviest member: a, b, and their components."""
    centres = settled(members.groupBy("key").agg(F.max(F.struct("weight", (-F.col("id")).alias("minus"), "component")).alias("c"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    pairs = members.join(centres, "key").where("id <> -c.minus and component <> c.component")
    return pairs.select(F.greatest("id", -F.col("c.minus")).alias("a"), F.least("id", -F.col("c.minus")).alias("b")).distinct()


def first_linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set, the first one that links among ``sets`` lead to."""
    sizes = np.array([len(s) for s in sets])
    _, at, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = often[at] > 1
    column, row = (np.cumsum(often > 1) - 1)[at[common]], np.repeat(np.arange(len(sets)), sizes)[common]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    shared = np.zeros((len(sets), len(sets)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        i, j = np.searchsorted(column, [start, start + COLUMNS])
        holds = np.zeros((len(sets), int(column[j - 1]) - start + 1), dtype=np.float32)
        holds[row[i:j], column[i:j] - start] = 1
        shared += holds @ holds.T
    linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
    np.fill_diagonal(linked, True)
    found = np.arange(len(sets))
    while True:
        before, found = found, np.where(linked, found, len(sets)).min(axis=1)
        if np.array_equal(before, found):
            return found


def _joining(percent: int):
    """Links that join components, from rows sorted by task: all rows of a task are compared with each other."""

    def links(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        ids, component = (table.column(name).to_numpy() for name in ("id", "component"))
        found = first_linked([np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in table.column("shingles")], percent)
        new = component != component[found]
        return pa.RecordBatch.from_arrays([pa.array(ids[new]), pa.array(ids[found[new]])], names=["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, current = [], None
        for batch in batches:
            task = batch.column("task").to_numpy()
            cuts = np.flatnonzero(np.diff(task)) + 1
            for i, j in zip(chain([0], cuts), chain(cuts, [len(task)])):
                if rows and task[i] != current:
                    yield links(rows)
                    rows = []
                if j > i:
                    rows.append(batch.slice(i, j - i))
                    current = task[i]
        if rows:
            yield links(rows)

    return run


def _links_from_outside(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All that joins components within a group of members (key, id, component, size): a, b.

    Members outside the group's largest component fill the first blocks, the
    others the rest.  Each of the first blocks meets every other block.
    """
    parts = members.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    groups = parts.groupBy("key").agg(F.max(F.struct("n", "component", "size")).alias("main"), F.sum("size").alias("size"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    blocks = lambda size: F.ceil(size / BLOCK)
    groups = settled(groups.select("key", F.col("main.component").alias("main"), blocks(F.col("size") - F.col("main.size")).alias("outer"), blocks(F.col("main.size")).alias("inner")))
    outside = F.col("component") != F.col("main")
    block = F.when(outside, F.pmod(F.xxhash64("id"), F.col("outer"))).otherwise(F.col("outer") + F.pmod(F.xxhash64("id"), F.col("inner")))
    meets = F.explode(F.sequence(F.lit(0).cast("long"), F.col("outer") + F.when(outside, F.col("inner")).otherwise(0) - 1))
    dealt = members.join(groups, "key").select("key", "id", "component", block.alias("block"), meets.alias("other")).where("block <> other")
    tasks = dealt.select("id", "component", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("task"))
    return tasks.join(sets, "id").repartition("task").sortWithinPartitions("task").mapInArrow(_joining(percent), "a long, b long")


def link_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of near copies that each document belongs to: doc_id, n_shingles, component_id, kept.

    Two documents are linked when their sets share at least ``percent`` % of
    their union; ``component_id`` is the smallest doc_id that links lead to,
    and ``kept`` marks that document.  Letters A-Z count as a-z.  A text of
    fewer than ``width`` words is one shingle; null, empty and blank texts
    have none and stay alone.  Rows with the same doc_id count as one document
    with all their links; a row whose doc_id is null is kept, without a
    component.  Columns other than doc_id and text are ignored.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    signed = settled(source.mapInArrow(_signatures(width), "id long, n_shingles long, digest long, digest2 long, bands array<long>"))
    usable = signed.where("id is not null and n_shingles > 0")
    first = settled(usable.groupBy("digest", "digest2").agg(F.min("id").alias("b")))
    copies = usable.join(first, ["digest", "digest2"]).select(F.col("id").alias("a"), "b").where("a <> b")
    single = usable.join(first.select(F.col("b").alias("id"), "digest", "digest2"), ["id", "digest", "digest2"]).select("id", "bands", "n_shingles")

    keys = single.select("id", F.explode("bands").alias("key"))
    shared = settled(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    members = settled(keys.join(shared, "key"))
    weights = members.groupBy("id").agg(F.sum("n").alias("weight"), F.max("n").alias("largest"))
    weighted = settled(weights.join(single, "id").withColumn("component", F.col("id")))
    pairs = settled(_centre_pairs(members.select("key", "id").join(weighted.select("id", "weight", "component"), "id")))
    sets = settled(source.join(weighted.select("id"), "id", "left_semi").mapInArrow(_sets(width), "id long, shingles binary"))
    links = settled(_confirmed(pairs, sets, percent))

    joined = settled(connected_components(links))
    apart = weighted.where("largest > 2").drop("component").join(joined.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    count = 2 * PERMUTATIONS // ROWS_PER_BAND
    finer = [F.xxhash64(*(F.col("bands")[(i + j * step) % count] for j in range(n)), F.lit(i), F.lit(step)) for n, step in FINER for i in range(count)]
    groups = apart.select("id", "weight", "component", F.explode(F.array(*finer)).alias("key"))
    more = _confirmed(settled(_centre_pairs(groups)), sets, percent)

    joined = settled(connected_components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more)))
    large = weighted.where("largest > 2").groupBy("id").agg(F.greatest(F.max("n_shingles"), F.lit(LEAST_SIZE)).alias("size"))
    large = large.join(joined.withColumnRenamed("node", "id"), "id", "left").select("id", "size", F.coalesce("component", "id").alias("component"))
    last = _links_from_outside(settled(members.where("n > 2").select("key", "id").join(large, "id")), sets, percent)

    components = connected_components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).union(last).union(copies)).select(F.col("node").alias("id"), "component")
    found = signed.select("id", "n_shingles").join(settled(components), "id", "left")
    component = F.coalesce("component", "id")
    return found.select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near copies among all documents: 3-word shingles, linked from a similarity of 0.85."""
    return link_near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=3, percent=85)

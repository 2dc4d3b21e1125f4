"""Spelling variants: words one edit apart, each led to the most frequent spelling.

The vocabulary is a sorted list.  A search walks it for all words at once: a
range of the list that shares a prefix also shares the rows of the edit
matrix up to there, of which only the three cells around the diagonal matter,
so each row is worked out once per range (the ranges are those between
adjacent longest common prefixes).  A range whose prefix is already more than
one edit away is skipped as a whole.

To spread the search over a cluster, words are cut into short parts.  One edit
changes one part only, so near words meet in the group of those that agree in
all other parts.  The words of a group differ within a few letters, which
bounds its size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.frames import settled
from carelake.llm.text_arrays import distinct, flat_text, take_strings, text_slices, word_hashes, word_spans

SLICE_BYTES = 8 << 20
#: Letters of a part at most; words of up to three parts' length have three.
PART = 4
#: Rows, six or more for each word, that one task searches together.
BUCKET_ROWS = 100_000
#: Words that walk the list at once.
QUERY_BLOCK = 1 << 14
_LEAD = 0xC3  # first UTF-8 byte of the letters U+00C0 to U+00FF


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320) ^ (table >> np.uint32(1)), table >> np.uint32(1))
    return table


_CRC = _crc_table()


def _crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """CRC-32 of every byte range, continuing from each range's own seed."""
    state = ~seeds.astype(np.uint32)
    order = np.argsort(starts - ends, kind="stable")
    sizes = (ends - starts)[order]
    for k in range(int(sizes[0]) if len(sizes) else 0):
        longer = order[: int(np.searchsorted(-sizes, -k, side="left"))]
        now = state[longer]
        state[longer] = _CRC[(now ^ data[starts[longer] + k]) & np.uint32(255)] ^ (now >> np.uint32(8))
    return ~state


def _letters(data: np.ndarray) -> np.ndarray:
    """Bytes that belong to the letters A-Z, a-z and U+00C0 to U+00FF."""
    plain = data | 32
    inside = (plain >= 97) & (plain <= 122) & (data < 128)
    lead = data == _LEAD
    inside |= lead
    inside[1:] |= lead[:-1]
    return inside


def _count_words(batches: Iterable[pa.RecordBatch], least_length: int, slip_every: int, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    """Distinct lower-cased words of every slice of text with their counts.

    With ``slip_every``, a word loses one letter in every document where the
    CRC-32 of ``<id>:<word>`` is a multiple of it.
    """
    for part in text_slices(batches, "text", slice_bytes):
        data, offsets = flat_text(part.column("text"))
        data = np.where((data >= 65) & (data <= 90), data | 32, data)
        starts, ends, first = word_spans(data, offsets, _letters(data))
        leads = np.concatenate([[0], np.cumsum(data == _LEAD)])
        lengths = ends - starts - (leads[ends] - leads[starts])
        slips = []
        if slip_every:
            # Only words that can still be long enough matter.
            long = np.flatnonzero(lengths >= least_length)
            seeds = np.array([crc32(f"{i}:".encode()) for i in part.column("id").to_pylist()], dtype=np.uint32)
            documents = np.searchsorted(first, long, side="right") - 1
            codes = _crc32(data, starts[long], ends[long], seeds[documents])
            hit = np.flatnonzero(codes % slip_every == 0)
            for word, code in zip(long[hit].tolist(), codes[hit].tolist()):
                text = data[starts[word] : ends[word]].tobytes().decode()
                at = code % len(text)
                slips.append(text[:at] + text[at + 1 :])
            lengths[long[hit]] = 0
        kept = np.flatnonzero(lengths >= least_length)
        starts, ends = starts[kept], ends[kept]
        words, places = distinct(word_hashes(data, starts, ends))
        example = np.empty(len(words), dtype=np.int64)
        example[places] = np.arange(len(places))
        slips = [s for s in slips if len(s) >= least_length]
        yield pa.RecordBatch.from_arrays([
            pa.concat_arrays([take_strings(data, starts[example], ends[example]), pa.array(slips, pa.string())]),
            pa.array(np.concatenate([np.bincount(places, minlength=len(words)), np.ones(len(slips), dtype=np.int64)]), pa.int64()),
        ], names=["word", "n"])


def count_words(docs: DataFrame, least_length: int = 5, least_count: int = 3, slip_every: int = 0) -> DataFrame:
    """Words of letters A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased: word, n.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and null
    texts have no words.  Only words of ``least_length`` letters that occur
    ``least_count`` times or more come back.  ``slip_every`` plants typing
    slips, to measure how well variants are found: about one word in so many
    loses a letter, the same one wherever the document repeats it.
    """
    source = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), "text").where("text is not null")
    slice_bytes = SLICE_BYTES
    counted = source.mapInArrow(lambda batches: _count_words(batches, least_length, slip_every, slice_bytes), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def near_in_groups(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ordered pairs (i, j) of strings that are one edit apart and in one group.

    The strings lie in ``letters`` (code points, a zero after each) and are
    sorted by group, then by content; ``groups`` holds the first string of
    every group and, last, the number of strings.
    """
    total = len(sizes)
    # Letters that each string shares with the one before it; -1 where a group begins.
    shared = np.zeros(total, dtype=np.int64)
    shared[groups[:-1]] = -1
    alike = np.flatnonzero(shared == 0)
    depth = 0
    while len(alike):
        alike = alike[letters[starts[alike] + depth] == letters[starts[alike - 1] + depth]]
        shared[alike] += 1
        depth += 1
    cuts = [np.append(np.flatnonzero(shared <= depth), total) for depth in range(int(sizes.max()) if total else 0)]
    low, high = (np.repeat(edge, np.diff(groups)) for edge in (groups[:-1], groups[1:]))
    pairs = [(np.zeros(0, dtype=np.int64),) * 2]
    for begin in range(0, total, QUERY_BLOCK):
        block = slice(begin, begin + QUERY_BLOCK)
        pairs += _walk(letters, starts, sizes, cuts, np.arange(total)[block], low[block], high[block])
    return tuple(np.concatenate(side) for side in zip(*pairs))


def _walk(letters, starts, sizes, cuts, query, low, high) -> list[tuple[np.ndarray, np.ndarray]]:
    """Search the ranges ``low`` to ``high`` of the sorted list for strings one edit from each query.

    ``cuts[d]`` holds the places where the first d + 1 letters change.  One
    entry is kept per query and range that is still within one edit.  Cell k
    of its band counts the edits between the range's first ``depth`` letters
    and the query's first depth + k - 1; 2 stands for more.
    """
    band = np.tile(np.array([2, 0, 1], dtype=np.int8), (len(query), 1))
    pairs = []
    depth = 0
    while len(query):
        ends = sizes[low] == depth
        cell = sizes[query] - depth + 1
        at = np.flatnonzero(ends & (cell >= 0) & (cell <= 2))
        at = at[band[at, cell[at]] == 1]
        pairs.append((query[at], low[at]))
        low = low + ends
        open_ = low < high
        if not open_.any():
            break
        query, band, low, high = query[open_], band[open_], low[open_], high[open_]
        first = np.searchsorted(cuts[depth], low)
        count = np.searchsorted(cuts[depth], high) - first
        parent = np.repeat(np.arange(len(query)), count)
        child = np.arange(len(parent)) + np.repeat(first - np.cumsum(count) + count, count)
        query, above, low, high = query[parent], band[parent], cuts[depth][child], cuts[depth][child + 1]
        letter = letters[starts[low] + depth]
        band = np.full((len(query), 3), 2, dtype=np.int8)
        for k in range(3):
            place = depth + k - 1
            edits = np.full(len(query), 2, dtype=np.int8)
            if place >= 0:
                edits = above[:, k] + (letters[starts[query] + np.minimum(place, sizes[query])] != letter)
            if k < 2:
                edits = np.minimum(edits, above[:, k + 1] + 1)
            if k > 0:
                edits = np.minimum(edits, band[:, k - 1] + 1)
            band[:, k] = np.where(place < sizes[query], np.minimum(edits, 2), 2)
        alive = band.min(axis=1) < 2
        query, low, high, band = query[alive], low[alive], high[alive], band[alive]
        depth += 1
    return pairs


def _near_in_bucket(table: pa.Table) -> pa.Table:
    """Per word the number of near words and the best of them, over all groups of one bucket.

    A letter more at the end of a part could as well begin the next one; such
    a pair counts in the last part where it can.
    """
    table = table.sort_by([("kept", "ascending"), ("part", "ascending")]).combine_chunks()
    kept = pc.rank(table.column("kept"), tiebreaker="dense").to_numpy()
    part = table.column("part")
    sizes = pc.utf8_length(part).to_numpy().astype(np.int64)
    letters = np.frombuffer(("\0".join(part.to_pylist()) + "\0").encode("utf-32-le"), dtype=np.uint32)
    starts = np.cumsum(sizes + 1) - sizes - 1
    groups = np.append(np.flatnonzero(np.diff(kept, prepend=0)), len(kept))
    word, near = near_in_groups(letters, starts, sizes, groups)
    extra, last = table.column("extra").to_numpy(), table.column("last").to_numpy()
    # Two words that both have the extra letter also meet as words of their own length.
    use = extra[word] + extra[near] < 2
    grown = np.flatnonzero((extra[word] + extra[near] == 1) & ~last[word])
    shorter = np.where(extra[word[grown]] == 0, word[grown], near[grown])
    longer = word[grown] + near[grown] - shorter
    same = np.ones(len(grown), dtype=bool)
    for k in range(int(sizes[shorter].max()) if len(grown) else 0):
        same &= (k >= sizes[shorter]) | (letters[starts[shorter] + np.minimum(k, sizes[shorter])] == letters[starts[longer] + np.minimum(k, sizes[longer])])
    use[grown[same]] = False
    word, near = word[use], near[use]
    n = table.column("n").to_numpy()
    names = pc.rank(table.column("word"), tiebreaker="dense").to_numpy()
    order = np.lexsort((names[near], -n[near], word))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    words = table.column("word")
    return pa.table({
        "word": words.take(pa.array(word[first])), "n_near": pa.array(np.diff(np.append(first, len(word))), pa.int64()),
        "form": words.take(pa.array(near[first])), "form_n": pa.array(n[near[first]], pa.int64()),
    })


def link_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """The preferred spelling of every word of ``words`` (word, n): word, form, root, n, n_near, form_n.

    Near words differ by one inserted, deleted or replaced letter; n_near
    counts them.  The form is the near word with the largest n (ties: the
    smallest), if that is at least ``ratio`` times the word's own, else null.
    The root follows forms to the last, and is the word itself if it has no
    form.  Words are distinct and not null, as :func:`count_words` returns them.
    """
    words = settled(words.select("word", "n"))
    size = F.length("word")
    cut = lambda k: F.floor(k * F.col("size") / F.col("parts")).cast("int")
    shared = (
        words.withColumn("extra", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("size", size - F.col("extra")).where("size > 0")
        .withColumn("parts", F.greatest(F.lit(3), F.ceil(F.col("size") / PART)).cast("int"))
        .withColumn("k", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("begin", cut(F.col("k"))).withColumn("end", cut(F.col("k") + 1) + F.col("extra"))
        .select(
            F.concat_ws(" ", "size", "k", F.substring("word", F.lit(1), F.col("begin")), F.substring("word", F.col("end") + 1, size)).alias("kept"),
            F.substring("word", F.col("begin") + 1, F.col("end") - F.col("begin")).alias("part"),
            "extra", (F.col("k") == F.col("parts") - 1).alias("last"), "word", "n",
        )
    )
    buckets = 1 + words.count() * 6 // BUCKET_ROWS
    near = (
        shared.groupBy(F.pmod(F.xxhash64("kept"), F.lit(buckets)).alias("bucket"))
        .applyInArrow(_near_in_bucket, "word string, n_near long, form string, form_n long")
        .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("best"))
    )
    linked = settled(
        words.join(near, "word", "left").withColumn("best", F.when(-F.col("best.order") >= ratio * F.col("n"), F.col("best")))
        .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.form").alias("form"), (-F.col("best.order")).alias("form_n"))
    )
    return linked.join(_last_forms(linked), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last_forms(linked: DataFrame) -> DataFrame:
    """Where the forms of each word with a form end: word, root.  Every turn doubles the steps taken."""
    ahead = linked.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = settled(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        ahead = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return ahead


def document_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preferred spelling of every word in the documents, with typing slips planted in one word of 97."""
    return link_variants(count_words(spark.read.parquet(f"{sf_dir}/documents.parquet"), slip_every=97))

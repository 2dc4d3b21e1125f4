"""Phrases whose words occur together more often than apart.

Phrases are counted by sorting.  Every word of a text begins a suffix, and a
multikey three-way quicksort orders pointers to these suffixes word by word:
each step splits all partitions around a pivot word into smaller, equal and
larger ones.  An equal partition at depth d holds the suffixes that begin with
the same d words, so its size counts that phrase, and it goes on to the next
word until the longest phrase length is reached.

Slices of text are sorted where they are, and Spark adds up their counts by
phrase, so even a phrase in every document reaches its counter once per
slice.  Before a slice is sorted, words and then pairs of words are counted
over the whole corpus.  Suffixes are abandoned where a pair begins that is too
rare everywhere, as no longer phrase can be more frequent than its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.frames import settled
from carelake.llm.text_arrays import distinct, flat_text, mix, take_strings, text_slices, word_hashes, word_spans

SLICE_BYTES = 8 << 20
#: Size of the table of frequent hashes, 8 MB at any corpus size.  Two that share a bit keep each other; counts stay exact.
FILTER_BITS = 26
_COUNTS = "lang string, phrase string, n long, code long"

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = True
_OUTSIDE = _BREAK.copy()
_OUTSIDE[[9, 32]] = True


class _Slice:
    """The words of some texts: their hashes, which differ between languages, and how many follow within a piece."""

    def __init__(self, part: pa.RecordBatch):
        data, offsets = flat_text(part.column("text"))
        data = np.where((data >= 65) & (data <= 90), data | 32, data)
        starts, ends, first = word_spans(data, offsets, ~_OUTSIDE[data])
        self.langs = part.column("lang")
        self.document = np.repeat(np.arange(part.num_rows), np.diff(first))
        names, lang = np.unique(np.array(self.langs.to_pylist(), dtype=object), return_inverse=True)
        seeds = np.array([hash_text(name) for name in names], dtype=np.uint64)
        # Words count three times, so that "es" in texts of "de" differs from "de" in texts of "es".
        self.codes = mix(word_hashes(data, starts, ends) * np.uint64(3) + seeds[lang][self.document])
        breaks = np.concatenate([[0], np.cumsum(_BREAK[data])])
        self.joined = np.zeros(len(starts), dtype=bool)
        self.joined[:-1] = (breaks[starts[1:]] == breaks[starts[:-1]]) & (self.document[1:] == self.document[:-1])
        # All words with one space after each, so that phrases are ranges of it.
        sizes = ends - starts + 1
        self.begins = np.cumsum(sizes) - sizes
        self.sizes = sizes
        source = np.repeat(starts - self.begins, sizes) + np.arange(int(sizes.sum()))
        self.text = data[np.minimum(source, max(0, len(data) - 1))]
        self.text[self.begins + sizes - 1] = 32

    def pairs(self) -> np.ndarray:
        """Hash of every word with the next."""
        codes = np.zeros(len(self.codes), dtype=np.uint64)
        codes[:-1] = mix(self.codes[:-1] * np.uint64(3) + self.codes[1:])
        return codes

    def counted(self, at: np.ndarray, length: np.ndarray | int, n: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
        """Rows for the phrases of ``length`` words from word ``at``."""
        last = at + length - 1
        return pa.RecordBatch.from_arrays([
            self.langs.take(pa.array(self.document[at])), take_strings(self.text, self.begins[at], self.begins[last] + self.sizes[last] - 1),
            pa.array(n, pa.int64()), pa.array(codes.view(np.int64)),
        ], names=["lang", "phrase", "n", "code"])


def hash_text(text: str) -> int:
    """64-bit hash of one short text."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return int(word_hashes(data, np.array([0]), np.array([len(data)]))[0])


def count_prefixes(words: np.ndarray, at: np.ndarray, length: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each run of 1 to ``depth`` words begins a suffix: an example's place, its length, its count.

    ``words`` holds non-negative word numbers.  Suffixes begin at the places
    ``at`` and are ``length`` words long.  All partitions of the multikey
    three-way quicksort take their next step at once.
    """
    known = np.zeros(len(at), dtype=np.int64)
    part = np.zeros(len(at), dtype=np.int64)
    found = []
    while len(at):
        key = np.where(known < length, words[np.minimum(at + known, len(words) - 1)], -1)
        first = np.flatnonzero(np.diff(part, prepend=-1))
        size = np.diff(np.append(first, len(part)))
        pivot = np.repeat(key[first + size // 2], size)
        side = 3 * part + np.sign(key - pivot) + 1
        order = np.argsort(side, kind="stable")
        at, length, known, side, key = at[order], length[order], known[order], side[order], key[order]
        new = np.diff(side, prepend=-1) != 0
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(side)))
        part = np.cumsum(new) - 1
        equal = side % 3 == 1
        known = known + equal
        whole = first[equal[first] & (key[first] >= 0)]
        found.append((at[whole], known[whole], size[part[whole]]))
        # A suffix alone in its partition counts once at every further length.
        alone = np.flatnonzero((size[part] == 1) & (known < np.minimum(length, depth)))
        more = np.minimum(length[alone], depth) - known[alone]
        step = np.arange(int(more.sum())) - np.repeat(np.cumsum(more) - more, more)
        found.append((np.repeat(at[alone], more), np.repeat(known[alone], more) + step + 1, np.ones(len(step), dtype=np.int64)))
        left = (size[part] > 1) & (known < depth) & ~(equal & (key < 0))
        at, length, known, part = at[left], length[left], known[left], part[left]
    return tuple(np.concatenate(column) for column in zip(*found)) if found else (at, known, part)


def _has(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    bit = codes >> np.uint64(59 - len(table).bit_length())
    return (table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) > 0


def _frequent(counts: DataFrame) -> np.ndarray:
    """A table with one bit set for the code of every row."""
    bit = F.shiftrightunsigned("code", 64 - FILTER_BITS)
    rows = counts.groupBy(F.shiftright(bit, 6).cast("int").alias("place")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(code, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), dtype=np.uint64)
    table[rows.column("place").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return table


def _words(slice_bytes: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", slice_bytes):
            words = _Slice(part)
            codes, places = distinct(words.codes)
            example = np.empty(len(codes), dtype=np.int64)
            example[places] = np.arange(len(places))
            yield words.counted(example, 1, np.bincount(places, minlength=len(codes)), codes)

    return run


def _pairs(frequent_words: Callable[[], np.ndarray]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            words = _Slice(part)
            often = _has(frequent_words(), words.codes)
            often[:-1] &= often[1:] & words.joined[:-1]
            codes, places = distinct(words.pairs()[often & words.joined])
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(np.bincount(places, minlength=len(codes)), pa.int64())],
                                             names=["code", "n"])

    return run


def _phrases(frequent_words: Callable[[], np.ndarray], frequent_pairs: Callable[[], np.ndarray], longest: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            words = _Slice(part)
            often = _has(frequent_words(), words.codes)
            often[:-1] &= often[1:]
            often &= words.joined & _has(frequent_pairs(), words.pairs())
            length = np.ones(len(often), dtype=np.int64)
            for _ in range(longest - 1):
                length[:-1] = np.where(often[:-1], 1 + np.minimum(length[1:], longest - 1), 1)
            at = np.flatnonzero(often)
            at, size, n = count_prefixes(distinct(words.codes)[1], at, length[at], longest)
            kept = size > 1
            yield words.counted(at[kept], size[kept], n[kept], np.zeros(int(kept.sum()), dtype=np.uint64))

    return run


def count_phrases(docs: DataFrame, longest: int = 5, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Words and phrases of up to ``longest`` words that occur ``least`` times or more (lang, phrase, n), and all words per lang (lang, n).

    ``docs`` needs ``lang`` (null: ``und``) and ``text`` (null: empty); other
    columns are ignored.  A-Z are lower-cased.  Phrases don't reach across
    line ends or any of ``.,;:!?``; occurrences may overlap, and repeated rows
    count each time.
    """
    source = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    words = settled(source.mapInArrow(_words(SLICE_BYTES), _COUNTS).groupBy("lang", "phrase", "code").agg(F.sum("n").alias("n")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    words = words.where(F.col("n") >= least)
    context = docs.sparkSession.sparkContext
    often = context.broadcast(_frequent(words))
    pairs = source.mapInArrow(_pairs(lambda: often.value), "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    often_paired = context.broadcast(_frequent(pairs.where(F.col("n") >= least)))
    phrases = source.mapInArrow(_phrases(lambda: often.value, lambda: often_paired.value, longest), _COUNTS)
    phrases = phrases.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return settled(words.select("lang", "phrase", "n").union(phrases)), totals


def find_collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases per language whose parts belong together most: lang, rank, phrase, a, l, r, n, score.

    A phrase that occurs ``a`` times is cut where its two parts, which occur
    ``l`` and ``r`` times, fit together least; its score is 1000 * a * n /
    (l * r), rounded down, for ``n`` words in the language.  Phrases that
    occur only within one longer phrase are left out.  Ties go to the more
    frequent phrase, then by its text.
    """
    counts, totals = count_phrases(docs, longest, least)
    words = F.split("phrase", " ")
    phrases = counts.withColumn("words", words).withColumn("size", F.size("words")).where("size > 1")
    span = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    within = (
        phrases.where("size > 2")
        .withColumn("part_size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part_size") + 1)))
        .select("lang", span(F.col("start"), F.col("part_size")).alias("phrase"), "n").distinct()
    )
    cuts = (
        phrases.join(within, ["lang", "phrase", "n"], "left_anti")
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
        .select("lang", "phrase", F.col("n").alias("a"), "k", span(F.lit(1), F.col("k")).alias("left"), span(F.col("k") + 1, F.col("size")).alias("right"))
    )
    part = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    scored = (
        cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang")
        .withColumn("thousand", F.lit(1000).cast("decimal(4,0)"))
        .withColumn("above", F.col("thousand") * (wide("a") * wide("n"))).withColumn("below", wide("l") * wide("r"))
        .withColumn("score", F.expr("above div below"))
    )
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words in each language of the documents."""
    return find_collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))

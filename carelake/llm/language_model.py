"""Score texts with a hierarchical Pitman-Yor language model.

Every word is a context with a Chinese restaurant of its own, in which the
words that follow it are seated.  Contexts send their tables as customers to a
parent that they share with the other contexts of their group, and all parents
draw from one base: the frequencies of frequent words, and an equal share of
the rest for every other word.  Gibbs sweeps seat the customers again given the
tables of all others, and the predictive probabilities of several seatings are
averaged.

Pairs of neighbouring words are dealt by the hash of the first, so a group
holds whole restaurants and needs nothing from other groups.  The number of
groups grows with the corpus, their size doesn't.  A context too large for one
group is split by the word that follows: first the share of a class of words is
predicted, then the word within its class.  Such a context's pairs may be very
frequent too, so each slice of texts asks once for every distinct pair and keeps
its occurrences at home.  Only the frequent words, of which
there is a fixed number at most, are held by every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.frames import settled
from carelake.llm.text_arrays import (
    distinct,
    flat_text,
    mix,
    pack_positions,
    text_slices,
    unpack_positions,
    word_hashes,
    word_spans,
)

SLICE_BYTES = 8 << 20
#: Frequent words are those above one in this number of tokens.
FREQUENT = 65_535
#: Tokens in one group, about; a context with more than a quarter of that is split.
GROUP_TOKENS = 2_000_000
END = mix(np.array([1], dtype=np.uint64))[0]
#: Discount and strength of the contexts' restaurants and of their parents.
CONTEXT_DISCOUNT, CONTEXT_STRENGTH = 0.8, 2.0
PARENT_DISCOUNT, PARENT_STRENGTH = 0.6, 10.0
SWEEPS, SAMPLES = 5, 3
#: Kinds of groups: whole contexts, split contexts by class of word, and words that are only counted.
WHOLE, SPLIT, COUNTED = 0, 1, 2

_ONE = np.uint64(1)
_WORD_BITS = np.uint64((1 << 31) - 1)


def _tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased word hashes of all texts with an end after each, and where every text's begin."""
    data, offsets = flat_text(part.column("text"))
    starts, ends, first = word_spans(data, offsets)
    words = np.insert(word_hashes(data, starts, ends, lower=True), first[1:], END)
    return words, first + np.arange(len(first))


def _find(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Place of every value in the sorted ``table``, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    places = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[places] == values, places, -1)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text", SLICE_BYTES):
        words, places = distinct(_tokens(part)[0])
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(np.bincount(places))], names=["word", "n"])


@dataclass
class Vocabulary:
    """Frequent words with their counts, by hash; all tokens and distinct words learned from."""

    words: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int

    def __post_init__(self):
        every = self.tokens + self.distinct + 1
        self.chances = (self.counts + 1) / every
        #: Chance of each other word, one unseen word included.
        self.other = (1 - self.chances.sum()) / (self.distinct + 1 - len(self.words))
        order = np.argsort(self.words & _WORD_BITS, kind="stable")
        self._short, self._order = (self.words & _WORD_BITS)[order], order
        self.split = self.words[self.counts > GROUP_TOKENS // 4]
        inside = int(self.counts[self.counts > GROUP_TOKENS // 4].sum())
        #: Bits of a hash that name the group, by kind.
        self.bits = [max(0, n // GROUP_TOKENS).bit_length() for n in (self.tokens - inside, inside, self.tokens - int(self.counts.sum()))]

    def base(self, short: np.ndarray) -> np.ndarray:
        """Chance of every word, given by the last 31 bits of its hash."""
        places = _find(self._short, short)
        return np.append(self.chances[self._order], self.other)[places]

    def class_chance(self, group: int) -> float:
        """Chance of all words whose hashes begin with the bits of a split group."""
        inside = _top(self.words, self.bits[SPLIT]) == group
        return float(self.chances[inside].sum() + (1 - self.chances.sum()) / 2 ** self.bits[SPLIT])


def _top(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), dtype=np.int64)


def _vocabulary(training: DataFrame) -> Vocabulary:
    counts = settled(training.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    rows = counts.where(F.col("n") * FREQUENT > tokens).toArrow()
    hashes = rows.column("word").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], rows.column("n").to_numpy()[order], tokens, words)


def seat(customers: np.ndarray, new: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that ``customers`` of one dish open; ``new`` is the weight of opening one.

    Up to eight customers sit down one by one; later ones in groups of an
    eighth of those seated, which share the chance of the group's first.
    """
    order = np.argsort(-customers, kind="stable")
    left, weight = customers[order], new[order]
    tables, seated = np.minimum(left, 1).astype(np.int64), 1
    while (active := int(np.searchsorted(-left, -seated, side="left"))) > 0:
        group = max(1, seated // 8)
        chance = weight[:active] / (weight[:active] + seated - discount * tables[:active])
        tables[:active] += rng.binomial(np.minimum(group, left[:active] - seated), np.clip(chance, 0, 1))
        seated += group
    out = np.empty_like(tables)
    out[order] = tables
    return out


class Restaurants:
    """The restaurants of some contexts and their parent, seated by Gibbs sweeps.

    ``pairs`` are distinct: a context in the upper half, a word in the lower;
    ``customers`` says how often each occurs, ``base`` gives words' chances.
    """

    def __init__(self, pairs: np.ndarray, customers: np.ndarray, base, seed: int):
        rng = np.random.default_rng(seed)
        self.pairs, self.customers, self.base = pairs, customers, base
        self.words, self._word = distinct(pairs & _WORD_BITS)
        self.contexts, self._context = distinct(pairs >> np.uint64(31))
        self.seated = np.bincount(self._context, weights=customers, minlength=len(self.contexts))
        self.samples = []
        chances = base(self.words)
        tables, parent = np.ones(len(pairs), dtype=np.int64), np.ones(len(self.words), dtype=np.int64)
        for sweep in range(SWEEPS):
            sent, total = self._sums(tables)
            drawn = self._parent(sent, parent, sent.sum(), parent.sum(), chances)
            tables = seat(customers, (CONTEXT_STRENGTH + CONTEXT_DISCOUNT * total)[self._context] * drawn[self._word], CONTEXT_DISCOUNT, rng)
            sent = self._sums(tables)[0]
            parent = seat(sent, (PARENT_STRENGTH + PARENT_DISCOUNT * parent.sum()) * chances, PARENT_DISCOUNT, rng)
            if sweep >= SWEEPS - SAMPLES:
                self.samples.append((tables, parent))

    def _sums(self, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tables of every word and of every context."""
        return (np.bincount(self._word, weights=tables, minlength=len(self.words)).astype(np.int64),
                np.bincount(self._context, weights=tables, minlength=len(self.contexts)))

    @staticmethod
    def _parent(sent, tables, all_sent, all_tables, chances):
        return (sent - PARENT_DISCOUNT * tables + (PARENT_STRENGTH + PARENT_DISCOUNT * all_tables) * chances) / (PARENT_STRENGTH + all_sent)

    def predict(self, pairs: np.ndarray) -> np.ndarray:
        """Probability of each pair's word after its context, averaged over the samples."""
        words = pairs & _WORD_BITS
        # What was never seen has place -1, where the zero added to every array stands.
        pair, word, context = _find(self.pairs, pairs), _find(self.words, words), _find(self.contexts, pairs >> np.uint64(31))
        at = lambda values, places: np.append(values, 0)[places]
        chances, out = self.base(words), np.zeros(len(pairs))
        for tables, parent in self.samples:
            sent, total = self._sums(tables)
            drawn = self._parent(at(sent, word), at(parent, word), sent.sum(), parent.sum(), chances)
            direct = at(self.customers - CONTEXT_DISCOUNT * tables, pair)
            out += (direct + (CONTEXT_STRENGTH + CONTEXT_DISCOUNT * at(total, context)) * drawn) / (CONTEXT_STRENGTH + at(self.seated, context))
        return out / SAMPLES


_DEALT = pa.schema([("kind", pa.int32()), ("bucket", pa.int64()), ("slice", pa.string()), ("start", pa.int64()), ("tokens", pa.binary()), ("texts", pa.binary()),
                    ("ids", pa.list_(pa.int64())), ("sums", pa.list_(pa.float64()))])


def _deal(known: Vocabulary):
    """All pairs of neighbours and all words that aren't frequent, by group.

    A slice's own row has sums of its frequent words by text, and its tokens after
    split contexts as places among the distinct pairs that it asks for.
    """

    def rows(kind: int, name: str, bucket: np.ndarray, tokens: np.ndarray, text: np.ndarray) -> list[tuple]:
        order = np.argsort(bucket, kind="stable")
        bucket, tokens, text = bucket[order], tokens[order], text[order]
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
        return [(kind, int(bucket[i]), name, None, tokens[i:j].tobytes(), pack_positions(text[i:j]), None, None) for i, j in zip(cuts, [*cuts[1:], len(bucket)])]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in enumerate(text_slices(batches, "text", SLICE_BYTES)):
            name = f"{TaskContext.get().partitionId()}-{number}"
            words, first = _tokens(part)
            before = np.concatenate([[END], words[:-1]])
            before[first[:-1]] = END
            text = np.repeat(np.arange(part.num_rows), np.diff(first))
            learned = part.column("learned").to_numpy(zero_copy_only=False)[text].astype(np.uint64)
            place = _find(known.words, words)
            rare = place < 0
            base = np.log10(np.append(known.counts, 0)[place] + 1)
            sums = np.stack([np.diff(first), *(np.add.reduceat(x, first[:-1]) for x in ((~rare).astype(float), base))])
            pairs = (before >> _ONE << np.uint64(32)) | ((words & _WORD_BITS) << _ONE) | learned
            split = _find(known.split, before) >= 0
            asked, at = distinct(pairs[split] >> _ONE)
            example = np.empty(len(asked), dtype=np.uint64)
            example[at] = words[split]
            bucket = _top(example, known.bits[SPLIT])
            order = np.argsort(bucket, kind="stable")
            place = np.empty(len(asked), dtype=np.uint32)
            place[order] = np.arange(len(asked))
            counts = np.bincount(at, weights=learned[split], minlength=len(asked)).astype(np.uint32)[order]
            asked, bucket = asked[order], bucket[order]
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
            out = [(-1, TaskContext.get().partitionId() << 32 | number, name, None, place[at].tobytes(), pack_positions(text[split]), part.column("id").to_pylist(), sums.ravel().tolist())]
            out += [(SPLIT, int(bucket[i]), name, int(i), asked[i:j].tobytes(), counts[i:j].tobytes(), None, None) for i, j in zip(cuts, [*cuts[1:], len(bucket)])]
            out += rows(WHOLE, name, _top(before[~split], known.bits[WHOLE]), pairs[~split], text[~split])
            out += rows(COUNTED, name, _top(words[rare], known.bits[COUNTED]), (words[rare] & ~_ONE) | learned[rare], text[rare])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _DEALT.types)], schema=_DEALT)

    return run


def _pair_scores(known: Vocabulary, kind: int, bucket: int, pairs: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log10 probability of the distinct ``pairs`` of a group, each ``learned`` so often, and every pair's place among them."""
    asked, at = distinct(pairs)
    customers = np.bincount(at, weights=learned, minlength=len(asked)).astype(np.int64)
    share = known.class_chance(bucket) if kind == SPLIT else 1.0
    rooms = Restaurants(asked[customers > 0], customers[customers > 0], lambda words: known.base(words) / share, 2 * bucket + kind)
    chance = rooms.predict(asked)
    if kind == SPLIT:
        order = np.argsort(known.words >> _ONE & np.uint64((1 << 32) - 1))
        context = asked >> np.uint64(31)
        everyone = known.counts[order][_find((known.words >> _ONE & np.uint64((1 << 32) - 1))[order], context)]
        here = np.append(rooms.seated, 0)[_find(rooms.contexts, context)]
        chance *= (here + CONTEXT_STRENGTH * share) / (everyone + CONTEXT_STRENGTH)
    return np.log10(chance)[None], at


def _group_scores(known: Vocabulary):
    def run(table: pa.Table) -> pa.Table:
        out = table.select(["slice", "start", "tokens", "texts", "ids", "sums"])
        kind, bucket = table.column("kind")[0].as_py(), table.column("bucket")[0].as_py()
        if kind < 0:
            return out
        tokens = np.concatenate([np.frombuffer(x, dtype=np.uint64) for x in table.column("tokens").to_pylist()])
        if kind == SPLIT:
            learned = np.concatenate([np.frombuffer(x, dtype=np.uint32) for x in table.column("texts").to_pylist()])
            values, at = _pair_scores(known, kind, bucket, tokens, learned)
            ends = np.cumsum([len(x) // 8 for x in table.column("tokens").to_pylist()])
            found = pa.array(np.split(values[0][at], ends[:-1]), pa.list_(pa.float64()))
            return out.set_column(2, "tokens", pa.nulls(len(out), pa.binary())).set_column(3, "texts", pa.nulls(len(out), pa.binary())).set_column(5, "sums", found)
        if kind == COUNTED:
            words, at = distinct(tokens >> _ONE)
            counts = np.bincount(at, weights=(tokens & _ONE).astype(float), minlength=len(words))
            values = np.stack([counts > 0, np.log10(counts + 1)])
        else:
            values, at = _pair_scores(known, kind, bucket, tokens >> _ONE, tokens & _ONE)
        texts, sums, start = [], [], 0
        for packed in table.column("texts").to_pylist():
            own = unpack_positions(packed)
            begins = np.flatnonzero(np.diff(own, prepend=-1))
            texts.append(pack_positions(own[begins]))
            sums.append(np.add.reduceat(values[:, at[start : start + len(own)]], begins, axis=1).ravel())
            start += len(own)
        return out.set_column(2, "tokens", pa.nulls(len(out), pa.binary())).set_column(3, "texts", pa.array(texts, pa.binary())).set_column(5, "sums", pa.array(sums, pa.list_(pa.float64())))

    return run


def _text_sums(table: pa.Table) -> pa.Table:
    """Add up what the groups found for the texts of one slice: known words and their base, or scores."""
    index = table.filter(pc.is_valid(table.column("ids"))).to_pylist()[0]
    total = np.vstack([np.array(index["sums"]).reshape(3, -1), np.zeros(len(index["ids"]))])
    at, text = np.frombuffer(index["tokens"], dtype=np.uint32), unpack_positions(index["texts"])
    scores = np.zeros(int(at.max()) + 1 if len(at) else 0)
    rest = table.filter(pc.is_null(table.column("ids")))
    for start, texts, sums in zip(rest.column("start").to_pylist(), rest.column("texts").to_pylist(), rest.column("sums")):
        if start is not None:
            scores[start : start + len(sums)] = sums.values.to_numpy()
        else:
            places = unpack_positions(texts)
            found = sums.values.to_numpy().reshape(-1, len(places))
            total[3 if len(found) == 1 else slice(1, 3), places] += found[0] if len(found) == 1 else found
    total[3] += np.bincount(text, weights=scores[at], minlength=len(index["ids"]))
    return pa.table({"doc_id": pa.array(index["ids"], pa.int64()), "n_tokens": pa.array(total[0].astype(np.int64)), "n_known": pa.array(total[1].astype(np.int64)),
                     "counts": pa.array(total[2]), "score": pa.array(total[3])})


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probability of every whole text, with the model learned from the rows that ``learn`` selects.

    ``docs`` needs doc_id and text; other columns are ignored.  Tokens are the
    words in lower case (A-Z only) and an end, so null and empty texts have
    one token.  A repeated row is learned from and returned as often as it
    occurs.  Returns doc_id, n_tokens, n_known (tokens seen in learning),
    train_tokens, base_score (add-one unigram estimate) and score.

    Within a group, contexts are told apart by 32 bits of their hash and words
    by 31, so about one in some thousands shares its place with another.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("id"), "text", F.coalesce(learn, F.lit(False)).alias("learned"))
    known = _vocabulary(source.where("learned"))
    dealt = source.mapInArrow(_deal(known), "kind int, bucket long, slice string, start long, tokens binary, texts binary, ids array<long>, sums array<double>")
    scored = dealt.groupBy("kind", "bucket").applyInArrow(_group_scores(known), "slice string, start long, tokens binary, texts binary, ids array<long>, sums array<double>")
    summed = scored.groupBy("slice").applyInArrow(_text_sums, "doc_id long, n_tokens long, n_known long, counts double, score double")
    base = F.col("counts") - F.col("n_tokens") * float(np.log10(known.tokens + known.distinct + 1))
    return summed.select("doc_id", "n_tokens", "n_known", F.lit(known.tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from the six sevenths that a hash of doc_id selects."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

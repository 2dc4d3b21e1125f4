"""Toxicity scores from a lexicon of abusive terms and the words around each hit.

The lexicon is learned from labelled texts: whole words and word stems that
toxic texts use far more often than others.  Its terms form a trie.  The
Levenshtein automaton of every term, which also accepts words one edit away,
is intersected with that trie once, into one table of states and letters.
Reading a word then takes one table look-up per letter, for all words of many
texts at once, and misspelled terms are caught on the way.

Each hit is weighed by its context: the words within a window around it, and
whether it stands between quotation marks, shift its score by how often they
accompany abuse and how often a quotation or report.  A logistic function of a
text's hits gives its score.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.frames import settled
from carelake.llm.grams import sums_per_text
from carelake.llm.text_arrays import mix, range_hashes, text_slices

SLICE_BYTES = 1 << 20
#: Terms of fewer letters must match exactly, as too many other words are one edit away.
EDIT_LENGTH = 5
STEM_LENGTHS = (4, 8)
WINDOW = 5
CONTEXT_BITS = 12
QUOTED = 1 << CONTEXT_BITS
#: Harmless hits between quotation marks that are assumed before any are seen.
QUOTED_PRIOR = 10
_QUOTES = [ord(c) for c in "\"“”„«»「」"]


@lru_cache(maxsize=1)
def _word_letters() -> np.ndarray:
    letters = np.fromiter((chr(i).isalnum() for i in range(0x110000)), dtype=bool, count=0x110000)
    letters[[ord("@"), ord("$")]] = True
    return letters


@dataclass(frozen=True)
class TermAutomaton:
    """Accepts the terms, words that begin with a stem, and words one edit from a long whole term.

    ``letters`` gives each code point its column of ``steps``; state 0 rejects
    and state 1 is the start.  ``term`` and ``edits`` tell what a word that
    ends in a state has matched (-1: nothing).
    """

    letters: np.ndarray
    steps: np.ndarray
    term: np.ndarray
    edits: np.ndarray

    def read(self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The state in which every word ends."""
        columns = self.letters[np.minimum(codes, len(self.letters) - 1)]
        state = np.ones(len(starts), dtype=np.int32)
        going = np.flatnonzero(sizes > 0)
        depth = 0
        while len(going):
            state[going] = self.steps[state[going], columns[starts[going] + depth]]
            depth += 1
            going = going[(state[going] > 0) & (sizes[going] > depth)]
        return state


def build_automaton(terms: list[tuple[str, bool]]) -> TermAutomaton:
    """The automaton of ``terms``: (text, True) for whole words, (text, False) for stems."""
    children: list[dict[str, int]] = [{}]
    ends: dict[int, int] = {}
    stems: dict[int, int] = {}
    for number, (text, whole) in enumerate(terms):
        node = 0
        for letter in text:
            if letter not in children[node]:
                children[node][letter] = len(children)
                children.append({})
            node = children[node][letter]
        (ends if whole else stems)[node] = number

    def step(state: frozenset, letter: str) -> frozenset:
        # A member is (node, edits so far), or (-1, stem) once a stem has been read.
        after = set()
        for node, edits in state:
            if node < 0:
                return frozenset([(node, edits)])
            below = children[node]
            if letter in below:
                if edits == 0 and below[letter] in stems:
                    return frozenset([(-1, stems[below[letter]])])
                after.add((below[letter], edits))
            if edits == 0:
                after.add((node, 1))
                for child in below.values():
                    after.add((child, 1))
                    if letter in children[child]:
                        after.add((children[child][letter], 1))
        return frozenset(m for m in after if m[1] == 0 or (m[0], 0) not in after)

    def matched(state: frozenset) -> tuple[int, int]:
        found = []
        for node, edits in state:
            if node < 0:
                return edits, 0
            near = [node] if edits else [node, *children[node].values()]
            found += [(edits or int(n != node), ends[n]) for n in near if n in ends]
        found = sorted(f for f in found if f[0] == 0 or len(terms[f[1]][0]) >= EDIT_LENGTH)
        return (found[0][1], found[0][0]) if found else (-1, 0)

    alphabet = sorted({letter for text, _ in terms for letter in text})
    numbers = {frozenset(): 0, frozenset([(0, 0)]): 1}
    waiting, steps = list(numbers), []
    for state in waiting:
        row = []
        for letter in ["", *alphabet]:
            after = step(state, letter)
            if after not in numbers:
                numbers[after] = len(numbers)
                waiting.append(after)
            row.append(numbers[after])
        steps.append(row)
    letters = np.zeros(max(map(ord, alphabet), default=0) + 2, dtype=np.int32)
    letters[[ord(a) for a in alphabet]] = np.arange(1, len(alphabet) + 1)
    term, edits = np.array([matched(state) for state in waiting]).T
    return TermAutomaton(letters, np.array(steps, dtype=np.int32), term, edits)


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon, the weight of each term by its edits, the weight of each context, and the final function."""

    terms: list[tuple[str, bool]]
    automaton: TermAutomaton
    term_weights: np.ndarray
    context_weights: np.ndarray
    output: np.ndarray


@dataclass(frozen=True)
class _Hits:
    """Words of some texts that match a term: their text, term, edits, and the contexts they stand in (-1: none)."""

    text: np.ndarray
    term: np.ndarray
    edits: np.ndarray
    contexts: np.ndarray


def _find_hits(texts: list[str | None], automaton: TermAutomaton) -> _Hits:
    lowered = [(t or "").lower() for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    offsets = np.cumsum([0, *map(len, lowered)])
    inside = np.concatenate([[False], _word_letters()[codes], [False]])
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(codes))]
    first[edges] = inside[1:-1][edges]
    last[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    state = automaton.read(codes, starts, ends - starts)
    hit = np.flatnonzero(automaton.term[state] >= 0)
    text = np.searchsorted(offsets, starts[hit], side="right") - 1
    around = hit[:, None] + np.array([k for k in range(-WINDOW, WINDOW + 1) if k])
    begin, end = np.searchsorted(starts, offsets[text]), np.searchsorted(starts, offsets[text + 1])
    within = (around >= begin[:, None]) & (around < end[:, None])
    words, place = np.unique(around[within], return_inverse=True)
    values = range_hashes(mix(codes.astype(np.uint64) + np.uint64(1)), starts[words], ends[words]) if len(words) else np.zeros(0, np.uint64)
    contexts = np.full((len(hit), 2 * WINDOW + 1), -1, dtype=np.int64)
    contexts[:, :-1][within] = (values >> np.uint64(64 - CONTEXT_BITS)).astype(np.int64)[place]
    # Between quotation marks: an odd number of them before the word in its line, and another one after it.
    quotes = np.flatnonzero(np.isin(codes, _QUOTES))
    lines = np.unique(np.concatenate([offsets, np.flatnonzero(codes == 10)]))
    line = np.searchsorted(lines, starts[hit], side="right") - 1
    before = np.searchsorted(quotes, starts[hit])
    opened = (before - np.searchsorted(quotes, lines[line])) % 2 == 1
    closed = np.searchsorted(quotes, np.append(lines, len(codes))[line + 1]) > before
    contexts[opened & closed, -1] = QUOTED
    return _Hits(text, automaton.term[state[hit]], automaton.edits[state[hit]], contexts)


def _sample_labelled(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Text and label of about ``rows`` documents, chosen by a hash of doc_id."""
    labels = labels.where("label in (0, 1) and doc_id is not null").groupBy(F.col("doc_id").alias("of")).agg(F.max("label").cast("int").alias("label"))
    share = min(1.0, rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("of"), F.lit(1 << 32)) < int(share * (1 << 32)))
    # `chosen` holds about `rows` pairs of numbers, whatever the size of the tables.
    return settled(docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("of")).select("label", F.coalesce("text", F.lit("")).alias("text")))


def _learn_terms(sample: DataFrame, most: int) -> tuple[list[tuple[str, bool]], list[float]]:
    """Words and stems that mark toxic texts, with the logarithm of how much more often they occur there.

    A piece counts by the lower end of a confidence interval for the share of
    its texts that are toxic.  Of pieces that begin alike, the best is taken,
    and among equals the longest.
    """
    whole = lambda word: F.concat(word, F.lit(" "))
    low, high = STEM_LENGTHS
    stems = lambda word: F.transform(
        F.when(F.length(word) > low, F.sequence(F.lit(low), F.least(F.lit(high), F.length(word) - 1))).otherwise(F.array().cast("array<int>")),
        lambda size: F.substring(word, F.lit(1), size))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}@$]+"), F.lit(0)))
    pieces = F.array_distinct(F.flatten(F.transform(words, lambda word: F.array_append(stems(word), whole(word)))))
    size = sample.agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("all")).first()
    toxic, clean = size["toxic"] or 0, size["all"] - (size["toxic"] or 0)
    counted = sample.select("label", F.explode(pieces).alias("piece")).groupBy("piece").agg(F.sum("label").alias("t"), F.count(F.lit(1)).alias("n"))
    share = F.col("t") / F.col("n")
    z = 2.0
    bound = (share + z * z / 2 / F.col("n") - z * F.sqrt(share * (1 - share) / F.col("n") + z * z / 4 / F.col("n") / F.col("n"))) / (1 + z * z / F.col("n"))
    best = counted.where("t > 3").withColumn("bound", bound).where("bound > 0.5").orderBy(F.desc("bound"), F.desc(F.length("piece")), "piece").limit(50 * most)
    terms, weights = [], []
    accepted, begun = set(), set()
    for row in best.collect():
        piece = row["piece"]
        beginnings = {piece[:k] for k in range(1, len(piece) + 1)}
        if len(terms) < most and piece not in begun and not beginnings & accepted:
            accepted.add(piece)
            begun |= beginnings
            terms.append((piece.rstrip(" "), piece.endswith(" ")))
            weights.append(math.log((row["t"] + 0.5) / (toxic + 1)) - math.log((row["n"] - row["t"] + 0.5) / (clean + 1)))
    return terms, weights


def _count_hits(sample: DataFrame, automaton: TermAutomaton) -> tuple[np.ndarray, np.ndarray]:
    """Texts with each term at 0 and 1 edits, and hits in each context: one row for clean texts, one for toxic ones."""
    places = 2 * int(automaton.term.max() + 1)
    slice_bytes = SLICE_BYTES

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", slice_bytes):
            hits = _find_hits(part.column("text").to_pylist(), automaton)
            label = part.column("label").to_numpy()
            text, place = np.unique(np.stack([hits.text, 2 * hits.term + hits.edits]), axis=1)
            hit, column = np.nonzero(hits.contexts >= 0)
            keys = np.concatenate([place, places + hits.contexts[hit, column]])
            toxic = np.concatenate([label[text], label[hits.text[hit]]])
            found, n = np.unique(2 * keys + toxic, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(n, pa.int64())], names=["key", "n"])

    rows = sample.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2 * (places + QUOTED + 1))
    counts[rows.column("key").to_numpy()] = rows.column("n").to_numpy()
    counts = counts.reshape(-1, 2).T
    return counts[:, :places], counts[:, places:]


def _signals(texts: list[str | None], model: ToxicityModel) -> np.ndarray:
    """Per text the weight of its strongest hit and, on a logarithmic scale, of all its hits."""
    hits = _find_hits(texts, model.automaton)
    context = np.append(model.context_weights, 0)[hits.contexts].sum(axis=1)
    weight = np.maximum(model.term_weights[2 * hits.term + hits.edits] + context, 0)
    first = np.searchsorted(hits.text, np.arange(len(texts) + 1))
    strongest = np.zeros(len(texts))
    np.maximum.at(strongest, hits.text, weight)
    return np.stack([np.ones(len(texts)), strongest, np.log1p(sums_per_text(weight, first))], axis=1)


def _logistic(signals: np.ndarray, labels: np.ndarray, turns: int = 30) -> np.ndarray:
    """Weights of a logistic function, fitted by Newton's method with a slight pull towards 0."""
    weights = np.zeros(signals.shape[1])
    for _ in range(turns):
        guess = 1 / (1 + np.exp(-np.clip(signals @ weights, -30, 30)))
        slope = signals.T @ (signals * (guess * (1 - guess))[:, None]) + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(slope, signals.T @ (labels - guess) - 0.1 * weights)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000, most_terms: int = 100) -> ToxicityModel:
    """Learn from about ``sample_rows`` documents with a label: docs (doc_id, text), labels (doc_id, label 0 or 1).

    The lexicon has up to ``most_terms`` terms.  Rows without a label or
    doc_id are left out; repeated labels of one document count once, as toxic
    if any says so.  Without any row every text scores 0.5.
    """
    sample = _sample_labelled(docs, labels, sample_rows)
    terms, weights = _learn_terms(sample, most_terms)
    automaton = build_automaton(terms)
    texts, contexts = _count_hits(sample, automaton)
    # A near spelling is trusted as far as the texts that have it are toxic.
    trust = (texts[1] + 1) / (texts.sum(axis=0) + 2)
    trust[::2] = 1
    contexts[0, QUOTED] += QUOTED_PRIOR
    odds = lambda share: np.log(share / (1 - share))
    usual = np.clip(contexts[1, :QUOTED].sum() / max(1, contexts[:, :QUOTED].sum()), 0.05, 0.95)
    share = np.clip((contexts[1] + 5 * usual) / (contexts.sum(axis=0) + 5), 0.05, 0.95)
    model = ToxicityModel(terms, automaton, np.repeat(weights, 2) * trust, odds(share) - odds(usual), np.zeros(3))
    slice_bytes = SLICE_BYTES

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", slice_bytes):
            signals = _signals(part.column("text").to_pylist(), model)
            yield pa.RecordBatch.from_arrays([part.column("label"), *map(pa.array, signals.T)], names=["label", "one", "strongest", "total"])

    rows = sample.mapInArrow(run, "label int, one double, strongest double, total double").orderBy("label", "strongest", "total").toArrow()
    signals = np.stack([rows.column(name).to_numpy() for name in ("one", "strongest", "total")], axis=1)
    return ToxicityModel(terms, automaton, model.term_weights, model.context_weights, _logistic(signals, rows.column("label").to_numpy()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Probability that each whole text is toxic: doc_id, score.

    Null and empty texts have no hits, like most clean ones.  Columns other
    than doc_id and text are ignored; repeated rows come back as often.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    slice_bytes = SLICE_BYTES

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", slice_bytes):
            signals = _signals(part.column("text").to_pylist(), shared.value)
            score = 1 / (1 + np.exp(-np.clip(signals @ shared.value.output, -500, 500)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of the four fifths that a hash of doc_id selects."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

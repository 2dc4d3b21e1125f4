"""Text quality classifier: supervised subword embeddings.

A text is the average of learned vectors for its hashed words and character
n-grams, followed by a softmax.  Numpy trains it by stochastic gradient
descent on a sample of labelled texts.  As the softmax is linear in the average,
each vector folds into one number per bucket for scoring, so a whole text
costs a table look-up per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.grams import char_grams, characters, sums_per_text
from carelake.llm.text_arrays import flat_text, text_slices, word_hashes, word_spans

SLICE_BYTES = 1 << 20
GRAM_SIZES = (2, 4)
BITS = 15
#: One block of buckets per n-gram size, one for words, and one bucket each for a repeated word and for no n-gram.
WORD_BLOCK = len(GRAM_SIZES) << BITS
AGAIN = WORD_BLOCK + (1 << BITS)
NOTHING = AGAIN + 1


def _features(part: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    """Feature buckets of all texts, each kind with the offset where every text's begin."""
    data, offsets = flat_text(part.column("text"))
    codes, begins = characters(data, offsets)
    out = []
    for k, size in enumerate(GRAM_SIZES):
        buckets = char_grams(codes, begins, size, BITS)
        out.append((np.where(buckets < 1 << BITS, buckets + (k << BITS), NOTHING), begins))
    starts, ends, first = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    again = np.zeros(len(words), dtype=bool)
    again[1:] = words[1:] == words[:-1]
    again[first[:-1][np.diff(first) > 0]] = False
    out.append(((words >> np.uint64(64 - BITS)).astype(np.int64) + WORD_BLOCK, first))
    out.append((np.where(again, AGAIN, NOTHING), first))
    return out


def _sparse_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct features with their share of all its features."""
    for part in text_slices(batches, "text", SLICE_BYTES):
        kinds, found, shares = _features(part), [], []
        for i in range(part.num_rows):
            own = np.concatenate([buckets[first[i] : first[i + 1]] for buckets, first in kinds])
            buckets, counts = np.unique(own[own != NOTHING], return_counts=True)
            found.append(buckets.astype(np.int32))
            shares.append((counts / max(1, counts.sum())).astype(np.float32))
        yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(found, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
                                         names=["label", "buckets", "shares"])


def fit_quality(labelled: DataFrame, sample_rows: int = 4000, dimensions: int = 8, epochs: int = 8, rate: float = 2.0) -> np.ndarray:
    """Train on about ``sample_rows`` rows of ``labelled`` (doc_id, text, label 0 or 1), chosen by a hash of doc_id.

    Returns the folded model: per bucket its weight towards label 1, then the
    intercept.  Rows without a label are left out; without any row the model
    is all zero.
    """
    rows = labelled.where("label in (0, 1)").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label"))
    total = max(1, rows.select("doc_id").count())
    cut = int(min(1.0, sample_rows / total) * (1 << 32))
    sample = rows.where(F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)), F.lit(0)) < cut).orderBy("doc_id")
    table = sample.select("text", "label").mapInArrow(_sparse_texts, "label int, buckets array<int>, shares array<float>").toArrow()
    labels = table.column("label").to_numpy()
    texts = [(b.values.to_numpy(), s.values.to_numpy()) for b, s in zip(table.column("buckets"), table.column("shares"))]
    rng = np.random.default_rng(17)
    vectors = rng.uniform(-1, 1, (NOTHING + 1, dimensions)) / dimensions
    output, intercept = np.zeros((2, dimensions)), np.zeros(2)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(texts)):
            buckets, shares = texts[i]
            hidden = shares @ vectors[buckets]
            logits = output @ hidden + intercept
            error = np.exp(logits - logits.max())
            error /= -error.sum()
            error[labels[i]] += 1
            back = output.T @ error
            output += step * np.outer(error, hidden)
            intercept += 0.1 * step * error
            vectors[buckets] += (step * 50) * shares[:, None] * back
    weights = vectors @ (output[1] - output[0])
    weights[NOTHING] = 0
    return np.append(weights, intercept[1] - intercept[0])


def score_quality(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Probability that each whole text is of good quality: doc_id, score.

    Null and empty texts have no features and get the score of the intercept
    alone.  Columns other than doc_id and text are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for part in text_slices(batches, "text", SLICE_BYTES):
            total, count = np.zeros(part.num_rows), np.zeros(part.num_rows)
            for buckets, first in _features(part):
                total += sums_per_text(weights[buckets], first)
                count += sums_per_text((buckets != NOTHING).astype(np.int32), first)
            score = 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + weights[-1], -500, 500)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of the four fifths that a hash of doc_id selects."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_quality(docs.where(~held_out).select("doc_id", "text").join(labels, "doc_id"))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))

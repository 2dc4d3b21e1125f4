"""Language identification: multinomial naive Bayes over hashed character n-grams.

Spark counts the n-grams of every labelled text per language.  The model is a
matrix of log-probabilities with one row per language and a fixed number of
columns; it is broadcast, and batches of whole texts are scored in numpy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.grams import char_grams, characters, sums_per_text
from carelake.llm.text_arrays import flat_text, text_slices

SLICE_BYTES = 1 << 20
GRAM_SIZES = (2, 4)
UNKNOWN = "und"
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


@dataclass(frozen=True)
class LanguageModel:
    """``weights[size][language]`` holds a log-probability per bucket, and a last 0 for no n-gram."""

    languages: list[str]
    priors: np.ndarray
    weights: list[np.ndarray]


def _gram_counts(bits: int):
    """Per task, language and n-gram size: how often each bucket occurs; the last one counts texts."""
    width = (1 << bits) + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for part in text_slices(batches, "text", SLICE_BYTES):
            letters, offsets = characters(*flat_text(part.column("text")))
            names, codes = np.unique(part.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            row_of = np.repeat(codes * width, np.diff(offsets))
            for name in names:
                counts.setdefault(name, np.zeros((len(GRAM_SIZES), width), dtype=np.int64))
            for k, size in enumerate(GRAM_SIZES):
                found = np.bincount(row_of + char_grams(letters, offsets, size, bits, lower=True), minlength=len(names) * width)
                for name, row, texts in zip(names, found.reshape(-1, width), np.bincount(codes)):
                    row[-1] = texts
                    counts[name][k] += row
        for name, found in counts.items():
            k, bucket = np.nonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(k)), pa.array(k * width + bucket), pa.array(found[k, bucket])],
                                             names=["lang", "bucket", "n"])

    return run


def fit_languages(labelled: DataFrame, bits: int = 15) -> LanguageModel:
    """Learn from every row of ``labelled`` (text, lang) whose text and language are set.

    Add-one smoothing over ``2**bits`` buckets.  The driver receives one
    number per language and bucket, whatever the size of the table.
    """
    width = (1 << bits) + 1
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = rows.mapInArrow(_gram_counts(bits), "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counts.toArrow()
    names, codes = np.unique(found.column("lang").to_numpy().astype(str), return_inverse=True)
    table = np.zeros((len(names), len(GRAM_SIZES), width))
    table.reshape(len(names), len(GRAM_SIZES) * width)[codes, found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    texts = table[:, 0, -1]
    smooth = table[:, :, :-1] + 1
    logs = np.zeros_like(table)
    logs[:, :, :-1] = np.log(smooth / smooth.sum(axis=2, keepdims=True))
    return LanguageModel(names.tolist(), np.log(texts / texts.sum()), [np.ascontiguousarray(logs[:, k]) for k in range(len(GRAM_SIZES))])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The likeliest language of every whole text: doc_id, lang_pred, score.

    ``score`` is the language's posterior probability.  A text that is null or
    has no letter gets ``und`` and 0; so does every text if the model has seen
    no language.  Columns other than doc_id and text are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        bits = model.weights[0].shape[1].bit_length() - 1
        for part in text_slices(batches, "text", SLICE_BYTES):
            data, offsets = flat_text(part.column("text"))
            letters = sums_per_text(_LETTER[data].astype(np.int32), offsets) > 0
            for i in np.flatnonzero(~letters & (np.diff(offsets) > 0)):
                letters[i] = any(map(str.isalpha, part.column("text")[i].as_py()))
            labels, scores = [UNKNOWN] * len(letters), np.zeros(len(letters))
            if model.languages:
                totals = np.repeat(model.priors[:, None], len(letters), axis=1)
                codes, offsets = characters(data, offsets)
                for size, weights in zip(GRAM_SIZES, model.weights):
                    buckets = char_grams(codes, offsets, size, bits, lower=True)
                    for row, values in zip(totals, weights):
                        row += sums_per_text(values[buckets], offsets)
                best = totals.argmax(axis=0)
                chance = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
                labels = [model.languages[b] if known else UNKNOWN for b, known in zip(best, letters)]
                scores = np.where(letters, chance, 0.0)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(labels, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled three quarters that a hash of doc_id selects."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

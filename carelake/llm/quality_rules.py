"""Quality rules whose thresholds follow the corpus.

Spark measures every whole text with built-in functions.  Quantile sketches of
the measures, one set per language and source, give each group its own
thresholds: a document goes when a measure lies far above the upper quartile
of its group.  Sketches merge, so a group also leans on those of its language,
the more the smaller it is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.frames import settled

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Shares that may grow out of bounds, with what is always tolerated, however uniform a group is.
MEASURES = {"symbol_share": 0.05, "line_share": 0.10, "repeat_share": 0.15}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Number of words that lie in a window of eight which the text holds twice or more."""
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))

    def covered(ranked: Column) -> Column:
        again = F.filter(ranked, lambda x, k: (F.get(ranked, k - 1)["h"] == x["h"]) | (F.get(ranked, k + 1)["h"] == x["h"]))
        places = F.sort_array(F.transform(again, lambda x: x["i"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        step = lambda acc, i: F.struct((acc["n"] + i + WINDOW - F.greatest(i, acc["end"])).alias("n"), (i + WINDOW).alias("end"))
        return F.aggregate(places, start, step, lambda acc: acc["n"])

    def count(found: Column) -> Column:
        ranked = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(let(ranked, covered))

    return F.when(F.size(words) < WINDOW, 0).otherwise(let(hashes, count))


def text_measures(text: Column) -> Column:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text as one struct; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, f"[{SPACES}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    symbols = F.length(text) - F.length(F.regexp_replace(text, f"[{SYMBOLS}]+", ""))
    return let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
    ))


def judge_quality(docs: DataFrame, carry: tuple[str, ...] = (), borrowed: int = 20) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (doc_id, text, lang, source).

    Returns doc_id, the five measures, base_failed (fewer than 20 words, or
    more than 30 % of them in repeated windows) and kept.  A document that
    passes the base rules is kept unless a share (symbols per character,
    repeated lines per ten words, repeated words per word) exceeds the upper
    quartile of its language and source by three interquartile ranges and the
    tolerance in ``MEASURES``.  A group's quartiles are averaged with
    those of its language, which weigh as much as ``borrowed`` documents, so a
    growing group passes over to its own without a jump; null languages and sources form groups of
    their own.  ``carry`` names columns of ``docs`` to return in a struct
    named ``row``.
    """
    measured = docs.select("doc_id", "lang", "source", *([F.struct(*carry).alias("row")] if carry else []), text_measures(F.col("text")).alias("m"))
    measured = settled(measured.select("doc_id", "lang", "source", *(["row"] if carry else []), "m.*"))
    shares = {
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "line_share": 10 * F.col("n_dup_lines") / F.greatest("n_words", F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
    }
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    sketches = settled(measured.where(~failed).groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(share.cast("double")).alias(name) for name, share in shares.items())))
    merged = sketches.groupBy(F.col("lang").alias("of")).agg(*(F.kll_merge_agg_double(name).alias(f"all_{name}") for name in shares))

    def limit(name: str) -> Column:
        quartile = lambda sketch, q: F.kll_sketch_get_quantile_double(sketch, F.lit(q))
        low, high = ((F.col("n") * quartile(name, q) + borrowed * quartile(f"all_{name}", q)) / (F.col("n") + borrowed) for q in (0.25, 0.75))
        return (high + 3 * (high - low) + MEASURES[name]).alias(f"max_{name}")

    limits = sketches.join(merged, F.col("lang").eqNullSafe(F.col("of"))).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *(limit(name) for name in shares))
    judged = measured.join(settled(limits), F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    beyond = F.greatest(*(share > F.col(f"max_{name}") for name, share in shares.items()))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                         (~failed & ~F.coalesce(beyond, F.lit(False))).alias("kept"), *(["row"] if carry else []))


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    return judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))

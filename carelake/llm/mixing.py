"""Mix sources to target weights, to the word where the documents allow it.

Each source gets a budget in words.  Whole copies of the source come first;
the rest of the budget is a subset-sum problem over the source's documents,
counted by their exact length.  Every length gives its share, and bounded
knapsack dynamic programming fits what then remains.  Which documents of a
length are taken follows from a seeded hash.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.frames import settled

MAX_COPIES = 3
#: Hash ranges that documents of one source and length are ranked in, so that no task ranks them all.
RANGES = 1024


def share_targets(sizes: list[int], weights: list[float], most: int = MAX_COPIES) -> list[float]:
    """Split the sum of ``sizes`` by ``weights``, none above ``most`` times its own size; the excess is shared again."""
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), list(range(len(sizes)))
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total > most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = float(most * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths add up to ``budget``, or as near below it as found."""
    total = int(lengths @ counts)
    if budget >= total:
        return counts.copy()
    taken = np.array([int(n) * budget // total for n in counts.tolist()], dtype=np.int64)
    left = budget - int(lengths @ taken)
    order = np.argsort(-lengths)
    window = 4 * int(lengths.max())
    for i in order:
        if left <= window:
            break
        more = min(int(counts[i] - taken[i]), (left - window // 2) // int(lengths[i]))
        taken[i] += more
        left -= more * int(lengths[i])
    # Sums up to ``left`` that the other documents reach, as bits, each with the step that first reached it.
    reached, all_sums, by = 1, (1 << (left + 1)) - 1, {}
    for i in order[::-1]:
        spare, bundle = int(counts[i] - taken[i]), 1
        while spare and int(lengths[i]) <= left and not reached >> left & 1:
            bundle = min(bundle, spare)
            new = (reached << bundle * int(lengths[i])) & all_sums & ~reached
            reached |= new
            bits = np.unpackbits(np.frombuffer(new.to_bytes(left // 8 + 1, "little"), dtype=np.uint8), bitorder="little")
            by.update(dict.fromkeys(np.flatnonzero(bits).tolist(), (i, bundle)))
            spare -= bundle
            bundle *= 2
    at = reached.bit_length() - 1
    while at:
        i, bundle = by[at]
        taken[i] += bundle
        at -= bundle * int(lengths[i])
    return taken


def _plan(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("size", ignore_index=True)
    budget = int(round(rows["target"][0] - rows["copies"][0] * rows["source_size"][0]))
    return rows.assign(chosen=fit_budget(rows["size"].to_numpy(), rows["n"].to_numpy(), max(0, budget)))[["place", "size", "chosen"]]


def mix_sources(docs: DataFrame, weight_of: Callable[[int], float] = lambda place: place % 3 + 1, seed: int = 0,
                carry: tuple[str, ...] = ()) -> DataFrame:
    """How often each document enters a mix whose sources have given weights.

    ``docs`` needs doc_id, text and source.  Sources are ordered by code
    point, null last, and ``weight_of`` gives the weight of the one at each
    place.  The mix is as long as the input; a source never exceeds three
    times its size.  Returns doc_id, size (words; null text 0), source_size,
    target (both of the source), taken (words taken) and copies.  Texts
    without words are never taken beyond whole copies of their source.  The
    same rows give the same mix.  ``carry`` names columns of ``docs`` to return
    in a struct named ``row``.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit("[^ \t\n\x0b\f\r]+")), F.lit(0)).cast("long").alias("size")
    mixed_hash = F.xxhash64("doc_id", F.lit(seed), "text").alias("draw")
    sized = settled(docs.select("doc_id", "source", size, mixed_hash, *([F.struct(*carry).alias("row")] if carry else [])))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).orderBy(F.asc_nulls_last("source")).collect()
    if not sources:
        targets = []
    else:
        targets = share_targets([s.source_size for s in sources], [weight_of(i) for i in range(len(sources))])
    table = [(s.source, i, s.source_size, t, int(t // s.source_size) if s.source_size else 0) for i, (s, t) in enumerate(zip(sources, targets))]
    places = spark.createDataFrame(table, "of string, place int, source_size long, target double, copies int")
    placed = sized.join(places, F.col("source").eqNullSafe(F.col("of"))).drop("of", "source").withColumn("part", F.pmod("draw", F.lit(RANGES)))

    parts = settled(placed.groupBy("place", "source_size", "target", "copies", "size", "part").agg(F.count(F.lit(1)).alias("n")))
    lengths = parts.where("size > 0").groupBy("place", "source_size", "target", "copies", "size").agg(F.sum("n").alias("n"))
    chosen = lengths.groupBy("place").applyInPandas(_plan, "place int, size long, chosen long")
    before = Window.partitionBy("place", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    quota = settled(parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).join(chosen, ["place", "size"])
                    .select("place", "size", "part", (F.col("chosen") - F.col("before")).alias("quota")).where("quota > 0"))
    rank = F.row_number().over(Window.partitionBy("place", "size", "part").orderBy("draw", "doc_id"))
    copies = F.col("copies") + (F.coalesce("quota", F.lit(0)) >= F.col("rank")).cast("int")
    return (
        placed.withColumn("rank", rank).join(quota, ["place", "size", "part"], "left").withColumn("copies", copies)
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", *(["row"] if carry else []))
    )


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix takes from every document, its sources weighing 1, 2, 3, 1, 2, 3 and so on."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("copies")

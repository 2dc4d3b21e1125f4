"""Global ranking and equal-size tiles without a single-partition window.

``row_number().over(Window.orderBy(...))`` and ``ntile`` without a partition
move every row into one task.  Here the rows are range-partitioned and
sorted by Spark (``orderBy``), each row records its partition and its
position inside it, and a table with one row per partition turns those into
global positions.  That table is bounded by the number of partitions, so it
is broadcast safely.  The sorted, numbered rows are checkpointed to the
shared checkpoint folder first, so a lost executor cannot renumber them
between the two passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.warehouse import shared_work_dir

RANK = "_rank"
TOTAL = "_total"


def global_rank(df: DataFrame, order: list[Column], rank_col: str = RANK, total_col: str = TOTAL) -> DataFrame:
    """Add the 0-based position of each row in ``order`` and the total row count.

    ``order`` must be a strict total order (end it with a unique key) for the
    positions to be deterministic.
    """
    shared_work_dir(df.sparkSession)
    numbered = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_partition = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_base"))
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_partition.select(
        "_pid",
        "_base",
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias(total_col),
    )
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, (F.col("_offset") + F.col("_mid") - F.col("_base")).cast("long"))
        .drop("_pid", "_mid", "_base", "_offset")
    )


def tile_of(rank: "Column | str", total: "Column | str", tiles: int = 4) -> Column:
    """1-based tile of a 0-based position, matching SQL ``ntile(tiles)``.

    With ``q = total div tiles`` and ``m = total mod tiles`` the first ``m``
    tiles hold ``q + 1`` rows and the rest ``q``.
    """
    z = F.col(rank) if isinstance(rank, str) else rank
    n = F.col(total) if isinstance(total, str) else total
    q = F.floor(n / tiles).cast("long")
    m = (n - q * tiles).cast("long")
    big = m * (q + 1)
    return (
        F.when(z < big, F.floor(z / (q + 1)) + 1)
        .otherwise(m + F.floor((z - big) / F.greatest(q, F.lit(1))) + 1)
        .cast("int")
    )


def assign_tiles(df: DataFrame, order: list[Column], labels: list[str], tile_col: str = "risk_tier") -> DataFrame:
    """Cut ``df`` into ``len(labels)`` consecutive tiles in ``order`` and name them."""
    ranked = global_rank(df, order)
    tile = tile_of(RANK, TOTAL, len(labels))
    label = F.element_at(F.array(*[F.lit(x) for x in labels]), tile)
    return ranked.withColumn(tile_col, label).drop(RANK, TOTAL)


def dense_keys(df: DataFrame, order: list[Column], start: "Column | int", key_col: str) -> DataFrame:
    """Consecutive integer keys ``start + 1, start + 2, ...`` in ``order``."""
    ranked = global_rank(df, order)
    base = F.lit(start) if isinstance(start, int) else start
    return ranked.withColumn(key_col, (base + F.col(RANK) + 1).cast("long")).drop(RANK, TOTAL)

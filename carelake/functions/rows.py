"""Repeating rows by a count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_LENGTH = 1 << 16


def repeat_rows(df: DataFrame, first: str, last: str, out: str) -> DataFrame:
    """One row per integer ``out`` in ``[first, last]`` for every input row (none when last < first).

    Numbers are generated in two steps, first the start of every run of
    ``SEQUENCE_LENGTH`` numbers and then the run itself, so no array in memory
    grows with the count.
    """
    lo, hi = F.col(first).cast("long"), F.col(last).cast("long")
    runs = df.filter(hi >= lo).withColumn("_start", F.explode(F.sequence(lo, hi, F.lit(SEQUENCE_LENGTH).cast("long"))))
    end = F.least(F.col("_start") + SEQUENCE_LENGTH - 1, hi)
    return runs.withColumn(out, F.explode(F.sequence(F.col("_start"), end))).drop("_start")

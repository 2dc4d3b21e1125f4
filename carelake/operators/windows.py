"""The previous row of a group, without ordering a whole group in one task.

A window over ``Window.partitionBy(group)`` sends each group to one task,
and a single key may hold a large share of all rows.  Here every group is
cut by month.  Each month starts with one extra row that carries the last
value of the group's month before, so one window per (group, month) gives
every row its predecessor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_in_group(df: DataFrame, group: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the row just before each row in ``order`` within ``group``.

    ``order`` must be a strict order inside a group and start with a date
    that is never null; that date's month cuts the groups.
    """
    rows = df.withColumn("_month", F.trunc(order[0], "month"))
    last = rows.groupBy(group, "_month").agg(F.max_by(F.struct(value), F.struct(*order)).alias("_carried"))
    following = F.lead("_month").over(Window.partitionBy(group).orderBy("_month"))
    carried = last.select(group, following.alias("_month"), F.col(f"_carried.{value}").alias(value),
                          F.lit(True).alias("_carry")).filter("_month is not null")
    inside = Window.partitionBy(group, "_month").orderBy(F.col("_carry").desc_nulls_last(), *order)
    both = rows.withColumn("_carry", F.lit(None).cast("boolean")).unionByName(carried, allowMissingColumns=True)
    return both.withColumn(out, F.lag(value).over(inside)).filter("_carry is null").drop("_month", "_carry")

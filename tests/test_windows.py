"""Windows cut into parts give the same answer as one window per group."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from carelake.operators import loading
from carelake.operators.windows import previous_in_group


def _ordered(rows) -> list:
    """Rows sorted with nulls first, so lists holding nulls compare."""
    return sorted(map(tuple, rows), key=lambda r: tuple((v is not None, "" if v is None else v) for v in r))


def test_previous_row_across_months(spark):
    rng = random.Random(3)
    # One busy key takes a third of the rows; keys and values include nulls.
    rows = [(1 if rng.random() < 0.35 else rng.choice([2, 3, None]), i,
             dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 500)), rng.choice([None, rng.randint(1, 99)]))
            for i in range(400)]
    df = spark.createDataFrame(rows, "g long, id long, day date, v int")
    want = df.withColumn("before", F.lag("v").over(Window.partitionBy("g").orderBy("day", "id")))
    assert _ordered(previous_in_group(df, "g", ["day", "id"], "v", "before").collect()) == _ordered(want.collect())


def test_lab_copies_are_numbered_across_ranges(spark, monkeypatch):
    # Made-up lab content rows for the test: one busy content delivered over many lines, with repeats.
    rng = random.Random(5)
    rows = []
    for seq in range(300):
        busy = rng.random() < 0.5
        content = (1, "Hb", "2024-01-02", "5.0") if busy else (rng.randint(1, 3), None, "2024-01-03", None)
        rows += [(*content, "g/dL", "1", "4", seq, busy)] * rng.randint(1, 3)
    schema = ("admission_id long, test_name string, test_date string, result_value string, result_unit string, "
              "reference_min string, reference_max string, extract_seq long, is_abnormal boolean")
    incoming = spark.createDataFrame(rows, schema)
    counts = incoming.groupBy(*loading.LAB_CONTENT).agg(F.count(F.lit(1)).alias("n"))
    held = counts.withColumn("_held", F.floor(F.col("n") / 2))
    prior = counts.withColumn("_prior", F.floor(F.col("n") / 3))

    want, seen = [], {}
    sizes = {tuple(r)[:7]: r.n for r in counts.collect()}
    for row in rows:
        seen[row[:7]] = seen.get(row[:7], sizes[row[:7]] // 3) + 1
        if seen[row[:7]] > sizes[row[:7]] // 2:
            want.append((*row, seen[row[:7]]))
    assert _ordered(loading.number_new_copies(incoming, held, prior).collect()) == _ordered(want)
    monkeypatch.setattr(loading, "DELIVERY_RANGE", 7)
    assert _ordered(loading.number_new_copies(incoming, held, prior).collect()) == _ordered(want)

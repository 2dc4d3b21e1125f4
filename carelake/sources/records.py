"""Records of large text files whose quoted values may hold the record separator.

A file is cut into blocks that are read by separate tasks, and no task knows
whether its block begins inside a quoted value.  So every block first counts
its quotes; adding up the counts of the blocks before tells how each begins.
Separators inside quotes then join their pieces again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.warehouse import shared_work_dir

POSITION = ["_file", "_block", "_line"]


def with_position(df: DataFrame) -> DataFrame:
    """Lines just read from files, with the file, the block in it and the order inside the block."""
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_line"))


def quoted_records(spark: SparkSession, path: str, separator: str, quotes: Callable[[Column], Column]) -> DataFrame:
    """Records between separators that stand outside quotes: ``record``, its position, and ``is_first`` in its file.

    ``quotes`` counts the quotes in a piece of text.  A file that ends inside
    a quoted value is refused, as its last record would swallow the rest of
    the file.
    """
    pieces = with_position(spark.read.option("lineSep", separator).text(path)).withColumn("_odd", (quotes(F.col("value")) % 2).cast("long"))
    shared_work_dir(spark)
    blocks = pieces.groupBy("_file", "_block").agg(F.sum("_odd").alias("_n")).checkpoint()
    unclosed = blocks.groupBy("_file").agg(F.sum("_n").alias("n")).where("n % 2 = 1").first()
    if unclosed:
        raise ValueError(f"{unclosed['_file']} ends inside a quoted value")
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    begins = blocks.select("_file", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    # One window per block, so its size is that of one read task.
    here = Window.partitionBy("_file", "_block").orderBy("_line")
    placed = pieces.join(begins, ["_file", "_block"]).select(
        "value", *POSITION, "_odd", (F.col("_start") + F.sum("_odd").over(here) - F.col("_odd")).alias("_before"),
        ((F.col("_block") == 0) & (F.row_number().over(here) == 1)).alias("is_first"),
    )
    # Pieces with an odd number of quotes open and close a record in turn.
    whole = (F.col("_before") % 2 == 0) & (F.col("_odd") == 0)
    joined = placed.where(~whole).groupBy("_file", F.floor(F.col("_before") / 2).alias("_record")).agg(
        F.sort_array(F.collect_list(F.struct("_block", "_line", "value", "is_first"))).alias("_pieces"))
    return placed.where(whole).select(F.col("value").alias("record"), *POSITION, "is_first").unionByName(joined.select(
        F.array_join("_pieces.value", separator).alias("record"), "_file", F.col("_pieces")[0]["_block"].alias("_block"),
        F.col("_pieces")[0]["_line"].alias("_line"), F.col("_pieces")[0]["is_first"].alias("is_first")))


def _count(text: Column, mark: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Lines of CSV files, with line breaks inside quotes; blank lines are left out."""
    records = quoted_records(spark, path, "\n", lambda text: _count(text, '"'))
    return records.withColumn("record", F.regexp_replace("record", "\r$", "")).where("record <> ''")


def json_records(spark: SparkSession, path: str) -> DataFrame:
    """Flat JSON objects, in arrays or one after another."""
    records = quoted_records(spark, path, "}", lambda text: _count(F.regexp_replace(text, r"\\.", ""), '"'))
    return records.withColumn("record", F.concat(F.regexp_replace("record", r"^[\s,\[\]]+", ""), F.lit("}"))).where("record like '{%'")

"""Merging the many small files that frequent loads and streams leave in a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carelake.schemas import PRIMARY_KEYS
from carelake.warehouse import LOADED_TABLES, conform, file_sizes, new_version_path, publish, published_parts, run_folder

#: A file of this size is large enough to be left alone.
FULL_FILE = 128 << 20

#: A task sorts this share of a full file at once, as rows take some twenty times their room in a file.
PIECES = 4

# Rows of a merged table are dealt to files and sorted by these columns, so that date filters skip files.
CLUSTER_BY = {"admissions": ["admission_date", "admission_id"], "lab_results": ["test_date", "lab_result_id"]}


def _piece_sizes(spark: SparkSession, path: str) -> list[tuple[int, int]]:
    """Number and bytes of every part that Spark's tasks wrote to ``path``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return sorted((int(f.getPath().getName().split("-")[1]), f.getLen()) for f in found if f.getPath().getName().startswith("part-"))


def _merged(spark: SparkSession, rows: DataFrame, order: list[str], size: int, pieces: str) -> DataFrame:
    """``rows`` in one partition for each file to write, each with a range of ``order``.

    Large tables are first sorted into many ``pieces``.  Their sizes tell how
    many full files they fill, and neighbouring pieces are then joined without
    sorting again; as this saves some room, each file gets twice a full one's.
    """
    count = 1 + PIECES * size // FULL_FILE
    if count == 1:
        return rows.repartition(1).sortWithinPartitions(*order)
    ranged = rows.repartitionByRange(count, *order).sortWithinPartitions(*order)
    ranged.withColumn("_piece", F.spark_partition_id()).write.mode("errorifexists").parquet(pieces)
    places, place, filled = [0] * count, 0, 0
    for piece, length in _piece_sizes(spark, pieces):
        if filled >= 2 * FULL_FILE:
            place, filled = place + 1, 0
        places[piece] = place
        filled += length
    number = F.get(F.array(*map(F.lit, places)), F.col("_piece"))
    return spark.read.parquet(pieces).repartitionById(place + 1, number).drop("_piece")


def compact_loads(spark: SparkSession, target: str, tables: list[str] | None = None) -> DataFrame:
    """Merge small files of the runs published below ``target``: table_name, row_count, files_before, files_after.

    A table is rewritten when its runs hold more files than one and another
    for every full 128 MB; runs whose files are all full are kept.  Merged
    tables form a new run that replaces the old ones in one step, so readers
    see either, and a stopped job changes nothing.  Runs published meanwhile
    are kept.  Replaced files stay where they are for readers that have
    opened them; base tables are not changed.
    """
    run = run_folder(target, new_version_path("", "compact").lstrip("/"))
    parts = published_parts(spark, target)
    replaces: dict[str, list[str]] = {}
    before: dict[str, int] = {}
    for table in tables or LOADED_TABLES:
        sizes = {part: file_sizes(spark, f"{run_folder(target, part)}/{table}") for part in parts.get(table, [])}
        before[table] = sum(map(len, sizes.values()))
        small = {part: found for part, found in sizes.items() if sum(found) < FULL_FILE * max(1, len(found))}
        total = sum(map(sum, small.values()))
        if sum(map(len, small.values())) <= 1 + total // FULL_FILE:
            continue
        order = CLUSTER_BY.get(table, [PRIMARY_KEYS[table]])
        rows = conform(spark.read.parquet(*[f"{run_folder(target, part)}/{table}" for part in small]), table)
        written = Observation(f"compact_{table}")
        merged = _merged(spark, rows, order, total, f"{run}/sorted-{table}")
        merged.observe(written, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(f"{run}/{table}")
        if written.get["n"] != rows.count():
            raise RuntimeError(f"merging {table} changed its number of rows")
        replaces[table] = list(small)
    if replaces:
        publish(spark, run, replaces)
        parts = published_parts(spark, target)
    result = []
    for table, files in before.items():
        paths = [f"{run_folder(target, part)}/{table}" for part in parts.get(table, [])]
        rows = spark.read.parquet(*paths).count() if paths else 0
        result.append((table, rows, files, sum(len(file_sizes(spark, path)) for path in paths)))
    return spark.createDataFrame(result, "table_name string, row_count long, files_before long, files_after long")

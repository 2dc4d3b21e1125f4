"""Reading raw extracts and replacing the staging tables.

Extracts arrive as headed CSV, JSON records or Parquet, always as text.
Column names are trimmed and lower-cased so ``FIRST_NAME`` and
``Insurance_Provider`` find their columns.  Every extract carries (or is
given) ``extract_seq``, its delivery order, because Spark has no row order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carelake.functions.ranking import dense_keys
from carelake.schemas import RAW_COLUMNS, RAW_TABLES
from carelake.sources.records import POSITION, csv_records, json_records, with_position
from carelake.warehouse import latest_version, new_version_path, path_exists, run_together


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim and lower-case every column name."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def with_delivery_order(df: DataFrame) -> DataFrame:
    """Number lines from 1 as ``extract_seq``, by file name and position, when the extract has no such column.

    ``df`` comes from :func:`carelake.sources.records.with_position`.  How Spark packs files into tasks
    does not change the numbers.
    """
    if "extract_seq" in df.columns:
        return df.drop(*POSITION)
    return dense_keys(df, [F.col(c) for c in POSITION], 0, "extract_seq").drop(*POSITION)


def conform_raw(df: DataFrame, source: str) -> DataFrame:
    """Normalised names, the declared text columns (missing ones as null) and ``extract_seq``."""
    df = with_delivery_order(normalize_columns(df))
    cols = [F.col("extract_seq").cast("long").alias("extract_seq")]
    for name in RAW_COLUMNS[source]:
        cols.append(F.col(name).cast("string").alias(name) if name in df.columns else F.lit(None).cast("string").alias(name))
    return df.select(cols)


def read_raw_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Headed CSV files as text, values exactly as delivered; blank cells are ``''``.

    Many tasks read one large file, also where quoted values hold line
    breaks.  When none does, ``multi_line=False`` saves the search for them.
    All files have the columns of the first, in its order.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
    if not multi_line:
        return with_position(reader.csv(path)).na.fill("")
    names = reader.csv(path).columns
    schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in names)
    records = csv_records(spark, path).where("not is_first")
    return records.select(F.from_csv("record", schema, {"escape": '"'}).alias("_fields"), *POSITION).select("_fields.*", *POSITION).na.fill("", names)


def read_raw_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON files as text; each holds either an array of flat records or one record after another.

    Many tasks read one large file in either layout.  A record that is not
    valid JSON comes back without values.
    """
    records = json_records(spark, path).withColumn("_fields", F.from_json("record", "map<string,string>"))
    names = [row["name"] for row in records.select(F.explode(F.map_keys("_fields")).alias("name")).distinct().orderBy("name").collect()]
    if not names:
        raise FileNotFoundError(f"no JSON records at {path}")
    return records.select(*[F.col("_fields")[name].alias(name) for name in names], *POSITION)


def read_extract(spark: SparkSession, folder: str, source: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw extract (patients, admissions or lab_results) from ``folder``.

    Parquet extracts are ``<folder>/<source>_raw.parquet``; CSV and JSON
    extracts use the ``.csv`` and ``.json`` suffixes.  A missing extract
    raises instead of yielding an empty frame.
    """
    base = f"{folder.rstrip('/')}/{RAW_TABLES[source]}"
    path = f"{base}.{ 'parquet' if fmt == 'parquet' else fmt}"
    if not path_exists(spark, path) or not spark.read.text(path).inputFiles():
        raise FileNotFoundError(f"extract {source!r} not found at {path}")
    if fmt == "parquet":
        df = with_position(spark.read.parquet(path))
    elif fmt == "csv":
        df = read_raw_csv(spark, path)
    elif fmt == "json":
        df = read_raw_json(spark, path)
    else:
        raise ValueError(f"unknown extract format {fmt!r}")
    return conform_raw(df, source)


def read_extracts(spark: SparkSession, folder: str, fmt: "str | dict[str, str]" = "parquet") -> dict[str, DataFrame]:
    """All three extracts by source name.

    ``fmt`` is one format for all extracts or a format per source, for
    example ``{"patients": "csv", "admissions": "csv", "lab_results": "json"}``.
    """
    formats = fmt if isinstance(fmt, dict) else {source: fmt for source in RAW_TABLES}
    return {source: read_extract(spark, folder, source, formats.get(source, "parquet")) for source in RAW_TABLES}


def extract_lines(extracts: dict[str, DataFrame]) -> DataFrame:
    """All lines of all extracts in one table: source_name, line_no and every field (null where a source lacks it)."""
    parts = [df.select(F.lit(source).alias("source_name"), F.col("extract_seq").alias("line_no"), *RAW_COLUMNS[source])
             for source, df in extracts.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def staged(df: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Raw lines with the staging bookkeeping columns."""
    return df.select(
        F.monotonically_increasing_id().alias("raw_id"),
        "*",
        F.lit(load_time).cast("timestamp_ntz").alias("load_timestamp"),
        F.lit(False).alias("is_processed"),
        F.lit(None).cast("string").alias("rejection_reason"),
    )


def stage_raw_extracts(
    spark: SparkSession,
    extracts_dir: str,
    staging_dir: str,
    load_time: dt.datetime | None = None,
    fmt: "str | dict[str, str]" = "parquet",
) -> DataFrame:
    """Replace ``<staging_dir>/<source>_staging`` with every line of each extract, unvalidated.

    Each run writes a new version folder of the staging table and readers
    take the newest committed one (:func:`read_staging`), so the table is
    replaced without deleting anything in place.  Returns one row per source
    with the number of staged lines, counted while writing (an observed
    metric, so the lines are read once).
    """
    when = load_time or dt.datetime.now()
    extracts = read_extracts(spark, extracts_dir, fmt)

    def stage(source: str, df: DataFrame) -> Callable[[], int]:
        def write() -> int:
            path = new_version_path(f"{staging_dir.rstrip('/')}/{source}_staging", "load")
            seen = Observation(f"staged_{source}")
            staged(df, when).observe(seen, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(path)
            return seen.get["n"]
        return write

    counts = run_together({source: stage(source, df) for source, df in extracts.items()})
    rows = [(source, counts[source]) for source in extracts]
    return spark.createDataFrame(rows, "source_name string, rows_staged bigint")


def read_staging(spark: SparkSession, staging_dir: str, source: str) -> DataFrame:
    """The current contents of one staging table (its newest committed version)."""
    path = latest_version(spark, f"{staging_dir.rstrip('/')}/{source}_staging")
    if path is None:
        raise FileNotFoundError(f"staging table {source}_staging not found below {staging_dir}")
    return spark.read.parquet(path)

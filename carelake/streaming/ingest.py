"""Continuous ingestion of the extracts and a live monthly trend.

Extract lines arrive as Parquet files in a landing folder, in delivery
order.  Each stream keeps its progress in a checkpoint folder, and every
micro-batch writes its results to a new attempt folder below a folder named
after its batch id.  Readers take the newest committed attempt of each
batch, so a batch replayed after a failure supersedes its own partial
output without deleting anything: no line is lost and none is counted twice.

* :func:`ingest_labs` cleans each batch exactly as the batch cleaner does
  (cleaning labs is row-local), publishes accepted, linked results as rows of
  ``lab_results`` and quarantines rejected or unlinked lines.
* :func:`ingest_stays` keeps the first line of each stay number in Spark's
  state store, in whatever order lines arrive.
* :func:`monthly_admissions_stream` keeps one running aggregate per
  admission month in Spark's state store, so stays loaded late for an
  earlier month update that month.
"""

from __future__ import annotations

import datetime as dt
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.functions.exprs import month_start, pct
from carelake.functions.ranking import dense_keys
from carelake.operators import loading
from carelake.operators.cleaning import ADMISSION_COLUMNS, LAB_COLUMNS, clean_admissions, clean_lab_results
from carelake.schemas import WAREHOUSE_SCHEMAS, raw_schema
from carelake.sources.raw import normalize_columns
from carelake.warehouse import (
    Warehouse,
    as_warehouse,
    conform,
    latest_version,
    list_subdirs,
    new_version_path,
    publish,
    published_runs,
    run_folder,
    with_loaded_parts,
)


def read_landing(spark: SparkSession, landing: str, source: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of raw extract lines from Parquet files dropped into ``landing``."""
    return (
        spark.readStream.schema(raw_schema(source))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _batch_dir(root: str, batch_id: int) -> str:
    """A new attempt folder for one batch's output below ``root``."""
    return new_version_path(f"{root.rstrip('/')}/batch={batch_id:010d}", "a")


def _committed_batches(spark: SparkSession, root: str, before: int | None = None) -> dict[int, str]:
    """Batch number -> newest committed attempt, for every batch below ``root`` (before ``before`` only)."""
    found = {}
    for batch in list_subdirs(spark, root):
        number = int(batch.rstrip("/").rsplit("batch=", 1)[1])
        if before is not None and number >= before:
            continue
        latest = latest_version(spark, batch)
        if latest is not None:
            found[number] = latest
    return found


def _committed_parts(spark: SparkSession, root: str, before: int | None = None) -> list[str]:
    """The newest committed attempt of every batch below ``root`` (batches before ``before`` only)."""
    return [path for _, path in sorted(_committed_batches(spark, root, before).items())]


def _read_parts(spark: SparkSession, root: str, schema=None, before: int | None = None) -> DataFrame | None:
    """Committed batch outputs below ``root`` (only batches before ``before`` when given)."""
    parts = _committed_parts(spark, root, before)
    if not parts:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*parts)


def read_stream_output(spark: SparkSession, output: str, name: str) -> DataFrame | None:
    """Everything a stream has committed to ``<output>/<name>`` (newest attempt of each batch)."""
    return _read_parts(spark, f"{output.rstrip('/')}/{name}")


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# ---------------------------------------------------------------- labs

# Batches between sums of the lab stream's per-content counts.
SEEN_SUMMARY_EVERY = 20


def ingest_labs(
    spark: SparkSession,
    landing: str,
    warehouse: "Warehouse | str",
    output: str,
    checkpoint: str,
    files_per_batch: int = 1,
    run_time: dt.datetime | None = None,
    summarize_every: int = SEEN_SUMMARY_EVERY,
) -> DataFrame:
    """Clean, link and append lab lines as they arrive; returns every cleaned line so far.

    Lines are linked to the warehouse's stays and to those that loads have
    published below ``output``, so load the extract's stays there first.  Each
    batch publishes its new ``lab_results`` rows as a run below ``output``,
    where :func:`carelake.warehouse.with_loaded_parts` finds them.  A batch
    that was published before a stop is not repeated after it; the checkpoint
    folder identifies the stream.

    Also written below ``output``: ``lines`` (cleaned lines, one per
    delivery), ``resolved`` (accepted lines with their stay, if found),
    ``quarantine`` (rejected or unlinked lines), ``seen`` (per-content counts
    of linked lines, used to number re-delivered results across batches) and
    ``keys`` (the largest key handed out after each batch).

    Each batch is linked once and counts copies only for the stays and days
    that it touches.  For that it reads the rows of ``lab_results`` between
    its first and last test date, so starting or resuming a stream does not
    count the whole table.  The next key comes from the newest batch's
    one-row ``keys`` part (keys only grow).
    Every ``summarize_every`` batches the seen counts so far are summed into
    ``seen_total``, so a batch reads one summed table and fewer than
    ``summarize_every`` batch parts, not every earlier part.
    """
    out = output.rstrip("/")
    wh = with_loaded_parts(as_warehouse(spark, warehouse), out)
    now = run_time or dt.datetime.now().replace(microsecond=0)
    stream_id = f"labs-{zlib.crc32(checkpoint.rstrip('/').encode()):08x}"
    base_labs = wh.lab_results
    base_max = base_labs.agg(F.coalesce(F.max("lab_result_id"), F.lit(0)).alias("m")).first()["m"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        run_name = f"{stream_id}-{batch_id:010d}-"
        if published_runs(spark, out, run_name):
            return
        lines_path = _batch_dir(f"{out}/lines", batch_id)
        clean_lab_results(normalize_columns(batch)).write.mode("errorifexists").parquet(lines_path)
        lines = spark.read.parquet(lines_path)
        resolved_path = _batch_dir(f"{out}/resolved", batch_id)
        loading.resolve_labs(lines, wh.admissions).write.mode("errorifexists").parquet(resolved_path)
        resolved = spark.read.parquet(resolved_path)
        incoming = loading.lab_rows(resolved)
        held = loading.held_copies(incoming, base_labs)
        seen = _seen_before(spark, out, batch_id, summarize_every)
        prior = None
        if seen is not None:
            prior = loading.on_touched_days(seen, incoming).groupBy(*loading.LAB_CONTENT).agg(
                F.sum("n").alias("_prior"))
        keys = _committed_batches(spark, f"{out}/keys", before=batch_id)
        start = base_max
        if keys:
            start = max(base_max, spark.read.parquet(keys[max(keys)]).agg(F.max("max_key")).first()[0] or 0)
        fresh = loading.number_new_copies(incoming, held, prior)
        numbered = dense_keys(fresh, [F.col("extract_seq"), F.col("_k")], start, "lab_result_id")
        added = conform(numbered.withColumn("created_at", F.lit(now).cast("timestamp_ntz")), "lab_results")
        run = run_folder(out, f"{run_name}{uuid.uuid4().hex[:8]}")
        added_path = f"{run}/lab_results"
        added.write.mode("errorifexists").parquet(added_path)
        top = spark.read.parquet(added_path).agg(F.max("lab_result_id")).first()[0]
        spark.createDataFrame([(batch_id, int(top if top is not None else start))], "batch long, max_key long").write.mode(
            "errorifexists").parquet(_batch_dir(f"{out}/keys", batch_id))
        incoming.groupBy(*loading.LAB_CONTENT).agg(F.count(F.lit(1)).alias("n")).withColumn(
            "batch", F.lit(batch_id)).write.mode("errorifexists").parquet(_batch_dir(f"{out}/seen", batch_id))
        rejected = lines.filter(~F.col("accepted")).select("extract_seq", "rejection_reason")
        orphans = resolved.filter(F.col("orphan_reason").isNotNull()).select(
            "extract_seq", F.col("orphan_reason").alias("rejection_reason"))
        rejected.unionByName(orphans).withColumn("source_name", F.lit("lab_results")).write.mode(
            "errorifexists").parquet(_batch_dir(f"{out}/quarantine", batch_id))
        publish(spark, run)

    stream = read_landing(spark, landing, "lab_results", files_per_batch)
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    found = _read_parts(spark, f"{out}/lines")
    if found is None:
        return spark.createDataFrame([], clean_lab_results(spark.createDataFrame([], raw_schema("lab_results"))).schema)
    return found.select(LAB_COLUMNS)


def _seen_before(spark: SparkSession, out: str, batch_id: int, summarize_every: int) -> DataFrame | None:
    """Per-content counts (content columns and ``n``) of linked lines in batches before ``batch_id``.

    Reads the newest summed table at or before ``batch_id`` plus the batch
    parts after it.  At every ``summarize_every``-th batch the result is
    written as the summed table for that batch first; a replayed batch
    rewrites it from the same committed inputs.
    """
    cols = [*loading.LAB_CONTENT, "n"]
    totals = _committed_batches(spark, f"{out}/seen_total")
    base = max((b for b in totals if b <= batch_id), default=None)
    parts = [path for b, path in sorted(_committed_batches(spark, f"{out}/seen", before=batch_id).items())
             if base is None or b >= base]
    frames = [spark.read.parquet(totals[base]).select(cols)] if base is not None else []
    if parts:
        frames.append(spark.read.parquet(*parts).select(cols))
    if not frames:
        return None
    seen = frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])
    if batch_id > 0 and batch_id % summarize_every == 0 and base != batch_id:
        path = _batch_dir(f"{out}/seen_total", batch_id)
        seen.groupBy(*loading.LAB_CONTENT).agg(F.sum("n").alias("n")).write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)
    return seen


# ---------------------------------------------------------------- stays


def ingest_stays(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Clean stay lines as they arrive, keeping the first line of every stay number; returns them so far.

    A streaming aggregation keeps, in Spark's state store, the line with the
    lowest ``extract_seq`` of every stay number.  Each batch writes the first
    lines of the numbers it touched, so its work follows the batch and not the
    history.  A late file may bring an earlier line of a known number; the
    result takes the earliest of those written.
    """
    out = output.rstrip("/")
    schema = raw_schema("admissions")
    rest = [c for c in schema.fieldNames() if c not in ("admission_id", "extract_seq")]
    stream = normalize_columns(read_landing(spark, landing, "admissions", files_per_batch))
    firsts = stream.groupBy("admission_id").agg(F.min(F.struct("extract_seq", *rest)).alias("_first"))

    def handle(updates: DataFrame, batch_id: int) -> None:
        updates.select("admission_id", "_first.*").write.mode("errorifexists").parquet(
            _batch_dir(f"{out}/first_lines", batch_id))

    query = (
        firsts.writeStream.outputMode("update").foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    found = _read_parts(spark, f"{out}/first_lines")
    lines = spark.createDataFrame([], schema) if found is None else found.select(schema.fieldNames())
    return clean_admissions(lines).select(ADMISSION_COLUMNS)


# ---------------------------------------------------------------- monthly trend


def monthly_admissions_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Keep stays, readmissions and rate per admission month up to date as warehouse stays arrive.

    Months are few, so the state holds one row per month and needs no
    watermark: a stay loaded a year late still updates its month.  Each
    batch publishes the whole (small) result table as a new version; readers
    take the newest.
    """
    out = output.rstrip("/")
    stream = (
        spark.readStream.schema(WAREHOUSE_SCHEMAS["admissions"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    monthly = stream.groupBy(month_start("admission_date").alias("admission_month")).agg(
        F.count(F.lit(1)).alias("monthly_admissions"), F.count_if("readmission_flag").alias("monthly_readmissions")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(new_version_path(f"{out}/result", f"b{batch_id:010d}"))

    query = (
        monthly.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    result = spark.read.parquet(latest_version(spark, f"{out}/result"))
    return result.select(
        "admission_month", "monthly_admissions", "monthly_readmissions",
        pct("monthly_readmissions", "monthly_admissions").alias("readmission_rate_pct"),
    ).orderBy("admission_month")


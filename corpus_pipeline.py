"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and works on all that the one before
kept.  All but the last return the columns of ``documents``, with whatever
other columns the rows have, whose names may be any.  Null and empty texts
fail the quality rules.  A row without a doc_id is kept like any other, but is
no near copy.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from carelake.llm.frames import settled
from carelake.llm.mixing import mix_sources
from carelake.llm.near_copies import link_near_copies
from carelake.llm.packing import pack_documents
from carelake.llm.personal_data import find_personal_data, redact
from carelake.llm.quality_rules import judge_quality


def _texts(docs: DataFrame) -> DataFrame:
    """What the operators need of ``docs``, with a digest of each text, and no other column."""
    return docs.select("doc_id", "text", "lang", "source", F.xxhash64("text").alias("digest"))


def _with_result(docs: DataFrame, found: DataFrame, result: Column) -> DataFrame:
    """Every row of ``docs`` as ``doc`` with the ``result`` of its row in ``found``, whose ``row`` carries the digest of the text.

    Only small rows pass through the operators; the texts are moved once, here.
    Rows that repeat both doc_id and text share one result.
    """
    small = found.groupBy("doc_id", F.col("row.digest").alias("digest")).agg(result.alias("result"))
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("key"))
    return keyed.join(small, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("digest"))).select("doc", "result")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judged = judge_quality(_texts(docs), carry=("digest",)).where("kept")
    return _with_result(docs, judged, F.first("kept")).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies, and one of rows that repeat doc_id and text."""
    copies = link_near_copies(docs).where("not kept").select(F.col("doc_id").alias("copy")).distinct()
    kept = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("key")).join(copies, F.col("doc.doc_id") == F.col("copy"), "left_anti")
    repeated = settled(docs.groupBy(F.xxhash64("doc_id", "text").alias("key")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"))
    # Only texts of repeated rows are moved and compared.
    once = kept.join(repeated, "key", "left_semi").groupBy("doc.doc_id", "doc.text").agg(F.first("doc").alias("doc"))
    return kept.join(repeated, "key", "left_anti").select("doc.*").unionByName(once.select("doc.*"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    found = find_personal_data(_texts(docs), carry=("digest",))
    joined = _with_result(docs, found, F.first("spans")).select(F.col("doc.text").alias("text"), F.col("result").alias("spans"), "doc")
    hidden = joined.mapInArrow(redact, StructType([StructField("text", StringType()), joined.schema["doc"]]))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return hidden.select(*(changed.get(name, F.col("doc")[name]).alias(name) for name in docs.columns))


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights; a repeated document is a repeated row."""
    mixed = mix_sources(_texts(docs), carry=("digest",)).where("copies > 0")
    joined = _with_result(docs, mixed, F.round(F.avg("copies")).cast("int"))
    return joined.select("doc", F.explode(F.sequence(F.lit(1), "result"))).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1,024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", drop_near_copies),
    ("personal data", hide_personal_data),
    ("source mix", mix_by_weight),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = settled(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)

"""Small DataFrame helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.warehouse import scratch_path


def hash_buckets(spark: SparkSession) -> int:
    """A power of two of at least four hash buckets per shuffle partition, so that a bucket stays small."""
    return 1 << (4 * int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the cluster's shared checkpoint folder, from where it is read again.

    This cuts the lineage like a reliable checkpoint, but computes the rows
    only once and keeps them as compressed Parquet.
    """
    path = scratch_path(df.sparkSession, "settled")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

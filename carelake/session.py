"""Session settings the jobs are planned for.

The plans rely on adaptive execution: it coalesces small shuffle
partitions, turns joins with small runtime sides into broadcasts (the size
is measured, not guessed), and splits skewed join partitions.  Shuffle
partitions are sized from the input so that each holds about
``target_partition_bytes`` before coalescing.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MB = 1 << 20


def recommended_conf(input_bytes: int | None = None, target_partition_bytes: int = 256 * MB,
                     min_partitions: int = 8) -> dict[str, str]:
    """Spark settings for these jobs.

    ``input_bytes`` (largest scan) sizes the shuffle partitions; when it is
    unknown, their number is left as the session has it.
    """
    partitions = {}
    if input_bytes:
        partitions["spark.sql.shuffle.partitions"] = str(max(min_partitions, -(-input_bytes // target_partition_bytes)))
    return partitions | {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes // 2),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.session.timeZone": "UTC",
        # Rankings checkpoint their rows; the files go once nothing refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }


def configure(builder: SparkSession.Builder, input_bytes: int | None = None, **overrides: str) -> SparkSession.Builder:
    """Apply :func:`recommended_conf` (plus ``overrides``) to a session builder."""
    for key, value in {**recommended_conf(input_bytes), **overrides}.items():
        builder = builder.config(key, value)
    return builder

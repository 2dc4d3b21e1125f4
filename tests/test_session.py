"""Recommended settings scale shuffle partitions with the input."""

from carelake.session import MB, recommended_conf


def test_partitions_follow_input_size():
    assert "spark.sql.shuffle.partitions" not in recommended_conf()
    assert recommended_conf(100 * 1024 * MB * 1024)["spark.sql.shuffle.partitions"] == "409600"
    assert recommended_conf(10 * 1024 * MB)["spark.sql.shuffle.partitions"] == "40"
    assert recommended_conf()["spark.sql.adaptive.skewJoin.enabled"] == "true"

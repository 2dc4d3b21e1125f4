"""Independent writes run as concurrent jobs; a failure surfaces after every write has finished."""

from __future__ import annotations

import pytest

from carelake.warehouse import run_together


def test_results_by_name_and_failure_after_all_finish(spark, scratch):
    def write(name: str):
        def action() -> int:
            spark.range(100).write.parquet(f"{scratch}/{name}")
            return spark.read.parquet(f"{scratch}/{name}").count()
        return action

    assert run_together({"a": write("a"), "b": write("b")}) == {"a": 100, "b": 100}

    def broken() -> int:
        raise ValueError("refused")

    with pytest.raises(ValueError, match="refused"):
        run_together({"bad": broken, "c": write("c")})
    assert spark.read.parquet(f"{scratch}/c").count() == 100

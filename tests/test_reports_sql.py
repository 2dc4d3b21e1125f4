"""Every report with reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from carelake.operators.integrity_sql import INTEGRITY_SQL
from carelake.plans import analytics, dashboard, jobs, profiling, runlog
from carelake.plans.analytics_sql import ANALYTICS_SQL
from carelake.plans.profiling_sql import PROFILING_SQL
from carelake.plans.runlog_sql import RUNLOG_SQL
from carelake.schemas import WAREHOUSE_SCHEMAS
from tests.compare import duckdb_over, same_rows
from tests.conftest import data_dir

REPORTS = {}
for module in (analytics, profiling, runlog, dashboard, jobs):
    for name in list(ANALYTICS_SQL) + list(PROFILING_SQL) + list(RUNLOG_SQL) + list(INTEGRITY_SQL):
        if hasattr(module, name) and name not in REPORTS:
            REPORTS[name] = getattr(module, name)
SQL = {**ANALYTICS_SQL, **PROFILING_SQL, **RUNLOG_SQL, **INTEGRITY_SQL}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    con = duckdb_over(folder, list(WAREHOUSE_SCHEMAS))
    expected = con.execute(SQL[name]).fetchall()
    df = REPORTS[name](spark, folder)
    ok, why = same_rows(df.collect(), expected)
    assert ok, f"{name} at {scale}: {why}"

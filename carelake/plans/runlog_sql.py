"""Reference SQL (DuckDB dialect) for the audit-log reports."""

from __future__ import annotations

from carelake.plans.analytics_sql import pct_sql

RATE = f"CAST(CASE WHEN rows_extracted > 0 THEN {pct_sql('rows_rejected', 'rows_extracted')} ELSE 0 END AS DECIMAL(5,2))"

RUN_LOG_REJECTION_RATES_SQL = f"SELECT log_id, {RATE} AS rejection_rate FROM etl_run_log"

LOAD_RUN_HISTORY_SQL = f"""
SELECT log_id, run_timestamp, rows_extracted, rows_loaded, rows_rejected, {RATE} AS rejection_rate_pct,
       duration_seconds, status, coalesce(error_message, 'None') AS error_message
FROM etl_run_log ORDER BY run_timestamp DESC, log_id
"""

DATA_QUALITY_TREND_SQL = f"""
WITH ok AS (SELECT *, {RATE} AS rate FROM etl_run_log WHERE status = 'SUCCESS')
SELECT run_timestamp, rows_extracted, rows_loaded, rows_rejected, rate AS rejection_rate_pct,
       CAST(100 - rate AS DECIMAL(6,2)) AS quality_score_pct,
       lag(rate) OVER (ORDER BY run_timestamp, log_id) AS prev_rejection_rate,
       CAST(rate - lag(rate) OVER (ORDER BY run_timestamp, log_id) AS DECIMAL(6,2)) AS rejection_rate_change
FROM ok ORDER BY run_timestamp, log_id
"""

LOAD_RUN_SERIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY run_timestamp, log_id) - 1 AS BIGINT) AS run_index,
       coalesce(status = 'SUCCESS', false) AS is_success, log_id, run_timestamp, rows_extracted, rows_loaded,
       rows_rejected, {RATE} AS rejection_rate, duration_seconds, status
FROM etl_run_log ORDER BY run_index
"""

LOAD_KPIS_SQL = f"""
WITH latest AS (
  SELECT rows_extracted, rows_loaded, rows_rejected, CAST(100 - {RATE} AS DECIMAL(6,2)) AS quality_score_pct
  FROM etl_run_log WHERE status = 'SUCCESS' ORDER BY run_timestamp DESC, log_id DESC LIMIT 1)
SELECT (SELECT count(*) FROM etl_run_log) AS total_runs,
       (SELECT count(*) FROM etl_run_log WHERE status = 'SUCCESS') AS successful_runs,
       l.rows_extracted, l.rows_loaded, l.rows_rejected, l.quality_score_pct
FROM (SELECT 1) AS one LEFT JOIN latest l ON true
"""

RUNLOG_SQL: dict[str, str] = {
    "run_log_rejection_rates": RUN_LOG_REJECTION_RATES_SQL,
    "load_run_history": LOAD_RUN_HISTORY_SQL,
    "data_quality_trend": DATA_QUALITY_TREND_SQL,
    "load_run_series": LOAD_RUN_SERIES_SQL,
    "load_kpis": LOAD_KPIS_SQL,
}

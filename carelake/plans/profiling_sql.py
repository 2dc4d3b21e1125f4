"""Reference SQL (DuckDB dialect) for the exploratory and dashboard tables."""

from __future__ import annotations

from carelake.plans.analytics_sql import LOS, age_sql, mean1_sql, pct_sql

TABLE_ROW_COUNTS_SQL = """
SELECT 'patients' AS table_name, count(*) AS row_count FROM patients
UNION ALL SELECT 'admissions', count(*) FROM admissions
UNION ALL SELECT 'lab_results', count(*) FROM lab_results
UNION ALL SELECT 'doctors', count(*) FROM doctors
UNION ALL SELECT 'departments', count(*) FROM departments
"""

ADMISSION_OVERVIEW_SQL = f"""
SELECT count(*) AS total_admissions, count(*) FILTER (WHERE readmission_flag) AS total_readmissions,
       {pct_sql("count(*) FILTER (WHERE readmission_flag)", "count(*)")} AS readmission_rate_pct,
       {mean1_sql(f"sum({LOS})", f"count({LOS})")} AS avg_length_of_stay
FROM admissions
"""

DEPARTMENTS_ABOVE_MEAN_SQL = f"""
WITH g AS (
  SELECT d.department_name, count(*) AS total_admissions,
         count(*) FILTER (WHERE a.readmission_flag) AS readmissions,
         {pct_sql("count(*) FILTER (WHERE a.readmission_flag)", "count(*)")} AS readmission_rate_pct
  FROM admissions a JOIN departments d ON a.department_id = d.department_id
  GROUP BY d.department_name)
SELECT *, CAST(avg(readmission_rate_pct) OVER () AS DOUBLE) AS mean_rate,
       readmission_rate_pct * count(*) OVER () > sum(readmission_rate_pct) OVER () AS above_mean
FROM g ORDER BY readmission_rate_pct DESC, department_name
"""

_NOTEBOOK_SCORES = f"""
  SELECT patient_id, count(*) AS total_admissions, count(*) FILTER (WHERE readmission_flag) AS total_readmissions,
         {mean1_sql(f"sum({LOS})", f"count({LOS})")} AS avg_los,
         2 * count(*) * (count(*) + 3 * count(*) FILTER (WHERE readmission_flag))
           + sum(coalesce({LOS}, 0)) AS num,
         2 * count(*) AS den
  FROM admissions GROUP BY patient_id
"""

PATIENT_RISK_SCORES_SQL = f"""
WITH s AS ({_NOTEBOOK_SCORES}),
t AS (SELECT *, ntile(4) OVER (ORDER BY CAST(num AS DOUBLE) / den DESC, patient_id) AS tile FROM s)
SELECT patient_id, total_admissions, total_readmissions, avg_los,
       CAST(CAST(sign(num) * ((200 * abs(CAST(num AS HUGEINT)) + den) // (2 * den)) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(38,2)) AS risk_score,
       ['High Risk', 'Medium-High', 'Medium-Low', 'Low Risk'][tile] AS risk_tier
FROM t
"""

RISK_TIER_DISTRIBUTION_SQL = f"""
WITH s AS ({_NOTEBOOK_SCORES}),
t AS (SELECT ntile(4) OVER (ORDER BY CAST(num AS DOUBLE) / den DESC, patient_id) AS tile FROM s),
c AS (SELECT tile, count(*) AS patient_count FROM t GROUP BY tile)
SELECT ['High Risk', 'Medium-High', 'Medium-Low', 'Low Risk'][tile] AS risk_tier, patient_count,
       CAST(CAST((2000 * patient_count + sum(patient_count) OVER ()) // (2 * sum(patient_count) OVER ())
            AS DECIMAL(38,0)) * 0.1 AS DECIMAL(38,1)) AS share_pct
FROM c ORDER BY tile
"""

KEY_INSIGHTS_SQL = f"""
WITH o AS (
  SELECT {pct_sql("count(*) FILTER (WHERE readmission_flag)", "count(*)")} AS overall_rate_pct,
         CAST((count(DISTINCT patient_id) + 3) // 4 AS BIGINT) AS high_risk_patients,
         {mean1_sql(f"sum({LOS})", f"count({LOS})")} AS avg_length_of_stay
  FROM admissions),
w AS (
  SELECT d.department_name AS worst_department,
         {pct_sql("count(*) FILTER (WHERE a.readmission_flag)", "count(*)")} AS worst_department_rate
  FROM admissions a JOIN departments d ON a.department_id = d.department_id
  GROUP BY d.department_name ORDER BY worst_department_rate DESC, worst_department LIMIT 1)
SELECT o.overall_rate_pct, w.worst_department, w.worst_department_rate, o.high_risk_patients, o.avg_length_of_stay
FROM o LEFT JOIN w ON true
"""

EXECUTIVE_KPIS_SQL = f"""
SELECT count(*) AS total_admissions,
       {pct_sql("count(*) FILTER (WHERE readmission_flag)", "count(*)")} AS readmission_rate_pct,
       CAST((count(DISTINCT patient_id) + 3) // 4 AS BIGINT) AS high_risk_patients,
       {mean1_sql(f"sum({LOS})", f"count({LOS})")} AS avg_length_of_stay,
       (SELECT max(run_timestamp) FROM etl_run_log) AS last_run_timestamp
FROM admissions
"""

ADMISSIONS_BY_TYPE_SQL = """
SELECT admission_type, count(*) AS admissions, count(*) * 100.0 / sum(count(*)) OVER () AS share_pct
FROM admissions GROUP BY admission_type
"""

SLICED_READMISSION_BY_DEPARTMENT_SQL = f"""
SELECT d.department_name, count(*) AS total_admissions,
       count(*) FILTER (WHERE a.readmission_flag) AS total_readmissions,
       {pct_sql("count(*) FILTER (WHERE a.readmission_flag)", "count(*)")} AS readmission_rate_pct
FROM admissions a JOIN departments d ON a.department_id = d.department_id
WHERE a.admission_date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'
  AND d.department_name IN ('ICU', 'Emergency', 'General', 'Surgical', 'Cardiology', 'Neurology', 'Oncology',
                            'Pediatrics', 'Orthopedics')
GROUP BY d.department_name
ORDER BY readmission_rate_pct DESC, d.department_name
"""

PATIENTS_IN_TIER_SQL = f"""
WITH s AS ({_NOTEBOOK_SCORES}),
t AS (SELECT *, ntile(4) OVER (ORDER BY CAST(num AS DOUBLE) / den DESC, patient_id) AS tile FROM s)
SELECT t.patient_id, p.first_name || ' ' || p.last_name AS patient_name, {age_sql("p.date_of_birth")} AS age,
       p.insurance_provider, t.total_admissions, t.total_readmissions,
       CAST(CAST(sign(num) * ((200 * abs(CAST(num AS HUGEINT)) + den) // (2 * den)) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(38,2)) AS risk_score
FROM t JOIN patients p ON p.patient_id = t.patient_id
WHERE tile = 1
"""

PROFILING_SQL: dict[str, str] = {
    "table_row_counts": TABLE_ROW_COUNTS_SQL,
    "admission_overview": ADMISSION_OVERVIEW_SQL,
    "departments_above_mean": DEPARTMENTS_ABOVE_MEAN_SQL,
    "patient_risk_scores": PATIENT_RISK_SCORES_SQL,
    "risk_tier_distribution": RISK_TIER_DISTRIBUTION_SQL,
    "key_insights": KEY_INSIGHTS_SQL,
    "executive_kpis": EXECUTIVE_KPIS_SQL,
    "admissions_by_type": ADMISSIONS_BY_TYPE_SQL,
    "sliced_readmission_by_department": SLICED_READMISSION_BY_DEPARTMENT_SQL,
    "patients_in_tier": PATIENTS_IN_TIER_SQL,
}

RISK_TIER_PROFILE_SQL = f"""
WITH s AS ({_NOTEBOOK_SCORES}),
t AS (SELECT *, ntile(4) OVER (ORDER BY CAST(num AS DOUBLE) / den DESC, patient_id) AS tile,
             CAST(sign(num) * ((200 * abs(CAST(num AS HUGEINT)) + den) // (2 * den)) AS BIGINT) AS score_cents
      FROM s)
SELECT ['High Risk', 'Medium-High', 'Medium-Low', 'Low Risk'][tile] AS risk_tier,
       CAST(CAST((200 * sum(total_admissions) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(38,2)) AS avg_admissions,
       CAST(CAST((200 * sum(total_readmissions) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(38,2)) AS avg_readmissions,
       CAST(CAST((2 * sum(score_cents) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(38,2)) AS avg_risk_score
FROM t GROUP BY tile ORDER BY tile
"""

NULL_PROFILE_SQL = """
WITH p AS (UNPIVOT (SELECT
    count(*) FILTER (WHERE patient_id IS NULL) AS patient_id,
    count(*) FILTER (WHERE source_patient_id IS NULL) AS source_patient_id,
    count(*) FILTER (WHERE first_name IS NULL) AS first_name,
    count(*) FILTER (WHERE last_name IS NULL) AS last_name,
    count(*) FILTER (WHERE date_of_birth IS NULL) AS date_of_birth,
    count(*) FILTER (WHERE gender IS NULL) AS gender,
    count(*) FILTER (WHERE blood_type IS NULL) AS blood_type,
    count(*) FILTER (WHERE phone IS NULL) AS phone,
    count(*) FILTER (WHERE email IS NULL) AS email,
    count(*) FILTER (WHERE address IS NULL) AS address,
    count(*) FILTER (WHERE city IS NULL) AS city,
    count(*) FILTER (WHERE state IS NULL) AS state,
    count(*) FILTER (WHERE zip_code IS NULL) AS zip_code,
    count(*) FILTER (WHERE insurance_provider IS NULL) AS insurance_provider,
    count(*) FILTER (WHERE insurance_id IS NULL) AS insurance_id,
    count(*) FILTER (WHERE created_at IS NULL) AS created_at,
    count(*) FILTER (WHERE updated_at IS NULL) AS updated_at
  FROM patients) ON COLUMNS(*) INTO NAME column_name VALUE null_count),
a AS (UNPIVOT (SELECT
    count(*) FILTER (WHERE admission_id IS NULL) AS admission_id,
    count(*) FILTER (WHERE source_admission_id IS NULL) AS source_admission_id,
    count(*) FILTER (WHERE patient_id IS NULL) AS patient_id,
    count(*) FILTER (WHERE doctor_id IS NULL) AS doctor_id,
    count(*) FILTER (WHERE department_id IS NULL) AS department_id,
    count(*) FILTER (WHERE admission_date IS NULL) AS admission_date,
    count(*) FILTER (WHERE discharge_date IS NULL) AS discharge_date,
    count(*) FILTER (WHERE admission_type IS NULL) AS admission_type,
    count(*) FILTER (WHERE discharge_disposition IS NULL) AS discharge_disposition,
    count(*) FILTER (WHERE primary_diagnosis_code IS NULL) AS primary_diagnosis_code,
    count(*) FILTER (WHERE readmission_flag IS NULL) AS readmission_flag,
    count(*) FILTER (WHERE days_to_readmission IS NULL) AS days_to_readmission,
    count(*) FILTER (WHERE created_at IS NULL) AS created_at
  FROM admissions) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
SELECT 'patients' AS table_name, column_name, null_count FROM p WHERE null_count > 0
UNION ALL SELECT 'admissions', column_name, null_count FROM a WHERE null_count > 0
"""

PROFILING_SQL["risk_tier_profile"] = RISK_TIER_PROFILE_SQL
PROFILING_SQL["null_profile"] = NULL_PROFILE_SQL

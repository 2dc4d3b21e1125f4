"""Reference SQL (DuckDB dialect) stating what each readmission report returns.

Tests run these over the same Parquet tables, registered as views under
their table names, and compare the rows with the Spark reports.  Rates and
means use integer arithmetic so that rounding is exact and half up.
"""

from __future__ import annotations


def pct_sql(a: str, b: str) -> str:
    """a / b * 100, exact, half up to 2 places, as DECIMAL(38,2); null when b is 0."""
    return (
        f"CASE WHEN ({b}) > 0 THEN CAST(CAST(((20000 * CAST({a} AS HUGEINT) + ({b})) // (2 * ({b}))) "
        f"AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END"
    )


def mean1_sql(s: str, c: str) -> str:
    """s / c half away from zero to 1 place as DECIMAL(38,1); null when c is 0."""
    return (
        f"CASE WHEN ({c}) > 0 THEN CAST(CAST(sign({s}) * ((20 * abs(CAST({s} AS HUGEINT)) + ({c})) // (2 * ({c}))) "
        f"AS DECIMAL(38,0)) * 0.1 AS DECIMAL(38,1)) END"
    )


def age_sql(dob: str, as_of: str = "DATE '2025-07-01'") -> str:
    """Completed years on as_of."""
    return (
        f"CAST(((year({as_of}) * 10000 + month({as_of}) * 100 + day({as_of})) - "
        f"(year({dob}) * 10000 + month({dob}) * 100 + day({dob}))) // 10000 AS INTEGER)"
    )


LOS = "CAST(discharge_date - admission_date AS BIGINT)"

OVERALL_READMISSION_RATE_SQL = f"""
SELECT count(*) AS total_admissions,
       count(*) FILTER (WHERE readmission_flag) AS total_readmissions,
       {pct_sql("count(*) FILTER (WHERE readmission_flag)", "count(*)")} AS readmission_rate_pct
FROM admissions
"""

READMISSION_BY_DEPARTMENT_SQL = f"""
SELECT d.department_name,
       count(*) AS total_admissions,
       count(*) FILTER (WHERE a.readmission_flag) AS total_readmissions,
       {pct_sql("count(*) FILTER (WHERE a.readmission_flag)", "count(*)")} AS readmission_rate_pct
FROM admissions a JOIN departments d ON a.department_id = d.department_id
GROUP BY d.department_name
ORDER BY readmission_rate_pct DESC, d.department_name
"""

_AGE_BAND = f"""CASE WHEN {age_sql("p.date_of_birth")} < 18 THEN 'Under 18'
            WHEN {age_sql("p.date_of_birth")} < 35 THEN '18-34'
            WHEN {age_sql("p.date_of_birth")} < 50 THEN '35-49'
            WHEN {age_sql("p.date_of_birth")} < 65 THEN '50-64'
            ELSE '65+' END"""

READMISSION_BY_AGE_GROUP_SQL = f"""
SELECT {_AGE_BAND} AS age_group,
       count(*) AS total_admissions,
       count(*) FILTER (WHERE a.readmission_flag) AS readmissions,
       {pct_sql("count(*) FILTER (WHERE a.readmission_flag)", "count(*)")} AS readmission_rate_pct
FROM admissions a JOIN patients p ON a.patient_id = p.patient_id
GROUP BY 1
ORDER BY readmission_rate_pct DESC, age_group
"""

AGE_GROUP_PROFILE_SQL = f"""
SELECT {_AGE_BAND} AS age_group,
       count(*) AS total_admissions,
       count(*) FILTER (WHERE a.readmission_flag) AS readmissions,
       {pct_sql("count(*) FILTER (WHERE a.readmission_flag)", "count(*)")} AS readmission_rate_pct
FROM admissions a JOIN patients p ON a.patient_id = p.patient_id
GROUP BY 1
ORDER BY list_position(['Under 18', '18-34', '35-49', '50-64', '65+'], age_group)
"""

SENIOR_READMISSION_SPLIT_SQL = f"""
SELECT CASE WHEN {age_sql("p.date_of_birth")} >= 65 THEN '65+' ELSE 'Under 65' END AS age_group,
       {pct_sql("count(*) FILTER (WHERE a.readmission_flag)", "count(*)")} AS readmission_rate_pct
FROM admissions a JOIN patients p ON a.patient_id = p.patient_id
GROUP BY 1
"""

TOP_DIAGNOSES_SQL = f"""
SELECT primary_diagnosis_code,
       count(*) AS total_admissions,
       count(*) FILTER (WHERE readmission_flag) AS readmissions,
       {pct_sql("count(*) FILTER (WHERE readmission_flag)", "count(*)")} AS readmission_rate_pct
FROM admissions
GROUP BY primary_diagnosis_code
HAVING count(*) > 10
ORDER BY readmission_rate_pct DESC, primary_diagnosis_code
LIMIT 10
"""

READMISSION_PAIRS_SQL = """
SELECT a1.patient_id,
       p.first_name || ' ' || p.last_name AS patient_name,
       a1.admission_date AS first_admission_date,
       a1.discharge_date,
       a2.admission_date AS readmission_date,
       CAST(a2.admission_date - a1.discharge_date AS INTEGER) AS days_between
FROM admissions a1
JOIN admissions a2 ON a1.patient_id = a2.patient_id AND a2.admission_date > a1.admission_date
JOIN patients p ON p.patient_id = a1.patient_id
WHERE a1.discharge_date IS NOT NULL
  AND a2.admission_date - a1.discharge_date BETWEEN 0 AND 30
ORDER BY days_between
"""

LENGTH_OF_STAY_BY_DEPARTMENT_SQL = f"""
SELECT d.department_name, a.admission_type,
       count(*) AS total_admissions,
       {mean1_sql(f"sum({LOS})", "count(*)")} AS avg_length_of_stay,
       CAST(min({LOS}) AS INTEGER) AS min_stay,
       CAST(max({LOS}) AS INTEGER) AS max_stay
FROM admissions a JOIN departments d ON a.department_id = d.department_id
WHERE a.discharge_date IS NOT NULL
GROUP BY d.department_name, a.admission_type
ORDER BY d.department_name, avg_length_of_stay DESC
"""

FREQUENT_PATIENTS_SQL = f"""
WITH pp AS (
  SELECT patient_id, count(*) AS n, count(*) FILTER (WHERE readmission_flag) AS r,
         min(admission_date) AS first_admission, max(admission_date) AS last_admission
  FROM admissions GROUP BY patient_id HAVING count(*) >= 3)
SELECT pp.patient_id, p.first_name || ' ' || p.last_name AS patient_name,
       {age_sql("p.date_of_birth")} AS age, p.insurance_provider,
       pp.n AS admission_count, pp.r AS total_readmissions, first_admission, last_admission,
       CAST(last_admission - first_admission AS INTEGER) AS days_as_patient
FROM pp JOIN patients p ON p.patient_id = pp.patient_id
ORDER BY admission_count DESC, pp.patient_id
LIMIT 20
"""

DOCTOR_PERFORMANCE_SQL = f"""
WITH g AS (
  SELECT doctor_id, count(*) AS n, count(*) FILTER (WHERE readmission_flag) AS r,
         sum({LOS}) AS s, count({LOS}) AS c
  FROM admissions GROUP BY doctor_id HAVING count(*) >= 20)
SELECT doc.first_name || ' ' || doc.last_name AS doctor_name, doc.specialization, d.department_name,
       g.n AS total_admissions, g.r AS readmissions, {pct_sql("g.r", "g.n")} AS readmission_rate_pct,
       {mean1_sql("g.s", "g.c")} AS avg_los
FROM g JOIN doctors doc ON doc.doctor_id = g.doctor_id
JOIN departments d ON d.department_id = doc.department_id
ORDER BY readmission_rate_pct DESC
"""

DOCTOR_RANK_IN_DEPARTMENT_SQL = f"""
WITH g AS (
  SELECT doctor_id, department_id, count(*) AS n, count(*) FILTER (WHERE readmission_flag) AS r
  FROM admissions GROUP BY doctor_id, department_id HAVING count(*) >= 10),
j AS (
  SELECT doc.first_name || ' ' || doc.last_name AS doctor_name, doc.specialization, d.department_name,
         g.department_id, g.n AS total_admissions, {pct_sql("g.r", "g.n")} AS readmission_rate_pct
  FROM g JOIN doctors doc ON doc.doctor_id = g.doctor_id JOIN departments d ON d.department_id = g.department_id)
SELECT doctor_name, specialization, department_name, total_admissions, readmission_rate_pct,
       CAST(rank() OVER (PARTITION BY department_id ORDER BY readmission_rate_pct DESC) AS INTEGER)
         AS rank_in_department
FROM j
ORDER BY department_name, rank_in_department
"""

MONTHLY_RUNNING_TOTAL_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', admission_date) AS DATE) AS admission_month,
         count(*) AS n, count(*) FILTER (WHERE readmission_flag) AS r
  FROM admissions GROUP BY 1)
SELECT admission_month, n AS monthly_count, r AS monthly_readmissions,
       {pct_sql("r", "n")} AS monthly_readmission_rate,
       CAST(sum(n) OVER (ORDER BY admission_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS running_total_admissions
FROM m ORDER BY admission_month
"""

MONTHLY_TREND_SQL = f"""
SELECT CAST(date_trunc('month', admission_date) AS DATE) AS admission_month,
       count(*) AS monthly_admissions,
       count(*) FILTER (WHERE readmission_flag) AS monthly_readmissions,
       {pct_sql("count(*) FILTER (WHERE readmission_flag)", "count(*)")} AS readmission_rate_pct
FROM admissions GROUP BY 1 ORDER BY 1
"""

DAYS_SINCE_LAST_DISCHARGE_SQL = """
WITH s AS (
  SELECT patient_id, admission_id, admission_date, discharge_date, primary_diagnosis_code,
         lag(discharge_date) OVER (PARTITION BY patient_id ORDER BY admission_date, admission_id)
           AS prev_discharge_date
  FROM admissions)
SELECT s.patient_id, p.first_name || ' ' || p.last_name AS patient_name, s.admission_date, s.discharge_date,
       s.primary_diagnosis_code, s.prev_discharge_date,
       CAST(s.admission_date - s.prev_discharge_date AS INTEGER) AS days_since_last_discharge
FROM s JOIN patients p ON p.patient_id = s.patient_id
ORDER BY s.patient_id, s.admission_date, s.admission_id
"""

PATIENT_RISK_TIERS_SQL = f"""
WITH pp AS (
  SELECT patient_id, count(*) AS n, count(*) FILTER (WHERE readmission_flag) AS r,
         {mean1_sql(f"sum({LOS})", f"count({LOS})")} AS avg_los, max(admission_date) AS last_admission
  FROM admissions GROUP BY patient_id),
sc AS (
  SELECT *, CAST(CAST(n + 3 * r AS DECIMAL(38,2)) + avg_los * 0.5 AS DECIMAL(38,2)) AS risk_score FROM pp),
t AS (
  SELECT *, ntile(4) OVER (ORDER BY risk_score DESC NULLS FIRST, patient_id) AS tile FROM sc)
SELECT t.patient_id, p.first_name || ' ' || p.last_name AS patient_name, {age_sql("p.date_of_birth")} AS age,
       t.n AS total_admissions, t.r AS total_readmissions, t.avg_los, t.risk_score,
       ['High Risk', 'Medium-High Risk', 'Medium-Low Risk', 'Low Risk'][t.tile] AS risk_tier, t.last_admission
FROM t JOIN patients p ON p.patient_id = t.patient_id
"""

MONTHLY_COHORTS_SQL = f"""
WITH pp AS (
  SELECT patient_id, min(admission_date) AS first_admission, count(*) FILTER (WHERE readmission_flag) AS r,
         sum({LOS}) AS s, count({LOS}) AS c
  FROM admissions GROUP BY patient_id)
SELECT CAST(date_trunc('month', first_admission) AS DATE) AS cohort_month,
       count(*) AS cohort_size, sum(r) AS total_readmissions,
       {mean1_sql("sum(s)", "sum(c)")} AS avg_los,
       {pct_sql("sum(r)", "count(*)")} AS readmission_rate_pct
FROM pp GROUP BY 1 ORDER BY 1
"""

READMISSION_BY_INSURER_SQL = f"""
SELECT p.insurance_provider,
       count(DISTINCT p.patient_id) AS total_patients,
       count(*) AS total_admissions,
       count(*) FILTER (WHERE a.readmission_flag) AS readmissions,
       {pct_sql("count(*) FILTER (WHERE a.readmission_flag)", "count(*)")} AS readmission_rate_pct,
       {mean1_sql(f"sum({LOS})", f"count({LOS})")} AS avg_length_of_stay
FROM patients p JOIN admissions a ON a.patient_id = p.patient_id
WHERE p.insurance_provider IS NOT NULL
GROUP BY p.insurance_provider
ORDER BY readmission_rate_pct DESC
"""

READMISSION_BY_LAB_TIER_SQL = f"""
WITH per_stay AS (
  SELECT admission_id, {pct_sql("count(*) FILTER (WHERE is_abnormal)", "count(*)")} AS share
  FROM lab_results GROUP BY admission_id),
banded AS (
  SELECT admission_id,
         CASE WHEN share = 0 THEN 'No Abnormal Labs'
              WHEN share < 25 THEN 'Low Abnormal (<25%)'
              WHEN share < 50 THEN 'Medium Abnormal (25-50%)'
              ELSE 'High Abnormal (>50%)' END AS abnormal_lab_tier
  FROM per_stay)
SELECT b.abnormal_lab_tier, count(*) AS admissions,
       count(*) FILTER (WHERE a.readmission_flag) AS readmissions,
       {pct_sql("count(*) FILTER (WHERE a.readmission_flag)", "count(*)")} AS readmission_rate_pct
FROM banded b JOIN admissions a ON a.admission_id = b.admission_id
GROUP BY b.abnormal_lab_tier
ORDER BY readmission_rate_pct DESC
"""

_MEAN3 = (
    "CAST(CAST(sign(sum(result_value)) * ((2 * abs(CAST(sum(result_value) * 1000 AS HUGEINT)) + count(*)) "
    "// (2 * count(*))) AS DECIMAL(38,0)) * 0.001 AS DECIMAL(38,3))"
)

ABNORMAL_LAB_TESTS_SQL = f"""
SELECT test_name, count(*) AS total_tests, count(*) FILTER (WHERE is_abnormal) AS abnormal_count,
       {pct_sql("count(*) FILTER (WHERE is_abnormal)", "count(*)")} AS abnormal_rate_pct,
       {_MEAN3} AS avg_result_value
FROM lab_results WHERE result_value IS NOT NULL
GROUP BY test_name ORDER BY abnormal_rate_pct DESC
"""

LAB_TESTS_OVER_THRESHOLD_SQL = f"""
SELECT test_name, count(*) AS total_tests, count(*) FILTER (WHERE is_abnormal) AS abnormal_count,
       {pct_sql("count(*) FILTER (WHERE is_abnormal)", "count(*)")} AS abnormal_rate_pct,
       {_MEAN3} AS avg_result,
       {pct_sql("count(*) FILTER (WHERE is_abnormal)", "count(*)")} > 50 AS over_threshold
FROM lab_results WHERE result_value IS NOT NULL
GROUP BY test_name ORDER BY abnormal_rate_pct DESC
"""

EXECUTIVE_SUMMARY_SQL = f"""
WITH totals AS (
  SELECT count(DISTINCT patient_id) AS total_patients, count(*) AS total_admissions,
         count(*) FILTER (WHERE readmission_flag) AS total_readmissions,
         {pct_sql("count(*) FILTER (WHERE readmission_flag)", "count(*)")} AS overall_readmission_rate_pct,
         {mean1_sql(f"sum({LOS})", f"count({LOS})")} AS avg_length_of_stay
  FROM admissions),
top AS (
  SELECT primary_diagnosis_code AS top_readmission_diagnosis FROM admissions WHERE readmission_flag
  GROUP BY primary_diagnosis_code ORDER BY count(*) DESC, primary_diagnosis_code LIMIT 1)
SELECT * FROM totals CROSS JOIN top
"""

ADMISSION_FREQUENCY_TIERS_SQL = """
WITH t AS (
  SELECT ntile(4) OVER (ORDER BY count(*) DESC, patient_id) AS tile FROM admissions GROUP BY patient_id)
SELECT ['High Risk', 'Medium-High', 'Medium-Low', 'Low Risk'][tile] AS risk_tier, count(*) AS patient_count
FROM t GROUP BY tile ORDER BY tile
"""

DERIVE_LENGTH_OF_STAY_SQL = f"""
SELECT admission_id, CAST({LOS} AS INTEGER) AS length_of_stay FROM admissions
"""

ANALYTICS_SQL: dict[str, str] = {
    "overall_readmission_rate": OVERALL_READMISSION_RATE_SQL,
    "readmission_by_department": READMISSION_BY_DEPARTMENT_SQL,
    "readmission_by_age_group": READMISSION_BY_AGE_GROUP_SQL,
    "age_group_profile": AGE_GROUP_PROFILE_SQL,
    "senior_readmission_split": SENIOR_READMISSION_SPLIT_SQL,
    "top_diagnoses": TOP_DIAGNOSES_SQL,
    "readmission_pairs": READMISSION_PAIRS_SQL,
    "length_of_stay_by_department": LENGTH_OF_STAY_BY_DEPARTMENT_SQL,
    "frequent_patients": FREQUENT_PATIENTS_SQL,
    "doctor_performance": DOCTOR_PERFORMANCE_SQL,
    "doctor_rank_in_department": DOCTOR_RANK_IN_DEPARTMENT_SQL,
    "monthly_running_total": MONTHLY_RUNNING_TOTAL_SQL,
    "monthly_trend": MONTHLY_TREND_SQL,
    "days_since_last_discharge": DAYS_SINCE_LAST_DISCHARGE_SQL,
    "patient_risk_tiers": PATIENT_RISK_TIERS_SQL,
    "monthly_cohorts": MONTHLY_COHORTS_SQL,
    "readmission_by_insurer": READMISSION_BY_INSURER_SQL,
    "readmission_by_lab_tier": READMISSION_BY_LAB_TIER_SQL,
    "abnormal_lab_tests": ABNORMAL_LAB_TESTS_SQL,
    "lab_tests_over_threshold": LAB_TESTS_OVER_THRESHOLD_SQL,
    "executive_summary": EXECUTIVE_SUMMARY_SQL,
    "admission_frequency_tiers": ADMISSION_FREQUENCY_TIERS_SQL,
    "derive_length_of_stay": DERIVE_LENGTH_OF_STAY_SQL,
}

READMISSION_PAIRS_BY_DEPARTMENT_SQL = f"""
WITH pairs AS (
  SELECT a1.department_id, a1.patient_id, CAST(a2.admission_date - a1.discharge_date AS BIGINT) AS gap
  FROM admissions a1
  JOIN admissions a2 ON a1.patient_id = a2.patient_id AND a2.admission_date > a1.admission_date
  WHERE a1.discharge_date IS NOT NULL AND a2.admission_date - a1.discharge_date BETWEEN 0 AND 30)
SELECT d.department_name, count(*) AS readmission_pairs, count(DISTINCT p.patient_id) AS patients_readmitted,
       {mean1_sql("sum(p.gap)", "count(*)")} AS avg_days_between,
       {pct_sql("count(*) FILTER (WHERE p.gap <= 7)", "count(*)")} AS within_7_days_pct
FROM pairs p JOIN departments d ON d.department_id = p.department_id
GROUP BY d.department_name
ORDER BY readmission_pairs DESC, d.department_name
"""

LAB_ABNORMALITY_BY_STAY_LENGTH_SQL = f"""
WITH labs AS (
  SELECT admission_id, count(*) AS labs, count(*) FILTER (WHERE is_abnormal) AS abnormal
  FROM lab_results GROUP BY admission_id),
s AS (
  SELECT a.admission_id, a.readmission_flag, l.labs, l.abnormal,
         CASE WHEN a.discharge_date IS NULL THEN 'Open'
              WHEN {LOS} <= 2 THEN '0-2 days' WHEN {LOS} <= 7 THEN '3-7 days'
              WHEN {LOS} <= 14 THEN '8-14 days' WHEN {LOS} <= 30 THEN '15-30 days'
              ELSE '31+ days' END AS stay_length_band
  FROM admissions a LEFT JOIN labs l ON l.admission_id = a.admission_id)
SELECT stay_length_band, count(*) AS stays, count(labs) AS stays_with_labs,
       coalesce(sum(labs), 0) AS lab_results, coalesce(sum(abnormal), 0) AS abnormal_results,
       {pct_sql("coalesce(sum(abnormal), 0)", "coalesce(sum(labs), 0)")} AS abnormal_share_pct,
       {pct_sql("count(*) FILTER (WHERE readmission_flag)", "count(*)")} AS readmission_rate_pct
FROM s GROUP BY stay_length_band
ORDER BY list_position(['Open', '0-2 days', '3-7 days', '8-14 days', '15-30 days', '31+ days'], stay_length_band)
"""

ANALYTICS_SQL["readmission_pairs_by_department"] = READMISSION_PAIRS_BY_DEPARTMENT_SQL
ANALYTICS_SQL["lab_abnormality_by_stay_length"] = LAB_ABNORMALITY_BY_STAY_LENGTH_SQL

READMISSION_BY_MEDICATION_COUNT_SQL = f"""
WITH meds AS (
  SELECT admission_id, count(DISTINCT medication_name) AS drugs FROM medications GROUP BY admission_id),
s AS (
  SELECT a.*, CASE WHEN coalesce(m.drugs, 0) = 0 THEN 'None' WHEN m.drugs >= 4 THEN '4 or more'
                   ELSE CAST(m.drugs AS VARCHAR) END AS medication_band
  FROM admissions a LEFT JOIN meds m ON m.admission_id = a.admission_id)
SELECT medication_band, count(*) AS stays, count(*) FILTER (WHERE readmission_flag) AS readmissions,
       {pct_sql("count(*) FILTER (WHERE readmission_flag)", "count(*)")} AS readmission_rate_pct,
       {mean1_sql(f"sum({LOS})", f"count({LOS})")} AS avg_length_of_stay
FROM s GROUP BY medication_band
ORDER BY list_position(['None', '1', '2', '3', '4 or more'], medication_band)
"""

READMISSION_BY_DIAGNOSIS_SEVERITY_SQL = f"""
WITH per_stay AS (
  SELECT admission_id, count(*) AS diagnoses,
         max(CASE severity WHEN 'Mild' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'Severe' THEN 3
                           WHEN 'Critical' THEN 4 END) AS worst
  FROM diagnoses GROUP BY admission_id),
s AS (
  SELECT a.*, p.diagnoses,
         CASE p.worst WHEN 4 THEN 'Critical' WHEN 3 THEN 'Severe' WHEN 2 THEN 'Moderate' WHEN 1 THEN 'Mild'
                      ELSE 'Unrecorded' END AS worst_severity
  FROM admissions a LEFT JOIN per_stay p ON p.admission_id = a.admission_id)
SELECT worst_severity, count(*) AS stays, coalesce(sum(diagnoses), 0) AS diagnoses,
       count(*) FILTER (WHERE readmission_flag) AS readmissions,
       {pct_sql("count(*) FILTER (WHERE readmission_flag)", "count(*)")} AS readmission_rate_pct,
       {mean1_sql(f"sum({LOS})", f"count({LOS})")} AS avg_length_of_stay
FROM s GROUP BY worst_severity
ORDER BY list_position(['Critical', 'Severe', 'Moderate', 'Mild', 'Unrecorded'], worst_severity)
"""

ANALYTICS_SQL["readmission_by_medication_count"] = READMISSION_BY_MEDICATION_COUNT_SQL
ANALYTICS_SQL["readmission_by_diagnosis_severity"] = READMISSION_BY_DIAGNOSIS_SEVERITY_SQL

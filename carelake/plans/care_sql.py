"""Reference SQL for the ward and follow-up reports."""

from __future__ import annotations

DAILY_BED_OCCUPANCY = """
WITH days AS (SELECT d.*, CAST(t.day AS DATE) AS census_date FROM departments d,
              generate_series(DATE '2021-01-01', DATE '2025-06-30', INTERVAL 1 DAY) t(day)),
stays AS (SELECT department_id, admission_date, discharge_date, count(*) AS n FROM admissions GROUP BY ALL),
census AS (
  SELECT d.department_id, d.department_name, d.census_date, d.total_beds,
         coalesce(sum(s.n) FILTER (s.discharge_date > d.census_date), 0) AS occupied_beds,
         coalesce(sum(s.n) FILTER (s.discharge_date IS NULL), 0) AS open_stays
  FROM days d LEFT JOIN stays s ON s.department_id = d.department_id AND s.admission_date <= d.census_date
       AND (s.discharge_date IS NULL OR s.discharge_date > d.census_date)
  GROUP BY ALL)
SELECT department_id, department_name, census_date, occupied_beds, open_stays, total_beds,
       CASE WHEN total_beds > 0 THEN floor(occupied_beds * 10000 / total_beds + 0.5) / 100 END AS occupancy_pct
FROM census
"""

ABNORMAL_LABS_AT_DISCHARGE = """
SELECT admission_id, patient_id, discharge_date, test_name, test_date, result_value, reference_min, reference_max
FROM (SELECT l.*, a.patient_id, a.discharge_date,
             row_number() OVER (PARTITION BY l.admission_id, l.test_name ORDER BY l.test_date DESC, l.lab_result_id DESC) AS k
      FROM lab_results l JOIN admissions a USING (admission_id)
      WHERE l.result_value IS NOT NULL AND l.test_date <= a.discharge_date)
WHERE k = 1 AND is_abnormal
"""

CARE_SQL = {
    "daily_bed_occupancy": DAILY_BED_OCCUPANCY,
    "abnormal_labs_at_discharge": ABNORMAL_LABS_AT_DISCHARGE,
}

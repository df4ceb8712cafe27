-- The watch view's rows, followed by the keys and the month of their snapshot.
SELECT s.employee_id, s.full_name, s.job_level, s.employment_type,
       s.commute_distance_km::DOUBLE AS commute_distance_km, department_name, dept_tier, store_name,
       region, m.full_name AS manager_name, tenure_months, performance_rating,
       engagement_score::DOUBLE AS engagement_score, overtime_hours::DOUBLE AS overtime_hours,
       pto_hours_used::DOUBLE AS pto_hours_used, pto_hours_available::DOUBLE AS pto_hours_available,
       pay_band_position, pay_band_min::DOUBLE AS pay_band_min,
       pay_band_max::DOUBLE AS pay_band_max,
       last_raise_date, days_since_last_raise, COLUMNS('^flag_'), risk_flag_count, risk_tier,
       employment_sk, full_date AS snapshot_month, compensation_id
FROM {{flagged_snapshots}} s
JOIN dim_employee m ON m.employee_id = s.manager_id
LEFT JOIN dim_date ON date_id = snapshot_date_id
WHERE is_active

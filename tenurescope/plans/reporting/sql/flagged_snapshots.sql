-- Snapshots with their dimensions and risk flags, once per current pay row. `above` and `width`
-- are the pay above the bottom of the band and the width of the band, in cents.
SELECT f.*, full_name, gender, job_level, employment_type, commute_distance_km, department_name,
       dept_tier, store_name, region, store_format, compensation_id, pay_band_min, pay_band_max,
       ((coalesce(hourly_rate, 12 * monthly_salary) - pay_band_min) * 100)::HUGEINT AS above,
       nullif((pay_band_max - pay_band_min) * 100, 0)::HUGEINT AS width,
       sign(above * width) * ((200 * abs(above) + abs(width)) // (2 * abs(width))) / 100
           AS pay_band_position,
       effective_date AS last_raise_date,
       (DATE '2026-04-01' - effective_date)::INT AS days_since_last_raise,
       if(engagement_score < 3, 1, 0) AS flag_low_engagement,
       if(overtime_hours > 15, 1, 0) AS flag_high_overtime,
       if(commute_distance_km > 25, 1, 0) AS flag_long_commute,
       if(days_since_last_raise > 365, 1, 0) AS flag_no_raise_1yr,
       if(pto_hours_used < 8, 1, 0) AS flag_low_pto_use,
       if(tenure_months BETWEEN 10 AND 14, 1, 0) AS flag_tenure_spike_1yr,
       if(tenure_months BETWEEN 34 AND 50, 1, 0) AS flag_tenure_spike_4yr,
       flag_low_engagement + flag_high_overtime + flag_long_commute + flag_no_raise_1yr
           + flag_low_pto_use + flag_tenure_spike_1yr + flag_tenure_spike_4yr AS risk_flag_count,
       CASE WHEN risk_flag_count >= 4 THEN 'High' WHEN risk_flag_count >= 2 THEN 'Medium'
            ELSE 'Low' END AS risk_tier
FROM fact_employment f
JOIN dim_department USING (department_id)
JOIN dim_store USING (store_id)
JOIN dim_employee USING (employee_id)
JOIN dim_compensation USING (employee_id)
WHERE is_current

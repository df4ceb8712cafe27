SELECT employment_sk, compensation_id, employee_id, tenure_months, performance_rating,
       engagement_score::DOUBLE AS engagement_score, overtime_hours::DOUBLE AS overtime_hours,
       pto_hours_used::DOUBLE AS pto_hours_used, attrition_flag, regretted_attrition_flag,
       job_level, employment_type, commute_distance_km::DOUBLE AS commute_distance_km,
       department_name, dept_tier, region, store_format,
       sign(above * width) * ((2000 * abs(above) + abs(width)) // (2 * abs(width))) / 1000
           AS pay_band_position,
       trunc(days_since_last_raise / 30)::INT AS months_since_last_raise
FROM {{flagged_snapshots}}

SELECT employee_id, full_name, job_level, employment_type, department_name, region, tenure_months,
       performance_rating, engagement_score::DOUBLE AS engagement_score,
       overtime_hours::DOUBLE AS overtime_hours, commute_distance_km::DOUBLE AS commute_distance_km,
       if(hourly_rate IS NULL, NULL, pay_band_position) AS pay_band_position, days_since_last_raise,
       flag_low_engagement, flag_high_overtime, flag_long_commute, flag_no_raise_1yr,
       flag_tenure_spike_1yr, flag_tenure_spike_4yr,
       risk_flag_count - flag_low_pto_use AS risk_flag_count
FROM {{flagged_snapshots}}
WHERE is_active

-- The features of every extract row, labelled or not.
WITH frame AS {{training_frame}}, fitted AS (
    SELECT *, (SELECT quantile_cont(overtime_hours, 0.99) FROM frame) AS cap,
           (SELECT median(pay_band_position) FROM frame) AS middle
    FROM frame
)
SELECT employment_sk, compensation_id,
       coalesce(tenure_months, 0)::DOUBLE AS tenure_months,
       coalesce(performance_rating, 3)::DOUBLE AS performance_rating,
       coalesce(engagement_score, 3.5) AS engagement_score,
       coalesce(if(overtime_hours > cap, round(cap, 3), overtime_hours), 0) AS overtime_hours,
       coalesce(pto_hours_used, 0) AS pto_hours_used,
       coalesce(commute_distance_km, 5) AS commute_distance_km,
       coalesce(pay_band_position, round(middle, 4), 0.5) AS pay_band_position,
       coalesce(months_since_last_raise, 0)::DOUBLE AS months_since_last_raise,
       (dense_rank() OVER (ORDER BY coalesce(job_level, 'None')) - 1)::INT AS job_level_encoded,
       (dense_rank() OVER (ORDER BY coalesce(employment_type, 'None')) - 1)::INT
           AS employment_type_encoded,
       (dense_rank() OVER (ORDER BY coalesce(dept_tier, 'None')) - 1)::INT AS dept_tier_encoded,
       (dense_rank() OVER (ORDER BY coalesce(region, 'None')) - 1)::INT AS region_encoded,
       (dense_rank() OVER (ORDER BY coalesce(store_format, 'None')) - 1)::INT
           AS store_format_encoded,
       attrition_flag::INT AS label
FROM fitted

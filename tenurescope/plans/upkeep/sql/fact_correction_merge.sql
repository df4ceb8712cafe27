SELECT *, (attrition_flag AND performance_rating >= 4) IS TRUE AS regretted_attrition_flag
FROM (
    SELECT employment_sk, feed_id,
           coalesce(m.overtime_hours, f.overtime_hours)::DOUBLE AS overtime_hours,
           coalesce(m.pto_hours_used, f.pto_hours_used)::DOUBLE AS pto_hours_used,
           coalesce(m.performance_rating, f.performance_rating) AS performance_rating,
           coalesce(m.attrition_flag, f.attrition_flag) AS attrition_flag
    FROM fact_employment f
    JOIN dim_date ON date_id = snapshot_date_id
    JOIN {{latest_feed_measures}} m ON m.employee_id = f.employee_id AND snapshot_month = full_date
)

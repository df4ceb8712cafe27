SELECT band_no || '. ' || band AS tenure_band, department_name, job_level, count(*) AS total_exits,
       count(*) FILTER (regretted_attrition_flag) AS regretted_exits,
       round(avg(engagement_score)::DECIMAL(30, 12), 2)::DOUBLE AS avg_engagement_at_exit,
       round(avg(performance_rating)::DECIMAL(30, 12), 2)::DOUBLE AS avg_performance_at_exit,
       round(avg(overtime_hours)::DECIMAL(30, 11), 1)::DOUBLE AS avg_overtime_at_exit
FROM {{banded_snapshots}}
JOIN dim_department USING (department_id)
JOIN dim_employee USING (employee_id)
WHERE attrition_flag
GROUP BY ALL

SELECT f.manager_id, full_name AS manager_name, job_level AS manager_level, department_name, region,
       count(DISTINCT f.employee_id) AS team_headcount,
       count(*) FILTER (attrition_flag) AS team_exits,
       count(*) FILTER (regretted_attrition_flag) AS team_regretted_exits,
       (2000 * team_exits + team_headcount) // (2 * team_headcount) / 10 AS team_attrition_rate_pct,
       round(avg(engagement_score)::DECIMAL(30, 12), 2)::DOUBLE AS avg_team_engagement
FROM fact_employment f
JOIN dim_department USING (department_id)
JOIN dim_store USING (store_id)
JOIN dim_employee m ON m.employee_id = f.manager_id
GROUP BY 1, 2, 3, 4, 5
HAVING team_headcount >= 5

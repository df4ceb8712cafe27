SELECT f.manager_id, full_name AS manager_name, job_level AS manager_level,
       count(DISTINCT f.employee_id) AS team_size,
       count(*) FILTER (attrition_flag) AS team_exits,
       count(*) FILTER (regretted_attrition_flag) AS team_regretted_exits,
       (2000 * team_exits + team_size) // (2 * team_size) / 10 AS team_attrition_rate_pct
FROM fact_employment f JOIN dim_employee m ON m.employee_id = f.manager_id
GROUP BY 1, 2, 3
HAVING team_size >= 5
ORDER BY team_attrition_rate_pct DESC, f.manager_id
LIMIT 20

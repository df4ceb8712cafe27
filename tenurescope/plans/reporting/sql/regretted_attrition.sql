SELECT department_name, count(*) AS total_exits,
       count(*) FILTER (regretted_attrition_flag) AS regretted_exits,
       count(*) FILTER (NOT regretted_attrition_flag) AS non_regretted_exits,
       (2000 * regretted_exits + total_exits) // (2 * total_exits) / 10 AS regretted_pct
FROM fact_employment JOIN dim_department USING (department_id)
WHERE attrition_flag
GROUP BY department_name
ORDER BY regretted_exits DESC, department_name

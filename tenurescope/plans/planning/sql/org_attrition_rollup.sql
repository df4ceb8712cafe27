WITH leavers AS (
    SELECT employee_id, bool_or(regretted_attrition_flag) AS regretted
    FROM fact_employment WHERE attrition_flag GROUP BY employee_id
)
SELECT reached AS manager_id, count(*) FILTER (steps = 1) AS direct_reports, count(*) AS org_size,
       max(steps) AS org_depth, count(l.employee_id) AS org_leavers,
       count(*) FILTER (regretted) AS org_regretted_leavers,
       (2000 * org_leavers + org_size) // (2 * org_size) / 10 AS org_attrition_pct
FROM {{reporting_paths}} LEFT JOIN leavers l USING (employee_id)
WHERE steps > 0
GROUP BY reached

SELECT department_name, lower(trim(exit_reason_category, ' ')) AS exit_reason, count(*) AS leavers,
       count(*) FILTER (regretted_exit) AS regretted_leavers,
       count(*) FILTER (trim(i.would_rehire, ' ') IN ('Y', 'y')) AS would_rehire,
       (2000 * regretted_leavers + leavers) // (2 * leavers) / 10 AS regretted_pct
FROM dim_exit_interview i
JOIN dim_employee USING (employee_id)
JOIN dim_department USING (department_id)
WHERE exit_id IN (SELECT max(exit_id) FROM dim_exit_interview GROUP BY employee_id)
GROUP BY 1, 2

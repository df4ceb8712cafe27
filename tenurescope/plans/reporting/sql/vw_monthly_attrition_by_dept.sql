SELECT full_date AS snapshot_month, cal_year, cal_month, month_name, fiscal_quarter,
       department_name, dept_tier, count(employee_id) AS headcount,
       count(*) FILTER (attrition_flag) AS exits,
       count(*) FILTER (regretted_attrition_flag) AS regretted_exits,
       (20000 * exits + headcount) // nullif(2 * headcount, 0) / 100 AS attrition_rate_pct,
       (20000 * regretted_exits + headcount) // nullif(2 * headcount, 0) / 100 AS regretted_rate_pct
FROM fact_employment
JOIN dim_date ON date_id = snapshot_date_id
JOIN dim_department USING (department_id)
GROUP BY 1, 2, 3, 4, 5, 6, 7

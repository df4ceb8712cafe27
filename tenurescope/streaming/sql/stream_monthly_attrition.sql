SELECT full_date AS snapshot_month, region, count(employee_id) AS headcount,
       count(*) FILTER (attrition_flag) AS exits,
       count(*) FILTER (regretted_attrition_flag) AS regretted_exits,
       (20000 * exits + headcount) // nullif(2 * headcount, 0) / 100 AS attrition_rate_pct
FROM fact_employment JOIN dim_date ON date_id = snapshot_date_id JOIN dim_store USING (store_id)
GROUP BY full_date, region

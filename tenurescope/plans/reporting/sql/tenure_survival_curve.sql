SELECT job_level, tenure_months, count(DISTINCT employee_id) AS at_risk,
       count(DISTINCT employee_id) FILTER (attrition_flag) AS exits, exits / at_risk AS exit_rate,
       product(1 - exit_rate) OVER (PARTITION BY job_level ORDER BY tenure_months) AS survival
FROM fact_employment JOIN dim_employee USING (employee_id)
WHERE tenure_months >= 0
GROUP BY job_level, tenure_months

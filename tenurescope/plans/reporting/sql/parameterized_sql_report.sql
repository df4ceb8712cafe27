SELECT department_name, region, count(*) AS snapshots, count(DISTINCT employee_id) AS employees
FROM {{vw_high_risk_employees}}
WHERE risk_tier = 'High' AND performance_rating >= 4 AND last_raise_date < DATE '2025-04-01'
GROUP BY ALL

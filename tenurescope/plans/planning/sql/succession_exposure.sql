WITH staff AS {{current_staff}}
SELECT reached AS manager_id, m.risk_tier, count(*) AS staff_below,
       count(*) FILTER (s.risk_tier = 'High') AS high_risk_below,
       count(*) FILTER (steps = 1 AND s.performance_rating >= 4 AND s.risk_tier = 'Low')
           AS ready_successors,
       row_number() OVER (ORDER BY staff_below DESC, reached) AS exposure_rank
FROM {{reporting_paths}}
JOIN staff s USING (employee_id)
JOIN staff m ON m.employee_id = reached
WHERE steps > 0 AND m.risk_tier IN ('High', 'Medium')
GROUP BY reached, m.risk_tier

WITH people AS (
    SELECT *, coalesce((
               SELECT max(effective_date) FROM dim_promotion_history p
               WHERE p.employee_id = e.employee_id AND effective_date <= DATE '2026-04-01'
           ), hire_date) AS level_since
    FROM dim_employee e ANTI JOIN (FROM fact_employment WHERE attrition_flag) USING (employee_id)
)
SELECT employee_id, level_since, (DATE '2026-04-01' - level_since)::INT AS days_in_level,
       median(days_in_level) OVER peers AS peer_median_days,
       percent_rank() OVER (peers ORDER BY days_in_level) AS peer_percentile
FROM people
WHERE level_since IS NOT NULL
WINDOW peers AS (PARTITION BY job_level, department_id)

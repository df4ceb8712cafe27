WITH seen AS (SELECT * FROM fact_employment JOIN dim_date ON date_id = snapshot_date_id)
SELECT e.employee_id, d.full_date AS snapshot_month,
       date_diff('month', hire_date, d.full_date)::INT AS tenure_months
FROM dim_employee e JOIN dim_date d ON d.full_date >= hire_date
WHERE NOT EXISTS (FROM seen s WHERE s.employee_id = e.employee_id AND s.full_date = d.full_date)
  AND NOT EXISTS (
      FROM seen s
      WHERE s.employee_id = e.employee_id AND attrition_flag AND s.full_date < d.full_date
  )

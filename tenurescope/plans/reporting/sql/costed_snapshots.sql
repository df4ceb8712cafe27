-- Snapshots of known employees, with their annual pay and replacement cost.
SELECT f.*, job_level, employment_type,
       if(employment_type = 'Hourly', hourly_rate * 2080, monthly_salary * 12) AS annual_pay,
       CASE job_level WHEN 'Frontline' THEN 0.5 WHEN 'Team Lead' THEN 0.75
                      WHEN 'Store Manager' THEN 1.5 WHEN 'Regional' THEN 2 WHEN 'Corporate' THEN 2
                      ELSE 1 END AS factor,
       annual_pay::DECIMAL(24, 2) * factor AS cost
FROM fact_employment f JOIN dim_employee USING (employee_id)

WITH bands(job_level, low, high) AS (
    VALUES ('Frontline', 15, 19), ('Team Lead', 19, 24), ('Store Manager', 55000, 75000),
           ('Regional', 80000, 110000), ('Corporate', 60000, 95000)
)
SELECT employee_id, if(job_level IN ('Frontline', 'Team Lead'), 'Hourly', 'Salaried') AS pay_type,
       low::DOUBLE AS band_min, high::DOUBLE AS band_max, effective_date AS last_raise_date,
       if(pay_type = 'Hourly', pay_rate, NULL)::DOUBLE AS hourly_rate,
       if(pay_type = 'Hourly', NULL, twelfth)::DOUBLE AS monthly_salary,
       CASE WHEN pay_rate BETWEEN low AND high THEN 'within'
            WHEN pay_rate < low THEN 'below' WHEN pay_rate > high THEN 'above' END AS band_status
FROM dim_employee
LEFT JOIN bands USING (job_level)
LEFT JOIN {{latest_pay_rows}} USING (employee_id)

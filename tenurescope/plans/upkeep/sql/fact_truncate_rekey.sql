WITH panel AS (
    SELECT * FROM fact_employment JOIN dim_date ON date_id = snapshot_date_id
    WHERE employee_id IS NOT NULL
    QUALIFY employment_sk = max(employment_sk) OVER (PARTITION BY employee_id, full_date)
)
SELECT employment_sk, row_number() OVER (ORDER BY employee_id, full_date) AS new_sk, employee_id,
       full_date AS snapshot_month, attrition_flag
FROM panel p
WHERE NOT EXISTS (
    FROM panel x
    WHERE x.employee_id = p.employee_id AND x.attrition_flag AND x.full_date < p.full_date
)

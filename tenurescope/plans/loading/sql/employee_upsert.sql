WITH exported AS MATERIALIZED (
    SELECT v[1]::BIGINT AS employee_id, v[2], v[3], v[4]::DATE, v[5]::DATE, v[6]::DECIMAL(12, 1),
           v[7], v[8], v[9]::BIGINT, v[10]::BIGINT, v[11]::BIGINT
    FROM {{typed_records}}
    WHERE target_table = 'dim_employee' AND NOT is_malformed AND v[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY v[1] ORDER BY record_id DESC) = 1
), changed AS (
    FROM exported EXCEPT FROM dim_employee
)
SELECT * REPLACE (commute_distance_km::DOUBLE AS commute_distance_km)
FROM (
    SELECT *, 'unchanged' AS change_kind FROM dim_employee ANTI JOIN changed USING (employee_id)
    UNION ALL
    SELECT *, if(employee_id IN (SELECT employee_id FROM dim_employee), 'updated', 'inserted')
    FROM changed
)

WITH covered AS (
    SELECT employment_sk, c.*, full_date, ((pay_rate - pay_band_min) * 100)::HUGEINT AS above,
           nullif((pay_band_max - pay_band_min) * 100, 0)::HUGEINT AS width
    FROM fact_employment f
    JOIN dim_date ON date_id = snapshot_date_id
    LEFT JOIN dim_compensation c ON c.employee_id = f.employee_id
        AND effective_date <= full_date AND coalesce(end_date, DATE '9999-12-31') >= full_date
    QUALIFY row_number() OVER (
        PARTITION BY employment_sk ORDER BY effective_date DESC, compensation_id DESC
    ) = 1
)
SELECT employment_sk, compensation_id, pay_rate::DOUBLE AS pay_rate,
       sign(above * width) * ((2000 * abs(above) + abs(width)) // (2 * abs(width))) / 1000
           AS pay_band_position,
       ((full_date - effective_date) // 30)::INT AS months_since_last_raise
FROM covered

WITH changes AS (
    SELECT compensation_id, employee_id, effective_date, pay_rate::DOUBLE AS pay_rate,
           pay_band_min, pay_band_max
    FROM dim_compensation WHERE employee_id IS NOT NULL AND effective_date IS NOT NULL
    QUALIFY compensation_id = max(compensation_id) OVER (PARTITION BY employee_id, effective_date)
    UNION ALL
    SELECT (SELECT max(compensation_id) FROM dim_compensation)
               + row_number() OVER (ORDER BY employee_id, r.effective_date),
           employee_id, r.effective_date, r.pay_rate, pay_band_min, pay_band_max
    FROM {{compound_raises}} r JOIN {{latest_pay_rows}} USING (employee_id)
)
SELECT compensation_id, employee_id, effective_date,
       lead(effective_date) OVER (PARTITION BY employee_id ORDER BY effective_date) - 1 AS end_date,
       pay_rate, pay_band_min::DOUBLE AS pay_band_min, pay_band_max::DOUBLE AS pay_band_max,
       end_date IS NULL AS is_current
FROM changes

-- Each employee's pay row that began last, with a twelfth of its rate rounded to cents.
SELECT *, round((pay_rate / 12)::DECIMAL(30, 5), 2) AS twelfth FROM dim_compensation
QUALIFY row_number() OVER (
    PARTITION BY employee_id ORDER BY effective_date DESC NULLS LAST, compensation_id DESC
) = 1

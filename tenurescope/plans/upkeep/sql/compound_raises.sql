WITH RECURSIVE base AS {{latest_pay_rows}}, announced AS (
    SELECT * FROM hr_feed WHERE kind = 'raise'
    QUALIFY row_number() OVER (
        PARTITION BY employee_id, effective_date ORDER BY received_at DESC, feed_id DESC
    ) = 1
), applied AS (
    SELECT a.*, row_number() OVER (PARTITION BY employee_id ORDER BY a.effective_date) AS raise_no
    FROM announced a JOIN base b USING (employee_id)
    WHERE raise_factor > 0 AND a.effective_date > b.effective_date
      AND a.effective_date < DATE '2026-04-01'
), steps AS (
    SELECT employee_id, effective_date, 0 AS raise_no, NULL::DECIMAL(30, 2) AS previous_rate,
           pay_rate::DECIMAL(30, 2) AS pay_rate
    FROM base
    UNION ALL
    SELECT a.employee_id, a.effective_date, a.raise_no, s.pay_rate,
           round(s.pay_rate * raise_factor, 2)
    FROM steps s JOIN applied a ON a.employee_id = s.employee_id AND a.raise_no = s.raise_no + 1
)
SELECT * REPLACE (previous_rate::DOUBLE AS previous_rate, pay_rate::DOUBLE AS pay_rate)
FROM steps WHERE raise_no > 0

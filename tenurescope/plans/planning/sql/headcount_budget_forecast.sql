WITH rates AS (
    SELECT band, avg(attrition_flag::INT) AS rate FROM {{banded_snapshots}} GROUP BY band
), ahead AS (
    SELECT *, unnest(generate_series(1, 12)) AS k FROM {{current_staff}}
), chances AS (
    SELECT *, product(1 - coalesce(rate, 0)) OVER (PARTITION BY employee_id ORDER BY k) AS remains
    FROM ahead
    JOIN {{tenure_bands}}
        ON coalesce(tenure_months + k, 48) >= low AND coalesce(tenure_months + k, 48) < high
    LEFT JOIN rates USING (band)
), falls AS (
    SELECT *, lag(remains, 1, 1) OVER (PARTITION BY employee_id ORDER BY k) - remains AS leaves
    FROM chances
)
SELECT department_name, k::INT AS months_ahead, sum(remains) AS expected_remaining,
       sum(leaves) AS expected_exits, sum(leaves * coalesce(cost, 0)) AS expected_cost
FROM falls
GROUP BY ALL

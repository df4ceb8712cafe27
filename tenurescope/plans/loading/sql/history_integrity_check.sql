WITH periods AS (
    SELECT 'dim_compensation' AS history_table, compensation_id AS id, employee_id,
           effective_date, end_date, is_current FROM dim_compensation
    UNION ALL
    SELECT 'dim_promotion_history', promotion_id, employee_id, effective_date, end_date, is_current
    FROM dim_promotion_history
), paired AS (
    SELECT *, lead(effective_date) OVER (
        PARTITION BY history_table, employee_id ORDER BY effective_date NULLS LAST, id
    ) AS next_start
    FROM periods WHERE employee_id IS NOT NULL
)
SELECT history_table, employee_id, count(*) FILTER (is_current) AS current_rows,
       count(*) FILTER (effective_date IS NULL) AS undated_rows,
       count(*) FILTER (end_date < effective_date) AS reversed_rows,
       count(next_start) FILTER (end_date IS NULL OR end_date >= next_start) AS overlap_count,
       count(*) FILTER (end_date + 1 < next_start) AS gap_count
FROM paired
GROUP BY ALL
HAVING current_rows <> 1 OR undated_rows + reversed_rows + overlap_count + gap_count > 0

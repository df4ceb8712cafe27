WITH panel AS (
    SELECT * FROM fact_employment JOIN dim_date ON date_id = snapshot_date_id
    WHERE employee_id IS NOT NULL
    QUALIFY employment_sk = max(employment_sk) OVER (PARTITION BY employee_id, full_date)
), strained AS (
    SELECT *, lag(full_date) OVER (PARTITION BY employee_id ORDER BY full_date)
                  IS DISTINCT FROM full_date - INTERVAL 1 MONTH AS starts_streak
    FROM panel WHERE overtime_hours > 15 AND pto_hours_used < 8
), streaks AS (
    SELECT *, sum(starts_streak::INT) OVER (PARTITION BY employee_id ORDER BY full_date) AS streak
    FROM strained
)
SELECT employee_id, min(full_date) AS first_month, max(full_date) AS last_month,
       count(*)::INT AS streak_months, sum(overtime_hours)::DOUBLE AS total_overtime_hours,
       last(attrition_flag IS TRUE ORDER BY full_date) AS ended_in_exit
FROM streaks
GROUP BY employee_id, streak
HAVING count(*) >= 2

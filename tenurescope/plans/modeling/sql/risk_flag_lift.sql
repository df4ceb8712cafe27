WITH flags AS (
    UNPIVOT (
        SELECT COLUMNS('^flag_'), attrition_flag::INT AS has_left
        FROM {{watched_snapshots}} JOIN fact_employment USING (employment_sk)
        WHERE attrition_flag IS NOT NULL
    ) ON COLUMNS('^flag_') INTO NAME flag_name VALUE raised
)
SELECT flag_name, count(*) FILTER (raised = 1) AS rows_flagged,
       avg(has_left) FILTER (raised = 1) AS rate_with,
       avg(has_left) FILTER (raised = 0) AS rate_without,
       rate_with / nullif(rate_without, 0) AS lift
FROM flags
GROUP BY flag_name

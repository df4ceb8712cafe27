WITH panel AS (
    SELECT * FROM fact_employment JOIN dim_date ON date_id = snapshot_date_id
    WHERE employee_id IS NOT NULL AND store_id IS NOT NULL
    QUALIFY employment_sk = max(employment_sk) OVER (PARTITION BY employee_id, full_date)
), steps AS (
    SELECT coalesce(b.full_date, a.full_date + INTERVAL 1 MONTH)::DATE AS snapshot_month,
           a.store_id AS was_at, b.store_id AS is_at, a.attrition_flag,
           unnest(list_distinct([a.store_id, b.store_id])) AS site
    FROM panel a
    FULL JOIN panel b
        ON a.employee_id = b.employee_id AND a.full_date + INTERVAL 1 MONTH = b.full_date
)
SELECT site AS store_id, snapshot_month, count(*) FILTER (was_at = site) AS opening,
       count(*) FILTER (was_at IS NULL) AS joined, count(*) FILTER (was_at <> site) AS moved_in,
       count(*) FILTER (is_at <> site) AS moved_out,
       count(*) FILTER (is_at IS NULL AND attrition_flag) AS exited,
       count(*) FILTER (is_at IS NULL AND attrition_flag IS NOT TRUE) AS unexplained,
       count(*) FILTER (is_at = site) AS closing
FROM steps
WHERE snapshot_month IN (SELECT full_date FROM dim_date ORDER BY full_date OFFSET 1)
GROUP BY ALL

WITH counts AS (
    SELECT s.store_id, full_date AS snapshot_month, count(DISTINCT employee_id) AS headcount,
           count(DISTINCT employee_id) FILTER (attrition_flag) AS exits
    FROM (SELECT store_id, unnest((SELECT list(date_id) FROM dim_date)) AS date_id FROM dim_store) s
    JOIN dim_date USING (date_id)
    LEFT JOIN fact_employment f ON f.store_id = s.store_id AND snapshot_date_id = date_id
    GROUP BY ALL
)
SELECT *, (sum(exits) OVER last_year)::BIGINT AS exits_12m,
       avg(headcount) OVER last_year AS avg_headcount_12m,
       exits_12m / nullif(avg_headcount_12m, 0) AS turnover_12m
FROM counts
WINDOW last_year AS (PARTITION BY store_id ORDER BY snapshot_month ROWS 11 PRECEDING)

SELECT requested_at::DATE AS request_day, report_action,
       CASE WHEN NOT has_id THEN 'no_id'
            WHEN employee_id IN (SELECT employee_id FROM {{watched_snapshots}}) THEN 'ok'
            ELSE 'not_found' END AS status,
       count(*) AS requests
FROM {{understood_requests}}
GROUP BY 1, 2, 3

-- Each employee's newest row of the watch view.
SELECT * FROM {{watched_snapshots}}
QUALIFY row_number() OVER (
    PARTITION BY employee_id
    ORDER BY snapshot_month DESC NULLS LAST, employment_sk DESC, compensation_id DESC
) = 1

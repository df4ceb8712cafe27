WITH interviews AS (
    SELECT employee_id, exit_reason_category, exit_interview_text, would_rehire
    FROM hr_feed WHERE kind = 'interview'
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY received_at DESC, feed_id DESC) = 1
), exits AS (
    SELECT *, regretted_attrition_flag
                  AND coalesce(exit_reason_category, '') NOT LIKE '%Involuntary%' AS regretted_exit
    FROM {{snapshot_month_close}} LEFT JOIN interviews USING (employee_id)
    WHERE attrition_flag
)
SELECT (SELECT coalesce(max(exit_id), 0) FROM dim_exit_interview)
           + row_number() OVER (ORDER BY employee_id) AS exit_id,
       employee_id, snapshot_month AS exit_date, exit_reason_category, exit_interview_text,
       if(regretted_exit, 'Y', would_rehire) AS would_rehire, regretted_exit
FROM exits

SELECT DISTINCT n.feed_id AS notice_feed_id, i.feed_id AS interview_feed_id, employee_id,
       i.exit_reason_category,
       coalesce(n.performance_rating, 0) >= 4
           AND coalesce(i.exit_reason_category, '') NOT LIKE '%Involuntary%' AS regretted_exit
FROM hr_feed n JOIN hr_feed i USING (employee_id)
WHERE n.kind = 'measures' AND n.attrition_flag AND i.kind = 'interview'
  AND i.received_at BETWEEN n.received_at - INTERVAL 720 HOUR AND n.received_at + INTERVAL 720 HOUR

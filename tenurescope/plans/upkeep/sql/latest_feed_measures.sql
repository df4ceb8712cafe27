-- The newest measures message of each employee and month.
SELECT DISTINCT ON (employee_id, snapshot_month)
       *, date_trunc('month', effective_date)::DATE AS snapshot_month
FROM hr_feed
WHERE kind = 'measures' AND employee_id IS NOT NULL AND effective_date IS NOT NULL
ORDER BY received_at DESC, feed_id DESC

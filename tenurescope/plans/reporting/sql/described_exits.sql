-- Exit snapshots whose employee, department, store and month are all known.
SELECT *
FROM {{costed_snapshots}}
JOIN dim_department USING (department_id)
JOIN dim_store USING (store_id)
JOIN dim_date ON date_id = snapshot_date_id
WHERE attrition_flag

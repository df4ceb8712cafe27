-- The profiles of those who were there in the calendar's last month and stayed.
SELECT p.*, department_id, store_id, manager_id, cost
FROM {{latest_profiles}} p JOIN {{costed_snapshots}} USING (employment_sk)
WHERE snapshot_month = (SELECT max(full_date) FROM dim_date) AND NOT attrition_flag

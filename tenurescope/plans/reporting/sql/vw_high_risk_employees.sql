SELECT * EXCLUDE (employment_sk, snapshot_month, compensation_id) FROM {{watched_snapshots}}

WITH earlier_snapshots AS (
    FROM fact_employment ANTI JOIN (FROM dim_date ORDER BY full_date DESC LIMIT 1)
    ON snapshot_date_id = date_id
), earlier AS (
    WITH fact_employment AS (FROM earlier_snapshots) FROM {{deployed_objects}}
)
SELECT object_name, later.object_kind, later.column_count,
       earlier.row_count AS rows_before, later.row_count AS rows_after,
       earlier.exit_total AS exits_before, later.exit_total AS exits_after
FROM earlier JOIN {{deployed_objects}} AS later USING (object_name)

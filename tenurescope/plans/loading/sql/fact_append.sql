WITH exported AS MATERIALIZED (
    SELECT * FROM {{typed_records}}
    WHERE target_table = 'fact_employment' AND NOT is_malformed AND v[1] IS NOT NULL
), afterwards AS (
    SELECT snapshot_date_id, attrition_flag, false AS is_new FROM fact_employment
    UNION ALL
    SELECT v[3]::BIGINT, v[16]::BOOLEAN, true FROM exported
    WHERE v[1]::BIGINT NOT IN (SELECT employment_sk FROM fact_employment)
    QUALIFY row_number() OVER (PARTITION BY v[1] ORDER BY record_id) = 1
)
SELECT snapshot_date_id, count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (is_new) AS rows_appended, count(*) AS rows_after,
       count(*) FILTER (attrition_flag) AS exits_after
FROM afterwards
GROUP BY ALL

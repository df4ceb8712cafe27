WITH records AS (
    SELECT *, row_number() OVER (PARTITION BY target_table, is_malformed, v) AS copy_no,
           count(DISTINCT v) OVER (PARTITION BY target_table, is_malformed, v[1]) AS variants
    FROM {{typed_records}}
), keyed AS (
    SELECT target_table, v,
           CASE WHEN is_malformed THEN 'malformed' WHEN copy_no > 1 THEN 'duplicate'
                WHEN v[1] IS NULL OR variants > 1 THEN 'bad_key' END AS fault
    FROM records
), parents AS (
    SELECT target_table || ':' || v[1] AS id FROM keyed WHERE fault IS NULL
), judged AS (
    SELECT target_table, coalesce(fault, CASE
        WHEN target_table IN ('dim_date', 'dim_department', 'dim_store', 'dim_employee')
            THEN 'loaded'
        WHEN v[2] IS NOT NULL AND 'dim_employee:' || v[2] NOT IN (FROM parents) THEN 'orphan'
        WHEN target_table <> 'fact_employment' THEN 'loaded'
        WHEN v[3] IS NOT NULL AND 'dim_date:' || v[3] NOT IN (FROM parents) THEN 'orphan'
        WHEN v[4] IS NOT NULL AND 'dim_department:' || v[4] NOT IN (FROM parents) THEN 'orphan'
        WHEN v[5] IS NOT NULL AND 'dim_store:' || v[5] NOT IN (FROM parents) THEN 'orphan'
        WHEN v[6] IS NOT NULL AND 'dim_employee:' || v[6] NOT IN (FROM parents) THEN 'orphan'
        ELSE 'loaded' END) AS verdict
    FROM keyed
)
SELECT target_table, count(verdict) AS records,
       count(*) FILTER (verdict = 'loaded') AS loaded,
       count(*) FILTER (verdict = 'malformed') AS malformed,
       count(*) FILTER (verdict = 'duplicate') AS duplicate,
       count(*) FILTER (verdict = 'bad_key') AS bad_key,
       count(*) FILTER (verdict = 'orphan') AS orphan
FROM unnest(['dim_date', 'dim_department', 'dim_store', 'dim_employee', 'dim_compensation',
             'dim_promotion_history', 'dim_engagement_survey', 'dim_exit_interview',
             'fact_employment']) t(target_table)
LEFT JOIN judged USING (target_table)
GROUP BY ALL

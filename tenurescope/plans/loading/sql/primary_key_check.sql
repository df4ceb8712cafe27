SELECT target_table, key_value, if(key_value IS NULL, 'null_key', 'duplicate_key') AS violation,
       count(*) AS records, min(record_id) AS first_record_id
FROM (
    SELECT *, CASE WHEN fields[1] SIMILAR TO '[+-]?\d+(\.0)?' THEN TRY_CAST(fields[1] AS BIGINT) END
               AS key_value
    FROM {{export_fields}} WHERE line_no <> 1
)
GROUP BY target_table, key_value
HAVING key_value IS NULL OR count(*) > 1

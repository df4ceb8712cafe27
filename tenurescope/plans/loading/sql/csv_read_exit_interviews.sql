SELECT v[1]::BIGINT AS exit_id, v[2]::BIGINT AS employee_id, v[3]::DATE AS exit_date,
       v[4] AS exit_reason_category, v[5] AS exit_interview_text, v[6] AS would_rehire,
       v[7]::BOOLEAN AS regretted_exit
FROM {{typed_records}}
WHERE target_table = 'dim_exit_interview' AND NOT is_malformed

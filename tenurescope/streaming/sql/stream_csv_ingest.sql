SELECT c.file_name, c.target_table, count(*) FILTER (NOT is_malformed) AS staged,
       count(*) FILTER (is_malformed) AS malformed,
       coalesce(sum(t.bad_dates) FILTER (NOT is_malformed), 0)::BIGINT AS bad_dates
FROM csv_records c LEFT JOIN {{typed_records}} t USING (record_id)
GROUP BY ALL

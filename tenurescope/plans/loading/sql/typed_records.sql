-- Every data record with its values in canonical text, and what is wrong with it.
WITH declared AS (
    SELECT table_name AS target_table, ordinal_position AS place, data_type,
           count(*) OVER (PARTITION BY table_name) AS width
    FROM information_schema.columns
), cells AS (
    SELECT record_id, target_table, file_name, place, data_type,
           len(fields) <> width AS is_ragged, fields[place] AS raw,
           CASE
               WHEN data_type = 'VARCHAR' THEN raw
               WHEN data_type = 'BOOLEAN' AND lower(raw) IN ('true', 'false') THEN lower(raw)
               WHEN data_type = 'DATE' AND raw SIMILAR TO '\d{4}-\d\d-\d\d' AND raw >= '0001'
                   THEN TRY_CAST(raw AS DATE)::VARCHAR
               WHEN data_type = 'BIGINT' AND raw SIMILAR TO '[+-]?\d+(\.0)?'
                   THEN TRY_CAST(raw AS BIGINT)::VARCHAR
               WHEN data_type = 'INTEGER' AND raw SIMILAR TO '[+-]?\d+(\.0)?'
                   THEN TRY_CAST(raw AS INTEGER)::VARCHAR
               WHEN data_type = 'DECIMAL(12,1)' AND raw SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)'
                   THEN TRY_CAST(raw AS DECIMAL(12, 1))::VARCHAR
               WHEN data_type = 'DECIMAL(12,2)' AND raw SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)'
                   THEN TRY_CAST(raw AS DECIMAL(12, 2))::VARCHAR
           END AS typed,
           raw IS NOT NULL AND typed IS NULL AS is_lost
    FROM {{export_fields}} JOIN declared USING (target_table)
    WHERE line_no <> 1
)
SELECT record_id, target_table, file_name, list(typed ORDER BY place) AS v,
       bool_or(is_ragged OR (is_lost AND data_type <> 'DATE')) AS is_malformed,
       count(*) FILTER (is_lost AND data_type = 'DATE') AS bad_dates
FROM cells
GROUP BY ALL
